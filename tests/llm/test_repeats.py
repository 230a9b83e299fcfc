"""Removal of repeated strings against a brute-force version."""

import random
from hashlib import sha256

import pytest

from shabda.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, kept string"


def brute_force(rows):
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            s = data[i:i + 50]
            first[s] = min(key, first.get(s, key))
    for key, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < key:
                gone[i:i + 50] = [True] * 50
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        yield key, sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest(), sum(gone), runs


def result(spark, rows):
    df = spark.createDataFrame([(k, t, "x") for k, t in rows], SCHEMA).repartition(3)
    return sorted((r[0], sha256(r.kept).hexdigest(), r.n_removed, r.n_spans) for r in remove_repeats(df).collect())


def test_random_overlaps(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (49, 50, 51, 120, 300, 700)]
    rows = [(1, None), (2, ""), (3, base[0]), (4, base[0]), (5, base[1]), (6, base[1]), (7, "a" * 400), (8, "a" * 90 + "b" + "a" * 70)]
    for key in range(10, 90):
        text = ""
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(base)
            at = rng.randrange(len(source))
            text += source[at:at + rng.randint(20, 200)] + rng.choice(["", "x", "yz"])
        rows.append((key, text))
    rows += [(90, base[4]), (90, base[5]), (91, base[4]), (91, base[4])]  # repeated ids and rows
    assert result(spark, rows) == sorted(brute_force(rows))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_remove(spark, rows):
    assert [r[2:] for r in result(spark, rows)] == [(0, 0)] * len(rows)
