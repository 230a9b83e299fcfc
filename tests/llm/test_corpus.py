"""Corpus operators on small tables with missing, empty, repeated and long texts.

All texts, credentials and ratings are made up for the tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shabda.llm import benchmarks, mixing, quality, secrets, simhash
from shabda.llm.components import connected_components

SCHEMA = "doc_id long, text string, rate string, id string"


def table(spark, rows):
    return spark.createDataFrame([(k, t, "x", "y") for k, t in rows], SCHEMA)


def words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def test_near_copies_match_brute_force(spark):
    rng = random.Random(3)
    base = [words(rng, 80) for _ in range(8)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (4, "one"), (5, "One"), (6, "w " * 30_000)]
    for key in range(10, 60):
        text = rng.choice(base).split()
        text[rng.randrange(80)] = rng.choice(["same", "other"])
        rows.append((key, " ".join(text)))
    prints = [(k, simhash.fingerprint((t or "").encode())) for k, t in rows]
    group = {k: k for k, _ in prints}
    for _ in prints:
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.simhash_near_dedup(table(spark, rows)).collect()
    assert sorted(tuple(r) for r in found) == sorted((k, f"{p:016x}", group[k]) for k, p in prints)
    assert simhash.without_near_copies(table(spark, rows)).count() == len(set(group.values()))
    assert simhash.simhash_near_dedup(table(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_benchmark_items_are_found_reworded(spark):
    rng = random.Random(4)
    items = [(i, words(rng, 30) + ". " + words(rng, 8) + ".") for i in range(5)]
    changed = items[1][1].split()
    changed[3] = changed[12] = "zz"
    rows = [(1, None), (2, ""), (3, words(rng, 300)), (4, words(rng, 50) + " " + items[0][1].upper() + " " + words(rng, 90)),
            (5, " ".join(changed)), (6, words(rng, 40_000) + " " + items[2][1]), (6, items[2][1]), (7, words(rng, 9))]
    bench = spark.createDataFrame(items + [(9, None)], "item_id long, text string")
    found = benchmarks.benchmark_matches(table(spark, rows), bench)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(4, 0), (5, 1), (6, 2)]
    assert sorted(r.doc_id for r in benchmarks.without_benchmark(table(spark, rows), bench).collect()) == [1, 2, 3, 7]
    assert benchmarks.benchmark_matches(table(spark, []), bench).count() == 0


def test_rare_words_lead_to_every_window_that_could_match():
    rng = np.random.default_rng(8)
    items = [rng.integers(1, 400, n).tolist() for n in (3, 9, 17, 40, 40)]
    words = rng.integers(0, 400, 4_000).astype(np.int32)
    words[rng.random(4_000) < 0.3] = 0
    for i in range(0, 3_500, 300):  # copies with gaps
        item = items[i // 300 % 5]
        words[i + 5:i + 5 + len(item)] = np.where(rng.random(len(item)) < 0.25, 0, item)
    rare = benchmarks.RareWords(items, rng.random(401), 0.7)
    found = set(zip(*(x.tolist() for x in rare.windows(words))))
    matches = 0
    for i, item in enumerate(items):
        for start in range(500):
            size = -(-len(item) // 8)
            around = words[max(start - 2, 0) * 8:(start + size + 2) * 8].tolist()
            if benchmarks.common_subsequence(item, around) >= 0.7 * len(item) - 1e-6:
                matches += 1
                assert (start, i) in found
    assert matches > 30 and len(found) < 1_000


def test_mixture_reaches_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, words(rng, 100, "abdg" if i % 4 else "kuvz")) for i in range(400)] + [(900, None), (901, ""), (5, None)]
    docs = table(spark, rows)
    labelled = docs.filter("doc_id < 100").select("doc_id", F.when(F.col("doc_id") % 4 == 0, "k").otherwise("a").alias("domain"))
    rates = mixing.mixing_rates(docs, labelled, {"a": 0.5, "k": 0.5, "absent": 1.0}, least_rate=1.0)
    totals = rates.groupBy(F.col("doc_id") % 4 == 0).agg(F.sum(F.col("n_words") * F.col("rate"))).collect()
    assert totals[0][1] == pytest.approx(totals[1][1], rel=0.01)
    assert rates.count() == len(rows) and rates.filter("copies < 1").isEmpty()
    assert mixing.mixing_rates(docs, labelled.limit(0), {"a": 1.0}).filter("rate <> 1").isEmpty()


def test_good_texts_are_kept(spark):
    rng = random.Random(6)
    rows, grades = [], []
    for key in range(600):
        grade = key % 3
        rows.append((key, words(rng, 60) + [" vile", " $$$ $$$ $$$", ""][grade]))
        grades.append((key, grade))
    docs = table(spark, rows + [(1000, None), (1001, "")])
    ratings = spark.createDataFrame(grades[:400] + [(9999, None)], "doc_id long, grade int")
    kept = {r.doc_id for r in quality.select_quality(docs, ratings).filter("doc_id between 400 and 599").collect()}
    right = sum((key in kept) == (key % 3 == 2) for key in range(400, 600))
    assert right > 190
    assert quality.select_quality(docs, ratings.limit(0)).count() == docs.count()


def test_secrets_are_redacted(spark):
    rows = [(1, None), (2, ""), (3, "say password = hunter42x now"), (4, "key AKIA" + "Q7" * 10), (5, "token: abc")]
    assert [r.text for r in secrets.redact_secrets(table(spark, rows)).sort("doc_id").collect()] == [
        None, "", "say password = [secret] now", "key [secret]", "token: abc"]
    counts = secrets.secret_scan(table(spark, rows)).sort("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in counts] == [(0, 0, 0), (0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 0)]
