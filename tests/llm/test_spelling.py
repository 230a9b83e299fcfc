"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from shabda.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts, least_length, least_count, times):
    runs = (re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()) for t in texts)
    n = {w: c for w, c in Counter(w for found in runs for w in found).items() if len(w) >= least_length and c >= least_count}
    around = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, found in around.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(around[w]), n.get(form[w]) or 0) for w in n)


@pytest.mark.parametrize("cell, leaf", [(5_000, 24), (12, 2)])
def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch, cell, leaf):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    rng = random.Random(7)
    words = ["".join(rng.choices("abcé", k=rng.randrange(3, 8))) for _ in range(300)]
    words += ["wordly", "worldly", "world", "worl", "wor", "WORLD", "Éabc", "éabc", "aaaa", "aaaaa", "aaaaaa", "x×y÷z"]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=30)) for _ in range(250)]
    texts += [None, "", "1 2 3", texts[0], texts[0], "b" * 30_000, "b" * 30_000, "world " * 9_000 + "worl. " * 900 + "wor-" * 90]
    table = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = spelling.spelling_variants(table, least_length=3, least_count=2, times=3).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found) == plain_variants(
        texts, 3, 2, 3)


def test_no_texts_have_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "text string"), times=1)
