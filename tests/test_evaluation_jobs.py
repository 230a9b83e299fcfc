"""Near copies, report intervals and calibration against plain versions. Texts are made up for the tests."""

import os
import random

import numpy as np
import pytest

from shabda.functions.text import clean_devanagari
from shabda.operators import near_copies
from shabda.operators.intervals import f1_intervals
from shabda.operators.metrics import classification_report
from shabda.operators.near_copies import nearly_equal
from shabda.plans import corpus_jobs, evaluation_jobs, hate_nb_jobs, logistic_jobs
from shabda.session import checkpoint_root
from shabda.sources import tables as tb


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _pieces(text):
    return {text[i:i + 3] for i in range(len(text) - 2)} or {text}


def _similarity(a, b):
    a, b = _pieces(a), _pieces(b)
    return len(a & b) / len(a | b)


def _check_near_copies(found, texts, others):
    """Every match is exact and allowed, equal texts are all there, and few others are missing."""
    assert len({t for t, _, _ in found}) == len(found)
    for text, match, similarity in found:
        assert match in others and similarity == pytest.approx(_similarity(text, match)) and similarity >= 0.8
    assert {t for t, m, _ in found if t == m} == texts & others
    near = {t for t in texts - others if max((_similarity(t, o) for o in others), default=0) >= 0.8}
    assert len(near - {t for t, _, _ in found}) <= 0.1 * len(near)
    return near


def test_near_copies_match_a_comparison_of_all_pairs(spark):
    checkpoint_root(spark)
    rng = random.Random(5)
    letters = "कखगघचछजझटठडढ 😀"
    base = ["".join(rng.choices(letters, k=rng.randrange(20, 90))) for _ in range(60)]

    def edited(text):
        chars = list(text)
        for _ in range(rng.randrange(1, 4)):
            chars[rng.randrange(len(chars))] = rng.choice(letters)
        return "".join(chars)

    template = "".join(rng.choices(letters, k=70))
    others = set(base) | {edited(template) for _ in range(150)} | {"ab", "a", "xyz"}
    texts = {edited(t) for t in base * 3} | {edited(template) for _ in range(60)} | set(base[:5]) | {"ab", "b", "xy", "xyzxyz"}
    frames = [spark.createDataFrame([(t,) for t in [*rows, *rows, None, ""]], "text string") for rows in (texts, others)]
    near = _check_near_copies([tuple(r) for r in nearly_equal(*frames).collect()], texts, others)
    assert len(near) > 100
    empty = frames[1].filter("text = 'none'")
    assert nearly_equal(frames[0], empty).count() == nearly_equal(empty, frames[1]).count() == 0


def test_bands_hold_numbers_instead_of_texts(spark):
    texts = near_copies._numbered(spark.createDataFrame([("b text",), ("a text",), ("c",)], "text string"), "n")
    assert [r.text for r in texts.orderBy("n").collect()] == ["a text", "b text", "c"]
    bands = near_copies._banded(texts, "n")
    assert bands.dtypes == [("n", "bigint"), ("band", "bigint")] and bands.count() == 3 * near_copies.BANDS


def test_near_copy_leakage_holds_all_exact_leaks(spark, small):
    rows = {r.post_id: r for r in corpus_jobs.near_copy_leakage(spark, small).collect()}
    blank = {r.post_id for r in tb.hate_posts(spark, small).filter(~(clean_devanagari("text") > "")).collect()}
    exact = {r.post_id for r in corpus_jobs.split_leakage(spark, small).collect()} - blank
    assert {i for i, r in rows.items() if r.similarity == 1 and r.clean_text == r.train_text} == exact


def test_intervals_match_plain_resampling(spark):
    rng = random.Random(6)
    rows = [(s, rng.choice("aabc"), rng.choice("ab")) for s in ["valid"] * 80 + ["test"] * 15] + [("one", "a", "a")]
    scored = spark.createDataFrame(rows, "split string, label string, prediction string")
    found = {(r.split, r.label): r for r in f1_intervals(scored, "label", "prediction", ("split",)).collect()}
    report = {(r.split, r.label): r.f1 for r in classification_report(scored, "label", "prediction").collect()}
    assert {k: r.f1 for k, r in found.items()} == pytest.approx(report)
    for split in ("valid", "test", "one"):
        own = [(t, p) for s, t, p in rows if s == split]
        labels = sorted({x for row in own for x in row})
        values = {key: [] for key in [*labels, "macro avg", "weighted avg", "accuracy"]}
        for _ in range(3000):
            drawn = rng.choices(own, k=len(own))
            f1 = [2 * sum(t == p == c for t, p in drawn) / max(sum((t == c) + (p == c) for t, p in drawn), 1) for c in labels]
            for c, x in zip(labels, f1):
                values[c].append(x)
            values["macro avg"].append(sum(f1) / len(f1))
            values["weighted avg"].append(sum(x * sum(t == c for t, _ in drawn) for c, x in zip(labels, f1)) / len(drawn))
            values["accuracy"].append(sum(t == p for t, p in drawn) / len(drawn))
        for label, x in values.items():
            x, r = np.array(x), found[split, label]
            assert (x < r.f1_low - 1e-9).mean() <= 0.05 and (x <= r.f1_low + 1e-9).mean() >= 0.01
            assert (x > r.f1_high + 1e-9).mean() <= 0.05 and (x >= r.f1_high - 1e-9).mean() >= 0.01


def test_intervals_cover_the_three_reports(spark, small):
    rows = {(r.model, r.split, r.label): r.f1 for r in evaluation_jobs.model_report_intervals(spark, small).collect()}
    reports = {"hate_nb": hate_nb_jobs.hate_nb_train_report, "hate_lr": logistic_jobs.hate_lr_train_report,
               "emotion_lr": logistic_jobs.emotion_lr_train_report}
    assert rows == pytest.approx({(m, r.split, r.label): r.f1 for m, job in reports.items() for r in job(spark, small).collect()})


def test_calibration_is_the_best_rising_function(spark, small):
    rows = evaluation_jobs.hate_probability_calibration(spark, small).collect()
    valid = sorted((r.hof_prob, r.label == "HOF", r.calibrated_prob) for r in rows if r.split == "valid")
    p, y, got = (np.array(c, dtype=float) for c in zip(*valid))
    steps = np.unique(p)
    first, last = np.searchsorted(p, steps), np.searchsorted(p, steps, side="right")
    # The least-squares rising fit at a value: the largest, over starts, of the least mean up to any later end.
    best = [max(min(y[a:b].mean() for b in last[i:]) for a in first[:i + 1]) for i in range(len(steps))]
    assert got == pytest.approx(np.repeat(best, last - first))
    assert got.mean() == pytest.approx(y.mean())
    test = [r for r in rows if r.split == "test"]
    assert [r.calibrated_prob for r in test] == pytest.approx(np.interp([r.hof_prob for r in test], steps, best))
    for r in rows:
        own = [x for x in rows if x.split == r.split]
        assert r.brier_raw == pytest.approx(np.mean([(x.hof_prob - (x.label == "HOF")) ** 2 for x in own]))
        assert r.brier_calibrated == pytest.approx(np.mean([(x.calibrated_prob - (x.label == "HOF")) ** 2 for x in own]))
    assert all(r.brier_calibrated <= r.brier_raw for r in rows if r.split == "valid")
    again = evaluation_jobs.load_calibration(spark, small).transform(spark.createDataFrame(
        [(r.hof_prob,) for r in test], "hof_prob double")).collect()
    assert [r.calibrated_prob for r in again] == pytest.approx([r.calibrated_prob for r in test])
