"""Threshold sweep, model selection and stored models against plain versions. Texts are made up for the tests."""

import os
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shabda.operators.features import NAIVE_BAYES_SPEC
from shabda.operators.model_selection import fit_candidates, predict_with_each
from shabda.operators.naive_bayes import fit_naive_bayes
from shabda.operators.thresholds import threshold_sweep
from shabda.plans import hate_nb_jobs, logistic_jobs, models, moderation_jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_threshold_sweep_matches_a_count_for_each_threshold(spark):
    rng = random.Random(3)
    rows = [(s, rng.choice([0.0, 1.0, rng.random(), 0.0499, 0.0501]), rng.random() < 0.4) for s in ["valid"] * 150 + ["test"] * 60]
    df = spark.createDataFrame(rows, "split string, p double, hit boolean")
    found = {(r.split, r.threshold_pct): r for r in
             threshold_sweep(df, F.col("p"), F.col("hit"), ("valid", "test", "none"), "valid").collect()}
    assert set(found) == {(s, t) for s in ("valid", "test", "none") for t in range(5, 100, 5)}
    f1 = {}
    for (split, t), r in found.items():
        flagged = [hit for s, p, hit in rows if s == split and p >= t / 100]
        positives = sum(hit for s, _, hit in rows if s == split)
        f1[split, t] = 2 * sum(flagged) / max(len(flagged) + positives, 1)
        assert (r.n_flagged, r.precision, r.recall, r.f1) == pytest.approx(
            (len(flagged), sum(flagged) / max(len(flagged), 1), sum(flagged) / max(positives, 1), f1[split, t]))
    best = max(range(5, 100, 5), key=lambda t: (f1["valid", t], -t))
    assert {t for (_, t), r in found.items() if r.chosen} == {best}


def test_candidates_equal_models_fitted_alone(spark):
    rng = random.Random(4)
    words = [f"शब्द{c}" for c in "कखगघचछजझटठ"]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(12))), rng.choice(["HOF", "NOT"])) for _ in range(120)]
    train = spark.createDataFrame(rows + [(None, "NOT"), ("", "HOF"), rows[0], rows[0]], "text string, label string")
    specs = [replace(NAIVE_BAYES_SPEC, ngram_max=n, max_features=k) for n in (1, 2, 3) for k in (4, 60)]
    together = fit_candidates(train, "text", "label", specs)
    predicted = predict_with_each(together, train.withColumn("id", F.monotonically_increasing_id()), "text").collect()
    for i, (spec, model) in enumerate(zip(specs, together)):
        alone = fit_naive_bayes(train, "text", "label", spec)
        assert (model.vocabulary, model.class_counts, model.spec) == (alone.vocabulary, alone.class_counts, spec)
        for one, other in zip(model.theta, alone.theta):
            assert one == pytest.approx(other, abs=1e-12)
        labels = alone.transform(train.withColumn("id", F.monotonically_increasing_id()), "text").collect()
        assert {r.id: r.prediction for r in predicted if r.model == i} == {r.id: r.nb_label for r in labels}


def test_model_selection_looks_at_valid_posts_only(spark, small):
    rows = moderation_jobs.nb_model_selection(spark, small).collect()
    assert len(rows) == 9 and all(r.n_terms <= r.max_terms for r in rows)
    best = min(rows, key=lambda r: (-r.valid_macro_f1, r.max_ngram, r.max_terms))
    assert [r for r in rows if r.chosen] == [best] == [r for r in rows if r.test_macro_f1 is not None]
    report = {(r.split, r.label): r.f1 for r in hate_nb_jobs.hate_nb_train_report(spark, small).collect()}
    whole = next(r for r in rows if (r.max_ngram, r.max_terms) == (3, 10_000))
    assert whole.valid_macro_f1 == pytest.approx(report["valid", "macro avg"])


def test_thresholds_agree_with_the_stored_model(spark, small):
    rows = [r for r in moderation_jobs.hate_threshold_report(spark, small).collect() if r.split == "valid"]
    predicted = logistic_jobs.lr_predict_binary(spark, small).collect()
    for r in rows:
        assert r.n_flagged == pytest.approx(sum(1 - p.prob_not >= r.threshold_pct / 100 for p in predicted), abs=1)


@pytest.mark.parametrize("job, name", [(hate_nb_jobs.hate_nb_train_report, models.HATE_NB), (hate_nb_jobs.nb_fit, models.HATE_NB),
                                       (logistic_jobs.hate_lr_train_report, models.HATE_LR),
                                       (logistic_jobs.lr_fit_binary, models.HATE_LR),
                                       (logistic_jobs.emotion_lr_train_report, models.EMOTION_LR)])
def test_fits_are_saved_for_scoring(spark, small, monkeypatch, job, name):
    before = models.saved_model(spark, small, name) or ""
    job(spark, small)
    assert models.saved_model(spark, small, name) > before
    monkeypatch.setattr(models, "_LOADED", {})
    monkeypatch.setattr(models.ModelRecipe, "fit", lambda *a: pytest.fail("trained again"))
    assert models.load_model(spark, small, name).vocabulary.size


def test_logistic_reports_count_the_stored_models_predictions(spark, small):
    """The reports' values, worked out from the predictions that other jobs return."""
    for report_job, predict_job, split in ((logistic_jobs.hate_lr_train_report, logistic_jobs.lr_predict_binary, "valid"),
                                           (logistic_jobs.emotion_lr_train_report, logistic_jobs.lr_predict, "validation")):
        report = {r.label: r for r in report_job(spark, small).collect()}
        rows = [(str(r.label), r.prediction) for r in predict_job(spark, small).collect()]
        f1 = {}
        for label in {x for row in rows for x in row}:
            hits, truth = sum(t == p == label for t, p in rows), sum(t == label for t, _ in rows)
            found = sum(p == label for _, p in rows)
            f1[label] = 2 * hits / (truth + found)
            r = report[label]
            assert (r.split, r.precision, r.recall, r.f1, r.support) == pytest.approx(
                (split, hits / found if found else 0.0, hits / truth if truth else 0.0, f1[label], truth))
        assert report["macro avg"].f1 == pytest.approx(sum(f1.values()) / len(f1))
        assert report["accuracy"].f1 == pytest.approx(sum(t == p for t, p in rows) / len(rows))
        assert len(report) == len(f1) + 3
