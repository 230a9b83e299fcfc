"""TF-IDF, Naive Bayes, logistic regression and label dictionaries on small built rows."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import SparseVector

from shabda.functions.tokens import tokenize, word_ngrams
from shabda.operators import logistic
from shabda.operators.features import FeatureSpec, Vocabulary, term_stats, top_k_vocabulary
from shabda.operators.labels import fit_labels
from shabda.operators.logistic import LogisticTextModel, _Block, _total, fit_logistic, minimise
from shabda.operators.naive_bayes import NaiveBayesTextModel, fit_naive_bayes

# Latin text keeps the arithmetic readable; the basic profile leaves it unchanged.
SPEC = FeatureSpec("basic", ngram_max=3, max_features=10_000, min_df=2, sublinear=True)
TRAIN = [("aa aa bb", "HOF"), ("aa bb", "HOF"), ("bb cc", "NOT"), ("cc dd", "NOT"), ("cc", "NOT")]


@pytest.fixture(scope="module")
def nb_model(spark):
    train = spark.createDataFrame(TRAIN, "text string, label string")
    return fit_naive_bayes(train, "text", "label", SPEC)


def test_tokens_and_ngrams(spark):
    df = spark.createDataFrame([("A b, CD ef_1 \u00dcn\u00ef",), (None,), ("x",), ("ab cd",)], "t string")
    rows = df.select(tokenize("t").alias("tok")).select("tok", word_ngrams("tok").alias("g")).collect()
    assert rows[0].tok == ["cd", "ef_1", "\u00fcn\u00ef"]
    u = "\u00fcn\u00ef"
    assert rows[0].g == ["cd", "ef_1", u, "cd ef_1", f"ef_1 {u}", f"cd ef_1 {u}"]
    assert rows[1].tok == [] and rows[1].g == []
    assert rows[2].tok == [] and rows[2].g == []
    assert rows[3].g == ["ab", "cd", "ab cd"]


def test_term_stats_match_counting(spark):
    docs = [["b", "a", "b", "c", "b"], [], None, ["z", "a"], ["x", "x"]]
    df = spark.createDataFrame([(d,) for d in docs], "terms array<string>")
    want = {t: (sum(t in d for d in docs if d), sum(d.count(t) for d in docs if d)) for t in "abcxz"}
    assert {r.term: (r.df, r.cf) for r in term_stats(df).collect()} == want
    assert {r.term for r in term_stats(df, min_df=2).collect()} == {"a"}


def test_vocabulary_ties_and_cap(spark):
    stats = spark.createDataFrame([("b", 2, 5), ("a", 2, 5), ("c", 3, 9), ("d", 2, 1)],
                                  "term string, df bigint, cf bigint")
    rows = top_k_vocabulary(stats, 2).orderBy("term_id").collect()
    assert [(r.term, r.term_id) for r in rows] == [("a", 0), ("c", 1)]


def test_worked_example_vocabulary_and_idf(spark, nb_model):
    vocab = nb_model.vocabulary
    assert vocab.terms == ["aa", "aa bb", "bb", "cc"]
    assert vocab.n_docs == 5
    assert vocab.idf == pytest.approx([1.693147, 1.693147, 1.405465, 1.405465], abs=1e-6)


def test_worked_example_weights(spark, nb_model):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TRAIN)], "i int, text string")
    rows = nb_model.featurize(docs, "text", prefix="").orderBy("i").collect()
    dense = [[0.0] * 4 for _ in rows]
    for d, r in zip(dense, rows):
        for i, w in zip(r.term_ids, r.weights):
            d[i] = w
    expected = [[0.793254, 0.468509, 0.388905, 0], [0.609818, 0.609818, 0.506204, 0],
                [0, 0, 0.707107, 0.707107], [0, 0, 0, 1], [0, 0, 0, 1]]
    for got, want in zip(dense, expected):
        assert got == pytest.approx(want, abs=1e-6)


def test_worked_example_theta_and_scores(spark, nb_model):
    assert nb_model.labels.label_strings == ["HOF", "NOT"]
    assert nb_model.theta[0] == pytest.approx([-1.121552, -1.266737, -1.359024, -1.998301], abs=1e-6)
    assert nb_model.theta[1] == pytest.approx([-2.003399, -2.003399, -1.468599, -0.693147], abs=1e-6)
    for c in range(2):
        assert sum(math.exp(t) for t in nb_model.theta[c]) == pytest.approx(1.0, abs=1e-12)
    docs = spark.createDataFrame([(0, "aa bb"), (1, "cc cc"), (2, "zz"), (3, None)], "i int, text string")
    rows = nb_model.transform(docs, "text").orderBy("i").collect()
    assert rows[0].nb_scores == pytest.approx([-3.060658, -3.697656], abs=1e-6)
    assert rows[1].nb_scores == pytest.approx([-2.914591, -1.203973], abs=1e-6)
    assert rows[2].nb_scores == pytest.approx([-0.916291, -0.510826], abs=1e-6)
    assert [r.nb_label for r in rows] == ["HOF", "NOT", "NOT", "NOT"]


def test_theta_agrees_with_mllib(spark, nb_model):
    """MLlib's multinomial Naive Bayes smooths the prior, but its theta is the same."""
    docs = spark.createDataFrame([(i, t, lab) for i, (t, lab) in enumerate(TRAIN)],
                                 "i int, text string, label string")
    weighted = nb_model.featurize(docs, "text", prefix="").collect()
    rows = [(SparseVector(4, r.term_ids, r.weights), float(r.label == "NOT")) for r in weighted]
    vec = spark.createDataFrame(rows, ["features", "y"])
    mllib = NaiveBayes(labelCol="y", smoothing=1.0, modelType="multinomial").fit(vec)
    assert np.allclose(mllib.theta.toArray(), np.array(nb_model.theta), atol=1e-9)


def test_model_round_trip(spark, nb_model, scratch):
    nb_model.save(spark, f"{scratch}/nb")
    loaded = NaiveBayesTextModel.load(spark, f"{scratch}/nb")
    docs = spark.createDataFrame([(0, "aa bb cc"), (1, "dd"), (2, "")], "i int, text string")
    a = nb_model.transform(docs, "text").orderBy("i").collect()
    b = loaded.transform(docs, "text").orderBy("i").collect()
    assert [(r.nb_scores, r.nb_label) for r in a] == [(r.nb_scores, r.nb_label) for r in b]


def test_empty_vocabulary_fails(spark):
    train = spark.createDataFrame([("aa", "HOF"), ("bb", "NOT")], "text string, label string")
    with pytest.raises(ValueError, match="empty vocabulary"):
        fit_naive_bayes(train, "text", "label", SPEC)


def test_one_class_fails(spark):
    train = spark.createDataFrame([("aa", "HOF"), ("aa", "HOF")], "text string, label string")
    with pytest.raises(ValueError, match="fewer than two classes"):
        fit_logistic(train, "text")


def test_label_dictionary_orders(spark):
    strings = spark.createDataFrame([("NOT",), ("NOT",), ("HOF",)], "label string")
    assert fit_labels(strings).labels == ("HOF", "NOT")
    ints = spark.createDataFrame([(10,), (2,), (-1,)], "label int")
    labels = fit_labels(ints)
    assert labels.labels == (-1, 2, 10)
    df = spark.createDataFrame([(2,), (10,), (-1,)], "label int")
    coded = df.select(labels.encode("label").alias("c")).collect()
    assert [r.c for r in coded] == [1, 2, 0]
    decoded = df.select(labels.decode(labels.encode("label")).alias("d")).collect()
    assert [r.d for r in decoded] == ["2", "10", "-1"]


def test_unknown_label_fails(spark):
    labels = fit_labels(spark.createDataFrame([("HOF",), ("NOT",)], "label string"))
    df = spark.createDataFrame([("HOF",), ("MAYBE",)], "label string")
    with pytest.raises(Exception, match="not in the training dictionary"):
        df.select(labels.encode("label")).collect()
    codes = spark.createDataFrame([(0,), (7,)], "c int")
    with pytest.raises(Exception, match="unknown class code"):
        codes.select(labels.decode("c")).collect()


def _objective_gradient(model: LogisticTextModel, spark, rows):
    """Gradient of sum logloss + ||W||^2 / 2 at the fitted model, computed in numpy."""
    df = spark.createDataFrame(rows, "text string, label string")
    feats = model.pipeline.stages[:-1]
    docs = df.select(model.labels.encode("label").alias("y"), model.spec.terms("text").alias("_lr_terms"))
    for stage in feats:
        docs = stage.transform(docs)
    data = docs.select("y", "_lr_features").collect()
    v = model.vocabulary.size
    x = np.zeros((len(data), v))
    y = np.array([r.y for r in data])
    for i, r in enumerate(data):
        x[i, r._lr_features.indices] = r._lr_features.values
    clf = model.classifier
    if clf.numClasses == 2:
        w = clf.coefficients.toArray()
        p = 1 / (1 + np.exp(-(x @ w + clf.intercept)))
        return np.concatenate([x.T @ (p - y) + w, [np.sum(p - y)]])
    w = clf.coefficientMatrix.toArray()
    b = clf.interceptVector.toArray()
    z = x @ w.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    onehot = np.eye(clf.numClasses)[y.astype(int)]
    return np.concatenate([((p - onehot).T @ x + w).ravel(), (p - onehot).sum(axis=0)])


LR_ROWS = [("good day fine", "POS"), ("good good", "POS"), ("bad day", "NEG"),
           ("awful bad", "NEG"), ("fine fine day", "POS"), ("bad awful awful", "NEG"),
           ("day", "NEU"), ("ok day", "NEU"), ("ok fine", "NEU"), ("good bad", "NEU")]


@pytest.mark.parametrize("classes", [2, 3])
def test_logistic_reaches_the_minimiser(spark, classes):
    rows = [r for r in LR_ROWS if classes == 3 or r[1] != "NEU"]
    train = spark.createDataFrame(rows, "text string, label string")
    model = fit_logistic(train, "text")
    grad = _objective_gradient(model, spark, rows)
    assert np.abs(grad).max() < 1e-4
    if classes == 3:
        assert np.allclose(model.classifier.interceptVector.toArray().sum(), 0, atol=1e-9)
        assert np.allclose(model.classifier.coefficientMatrix.toArray().sum(axis=0), 0, atol=1e-6)


def test_logistic_round_trip(spark, scratch):
    train = spark.createDataFrame(LR_ROWS, "text string, label string")
    model = fit_logistic(train, "text")
    model.save(spark, f"{scratch}/lr")
    loaded = LogisticTextModel.load(spark, f"{scratch}/lr")
    docs = spark.createDataFrame([(0, "good"), (1, None), (2, "zzz bad")], "i int, text string")
    a = model.transform(docs, "text", "m_").orderBy("i").collect()
    b = loaded.transform(docs, "text", "m_").orderBy("i").collect()
    assert [(r.m_prob, r.m_label) for r in a] == [(r.m_prob, r.m_label) for r in b]


def test_vocabulary_ignores_held_out_rows(spark):
    train = spark.createDataFrame([(["aa", "bb"],), (["aa"],)], "terms array<string>")
    vocab = Vocabulary.fit(train, FeatureSpec("basic", min_df=1, max_features=10), "terms")
    assert vocab.terms == ["aa", "bb"]
    stats = {r.term: (r.df, r.cf) for r in term_stats(train, "terms", 1).collect()}
    assert stats == {"aa": (2, 2), "bb": (1, 1)}


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(f"aa bb cc{i % 7} dd{i % 3}", "HOF" if i % 3 else "NOT") for i in range(60)]
    one = spark.createDataFrame(rows, "text string, label string").coalesce(1)
    many = spark.createDataFrame(rows, "text string, label string").repartition(7)
    a = fit_naive_bayes(one, "text", "label", SPEC)
    b = fit_naive_bayes(many, "text", "label", SPEC)
    assert a.vocabulary.terms == b.vocabulary.terms
    assert np.allclose(np.array(a.theta), np.array(b.theta), atol=1e-12)
    assert a.class_counts == b.class_counts


def test_weights_have_unit_or_zero_length(spark, nb_model):
    docs = spark.createDataFrame([(0, "aa bb aa bb cc"), (1, "zz yy"), (2, None), (3, "cc cc cc")],
                                 "i int, text string")
    for r in nb_model.featurize(docs, "text", prefix="").collect():
        norm = sum(w * w for w in r.weights)
        assert norm == pytest.approx(1.0, abs=1e-12) or (norm == 0 and r.weights == [])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c", "aa", "b c", "\u091c\u093c"]), max_size=12),
                min_size=20, max_size=20))
def test_term_stats_random(spark, docs):
    df = spark.createDataFrame([(d,) for d in docs], "terms array<string>")
    want = {t: (sum(t in d for d in docs), sum(d.count(t) for d in docs)) for t in {t for d in docs for t in d}}
    assert {r.term: (r.df, r.cf) for r in term_stats(df).collect()} == want


def test_logistic_converges_where_rows_outweigh_the_penalty(spark):
    rng = np.random.default_rng(5)
    rows, terms = 3000, 400
    column = np.minimum(rng.zipf(1.3, rows * 12) - 1, terms - 1)
    block = _Block(rng.integers(0, 3, rows), np.repeat(np.arange(rows), 12), column, rng.uniform(0.05, 0.5, len(column)))
    x = minimise(spark.sparkContext.parallelize([block], 1), 3, terms, c=1000)
    slope = block.slope(x)[1:].reshape(x.shape) + np.append(np.full(terms, 1e-3), 0) * x
    assert np.abs(slope).max() <= 1.1e-6
    assert abs(x[:, -1].sum()) < 1e-6


def test_logistic_converges_where_the_penalty_hardly_counts(spark, monkeypatch):
    """As on very large tables. All rows guide this fit, as they are few."""
    monkeypatch.setattr(logistic, "PAIRS_AT_ONCE", 5000)
    rng = np.random.default_rng(5)
    rows, terms = 3000, 400
    column = np.minimum(rng.zipf(1.3, rows * 12) - 1, terms - 1)
    block = _Block(rng.integers(0, 3, rows), np.repeat(np.arange(rows), 12), column, rng.uniform(0.05, 0.5, len(column)))
    x = minimise(spark.sparkContext.parallelize([block], 1), 3, terms, c=10_000)
    slope = block.slope(x)[1:].reshape(x.shape) + np.append(np.full(terms, 1e-4), 0) * x
    assert np.abs(slope).max() <= 1.1e-6


def test_sums_reach_the_driver_as_one_vector(spark):
    context = spark.sparkContext
    vectors = context.parallelize([np.full(3, float(i)) for i in range(9)], 9)
    context.setJobGroup("sum", "sum of vectors")
    try:
        assert _total(vectors).tolist() == [36.0] * 3
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("sum") for s in tracker.getJobInfo(job).stageIds]
    assert tracker.getStageInfo(max(stages)).numTasks == 1
