"""L2-regularised logistic regression on unigram TF-IDF, trained by distributed Newton steps.

The objective is the summed log-loss plus half the squared L2 norm of the weights
(C = 1, intercepts not penalised, no feature standardisation):

    minimise  sum_d logloss(d) + ||W||^2 / 2

Newton's method with conjugate gradients works on this summed loss. It measures each weight in
units of the curvature that the training rows give it, as frequent terms would otherwise slow it
down the more, the more rows there are; the minimum stays where it is. Where that is not enough, a
sample of the rows estimates how the weights depend on each other. Each pass over the data
computes one vector for each partition and adds them up in a task, so the driver receives a
single vector. Two classes use one weight vector, that of the second
class; more use softmax, whose intercepts sum to zero.

Features are built with built-in stages only - ``CountVectorizerModel`` from the fixed
vocabulary, ``ElementwiseProduct`` with the IDF vector and ``Normalizer(p=2)`` - so the
whole model is a ``PipelineModel`` that saves, reloads and scores batch or stream alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shabda.operators.features import LOGISTIC_BASIC_SPEC, FeatureSpec, Vocabulary
from shabda.operators.labels import LabelDictionary, fit_labels, require_two_classes
from shabda.operators.newton import newton_cg
from shabda.operators.persist import read_meta, write_meta

# Largest gradient component of the summed loss at which a fit has converged.
TOLERANCE = 1e-6
# About as many rows estimate the curvature on the driver. They only choose the steps of a fit;
# its loss, gradient and curvature come from all rows.
SAMPLE_ROWS = 50_000
PAIRS_AT_ONCE = 4_000_000    # products of a row's values added up at once

_TERMS, _COUNTS, _TFIDF, _FEATURES = "_lr_terms", "_lr_counts", "_lr_tfidf", "_lr_features"
_RAW, _PROB, _PRED = "_lr_raw", "_lr_probability", "_lr_prediction"


def feature_stages(vocab: Vocabulary) -> list:
    return [vocab.counter(_TERMS, _COUNTS),
            ElementwiseProduct(scalingVec=Vectors.dense(vocab.idf), inputCol=_COUNTS,
                               outputCol=_TFIDF),
            Normalizer(p=2.0, inputCol=_TFIDF, outputCol=_FEATURES)]


@dataclass
class LogisticTextModel:
    spec: FeatureSpec
    vocabulary: Vocabulary
    labels: LabelDictionary
    pipeline: PipelineModel
    n_docs: int
    label_type: str = "string"

    @property
    def classifier(self) -> LogisticRegressionModel:
        return self.pipeline.stages[-1]

    def transform(self, df: DataFrame, text_col: str, prefix: str,
                  terms_col: str | None = None) -> DataFrame:
        """Add ``{prefix}prob`` (array by class code), ``{prefix}code`` and ``{prefix}label``.

        ``text_col`` holds raw text; it is cleaned with the model's own profile. Pass
        ``terms_col`` to reuse terms already computed with the same feature spec.
        """
        terms = F.col(terms_col) if terms_col else self.spec.terms(text_col)
        out = df.withColumn(_TERMS, terms)
        out = self.pipeline.transform(out)
        out = (out.withColumn(f"{prefix}prob", vector_to_array(_PROB))
                  .withColumn(f"{prefix}code", F.col(_PRED).cast("int")))
        out = out.drop(_TERMS, _COUNTS, _TFIDF, _FEATURES, _RAW, _PROB, _PRED)
        return out.withColumn(f"{prefix}label", self.labels.decode(f"{prefix}code"))

    def coefficient_rows(self) -> list[tuple[str, str, float]]:
        """(label, term, coef) rows, intercepts under the term '(intercept)'.

        Binary models have one weight vector (for the second class); it is reported
        under the second label.
        """
        clf = self.classifier
        rows = []
        if clf.numClasses == 2:
            coef = clf.coefficients.toArray()
            lab = self.labels.label_strings[1]
            rows += [(lab, t, float(v)) for t, v in zip(self.vocabulary.terms, coef)]
            rows.append((lab, "(intercept)", float(clf.intercept)))
        else:
            matrix = clf.coefficientMatrix.toArray()
            intercepts = clf.interceptVector.toArray()
            for c, lab in enumerate(self.labels.label_strings):
                rows += [(lab, t, float(v)) for t, v in zip(self.vocabulary.terms, matrix[c])]
                rows.append((lab, "(intercept)", float(intercepts[c])))
        return rows

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"kind": "logistic", "spec": self.spec.to_dict(),
                "labels": self.labels.label_strings, "label_type": self.label_type,
                "n_docs": self.n_docs}
        write_meta(spark, f"{path}/meta", meta)
        self.vocabulary.to_frame(spark).write.mode("overwrite").parquet(f"{path}/vocabulary")
        self.pipeline.write().overwrite().save(f"{path}/pipeline")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticTextModel:
        meta = read_meta(spark, f"{path}/meta")
        if meta.get("kind") != "logistic":
            raise ValueError(f"{path} does not hold a logistic model")
        vocab = Vocabulary.from_frame(spark.read.parquet(f"{path}/vocabulary"), meta["n_docs"])
        values = [int(v) for v in meta["labels"]] if meta["label_type"] == "int" else meta["labels"]
        return cls(FeatureSpec(**meta["spec"]), vocab, LabelDictionary(tuple(values)),
                   PipelineModel.load(f"{path}/pipeline"), meta["n_docs"], meta["label_type"])


@dataclass
class _Block:
    """The training rows of one partition: labels, and the features as (row, column, value)."""

    label: np.ndarray
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def read(cls, rows: Iterator) -> Iterator[_Block]:
        rows = [(r[0], r[1].indices, r[1].values) for r in rows]
        if rows:
            sizes = [len(r[1]) for r in rows]
            yield cls(np.array([r[0] for r in rows], np.int64), np.repeat(np.arange(len(rows)), sizes),
                      np.concatenate([r[1] for r in rows]), np.concatenate([r[2] for r in rows]))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Linear score of every row (down) and class (across); the last column of x is the intercept."""
        n = len(self.label)
        return np.stack([np.bincount(self.row, w[self.column] * self.value, n) + w[-1] for w in x], axis=1)

    def chances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every row and class, and each row's log-loss."""
        scores = self.scores(x)
        if len(x) == 1:
            scores = np.concatenate([np.zeros_like(scores), scores], axis=1)
        scores -= scores.max(axis=1, keepdims=True)
        total = np.log(np.exp(scores).sum(axis=1))
        return np.exp(scores - total[:, None])[:, -len(x):], total - scores[np.arange(len(scores)), self.label]

    def spread(self, by_row: np.ndarray, size: int) -> np.ndarray:
        """Derivatives by weight, from derivatives by score."""
        return np.stack([np.append(np.bincount(self.column, d[self.row] * self.value, size - 1), d.sum())
                         for d in by_row.T])

    def slope(self, x: np.ndarray) -> np.ndarray:
        """The loss, then its gradient."""
        chance, loss = self.chances(x)
        known = self.label[:, None] == np.arange(len(x)) + (len(x) == 1)
        return np.append(loss.sum(), self.spread(chance - known, x.shape[1]))

    def bend(self, x: np.ndarray, v: np.ndarray) -> np.ndarray:
        """The Hessian times v."""
        chance, _ = self.chances(x)
        pull = chance * self.scores(v)
        return self.spread(pull - chance * pull.sum(axis=1, keepdims=True), x.shape[1]).ravel()

    def squares(self, terms: int) -> np.ndarray:
        """Sum of the squared values by weight."""
        return np.append(np.bincount(self.column, self.value ** 2, terms), len(self.label))

    def some(self, share: float) -> _Block:
        """A random share of the rows."""
        kept = np.random.default_rng(len(self.label)).random(len(self.label)) < share
        cells = kept[self.row]
        return _Block(self.label[kept], (np.cumsum(kept) - 1)[self.row[cells]], self.column[cells], self.value[cells])

    def add_products(self, total: np.ndarray, by_row: np.ndarray) -> None:
        """Add every row's products of two values, times a factor by row, by both weights."""
        n, last = len(self.label), len(total) - 1
        row = np.append(self.row, np.arange(n))
        order = np.argsort(row, kind="stable")
        row, column = row[order], np.append(self.column, np.full(n, last))[order]
        value = np.append(self.value, np.ones(n))[order]
        sizes = np.bincount(row, minlength=n)
        starts, sizes = (np.cumsum(sizes) - sizes)[row], sizes[row]
        parts = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS_AT_ONCE)) + 1
        for at in np.split(np.arange(len(row)), parts):
            a = np.repeat(at, sizes[at])
            b = np.arange(len(a)) + np.repeat(starts[at] - np.cumsum(sizes[at]) + sizes[at], sizes[at])
            np.add.at(total.reshape(-1), column[a] * len(total) + column[b],
                      (by_row[row[a]] * value[a] * value[b]).astype(total.dtype))


def _total(vectors: RDD) -> np.ndarray:
    """The sum of all vectors, added up before it reaches the driver."""
    return vectors.map(lambda v: (0, v)).reduceByKey(np.add, 1).values().first()


def _inverse(lower: np.ndarray) -> np.ndarray:
    """Inverse of a lower triangular matrix."""
    half = len(lower) // 2
    if half < 100:
        return np.linalg.inv(lower)
    inverse = np.zeros_like(lower)
    inverse[:half, :half], inverse[half:, half:] = _inverse(lower[:half, :half]), _inverse(lower[half:, half:])
    inverse[half:, :half] = -inverse[half:, half:] @ (lower[half:, :half] @ inverse[:half, :half])
    return inverse


def _undo_curvature(sample: list[_Block], share: float, x: np.ndarray, squares: np.ndarray,
                    penalty: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Roughly the inverse of the Hessian at x, from a sample that holds a share of the rows.

    Each class has a matrix of its own; several classes are tied by weights that sum to zero. Terms
    that are rarer in the sample than among all rows get the missing curvature on the diagonal.
    """
    chances = [b.chances(x)[0] for b in sample]
    missing = np.maximum(0, squares - sum(b.squares(len(squares) - 1) for b in sample) / share)
    roots = []
    for k in range(len(x)):
        total = np.zeros((len(squares), len(squares)), np.float32)
        by_row = [c[:, k] * (1 - c[:, k]) if len(x) == 1 else c[:, k] for c in chances]
        for block, weight in zip(sample, by_row):
            block.add_products(total, weight / share)
        size = np.sqrt(total.diagonal() + missing * np.concatenate(by_row).mean() + penalty + 1e-9)
        total /= size[:, None].astype(np.float32)
        total /= size.astype(np.float32)
        np.fill_diagonal(total, 1 + 1e-5)
        roots.append((_inverse(np.linalg.cholesky(total)), size))

    def undo(v: np.ndarray) -> np.ndarray:
        if len(v) > 1:
            v = v - v.mean(axis=0)
        out = np.stack([(root.T @ (root @ (row / size).astype(np.float32))) / size for (root, size), row in zip(roots, v)])
        return out - out.mean(axis=0) if len(v) > 1 else out

    return undo


def minimise(blocks: RDD, classes: int, terms: int, c: float = 1.0) -> np.ndarray:
    """Weights by class (one row if there are two) and term, the intercept last."""
    shape = (1 if classes == 2 else classes, terms + 1)
    penalty = np.append(np.full(terms, 1 / c), 0.0)
    # Square root of the curvature by weight where all classes are equally likely.
    squares = _total(blocks.map(lambda b: b.squares(terms)))
    unit = np.sqrt(squares * (classes - 1) / classes ** 2 + penalty)
    share = min(1.0, SAMPLE_ROWS / squares[-1])
    sample: list[_Block] = []

    def loss(flat: np.ndarray) -> tuple[float, np.ndarray]:
        x = flat.reshape(shape) / unit
        total = _total(blocks.map(lambda b: b.slope(x)))
        return total[0] + 0.5 * (penalty * x ** 2).sum(), ((total[1:].reshape(shape) + penalty * x) / unit).ravel()

    def curvature(flat: np.ndarray, direction: np.ndarray) -> np.ndarray:
        x, v = flat.reshape(shape) / unit, direction.reshape(shape) / unit
        return ((_total(blocks.map(lambda b: b.bend(x, v))).reshape(shape) + penalty * v) / unit).ravel()

    def estimate(flat: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        if not sample:
            sample.extend(blocks.map(lambda b: b.some(share)).collect())
        undo = _undo_curvature(sample, share, flat.reshape(shape) / unit, squares, penalty)
        return lambda v: (undo(v.reshape(shape) * unit) * unit).ravel()

    tolerance = np.broadcast_to(TOLERANCE / unit, shape).ravel()
    return newton_cg(loss, curvature, np.zeros(shape).ravel(), tolerance, estimate=estimate)[0].reshape(shape) / unit


def _classifier(spark: SparkSession, weights: np.ndarray, classes: int) -> LogisticRegressionModel:
    """MLlib's model with given weights, which scores and saves like any other."""
    matrix = DenseMatrix(len(weights), weights.shape[1] - 1, weights[:, :-1].ravel(), isTransposed=True)
    java = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel", f"logistic-{classes}",
        _py2java(spark.sparkContext, matrix), _py2java(spark.sparkContext, Vectors.dense(weights[:, -1])),
        classes, classes > 2)
    model = LogisticRegressionModel(java)
    model._resetUid(java.uid())
    return (model.setFeaturesCol(_FEATURES).setPredictionCol(_PRED)
            .setRawPredictionCol(_RAW).setProbabilityCol(_PROB))


def fit_logistic(train: DataFrame, text_col: str, label_col: str = "label",
                 spec: FeatureSpec = LOGISTIC_BASIC_SPEC, c: float = 1.0) -> LogisticTextModel:
    """Fit vocabulary, IDF and the classifier on training rows only; fails without convergence."""
    labels = fit_labels(train, label_col)
    require_two_classes(labels, "logistic regression")
    label_type = "int" if isinstance(labels.labels[0], int) else "string"
    docs = train.select(labels.encode(label_col).alias("_lr_label"), spec.terms(text_col).alias(_TERMS))
    docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = docs.count()
        vocab = Vocabulary.fit(docs, spec, _TERMS, n_docs=n)
        features = PipelineModel(stages=feature_stages(vocab))
        blocks = features.transform(docs).select("_lr_label", _FEATURES).rdd.mapPartitions(_Block.read)
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            weights = minimise(blocks, labels.size, len(vocab.terms), c)
        finally:
            blocks.unpersist()
    finally:
        docs.unpersist()
    clf = _classifier(train.sparkSession, weights, labels.size)
    pipeline = PipelineModel(stages=feature_stages(vocab) + [clf])
    return LogisticTextModel(spec, vocab, labels, pipeline, int(n), label_type)
