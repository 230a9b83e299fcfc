"""Multinomial Naive Bayes over sublinear TF-IDF weights, fitted by aggregation.

Fitting sums each class's unit-length TF-IDF vectors per vocabulary term. The per-row
weights are exploded to (class, term_id, weight) and summed with a partial aggregation,
so the shuffle carries at most (classes x vocabulary) rows per map task. The result -
class log priors and per-term log probabilities - is model-sized (bounded by the
vocabulary cap) and is kept on the driver.

    N(c,t)     = sum of x(d,t) over training documents of class c
    theta(c,t) = ln((N(c,t) + alpha) / (sum_t N(c,t) + alpha * V))
    prior(c)   = ln(n_c / n)                        (not smoothed)
    score(d,c) = prior(c) + sum_t x(d,t) * theta(c,t)

Scoring is row-local: every task looks up theta by term index in a constant array. A
document without vocabulary terms scores its log priors. The highest score wins; ties go
to the lowest class code.

MLlib's ``NaiveBayes`` smooths the prior, so it is not used for fitting; its ``theta``
agrees with this one and serves as a cross-check in the tests.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shabda.functions.literals import double_array
from shabda.operators.features import NAIVE_BAYES_SPEC, FeatureSpec, Vocabulary
from shabda.operators.labels import LabelDictionary, fit_labels, require_two_classes
from shabda.operators.persist import read_meta, write_meta


@dataclass
class NaiveBayesTextModel:
    """A fitted text classifier: featurisation spec, vocabulary, labels and weights."""

    spec: FeatureSpec
    vocabulary: Vocabulary
    labels: LabelDictionary
    class_counts: list[int]
    theta: list[list[float]]          # [class code][term_id]
    alpha: float = 1.0
    label_type: str = "string"
    extra: dict = field(default_factory=dict)

    @property
    def log_prior(self) -> list[float]:
        n = sum(self.class_counts)
        return [math.log(c / n) if c > 0 else float("-inf") for c in self.class_counts]

    # ------------------------------------------------------------------ scoring
    def featurize(self, df: DataFrame, text_col: str, prefix: str = "nb_") -> DataFrame:
        """Add ``{prefix}term_ids`` and ``{prefix}weights`` (sublinear TF-IDF, unit length)."""
        terms = f"{prefix}_terms"
        out = df.withColumn(terms, self.spec.terms(text_col))
        out = self.vocabulary.weights(out, terms, self.spec.sublinear, prefix=prefix)
        return out.drop(terms)

    def scores(self, ids: Column | str, weights: Column | str) -> list[Column]:
        """Joint log-likelihood of each class for row-local weight arrays."""
        out = []
        for code, prior in enumerate(self.log_prior):
            theta = double_array(self.theta[code])
            dot = F.aggregate(
                F.zip_with(ids, weights, lambda i, x: x * F.element_at(theta, i + 1)),
                F.lit(0.0), lambda acc, v: acc + v)
            out.append(F.lit(prior) + dot)
        return out

    def transform(self, df: DataFrame, text_col: str, prefix: str = "nb_") -> DataFrame:
        """Add ``{prefix}scores`` (array by class code), ``{prefix}code`` and ``{prefix}label``."""
        out = self.featurize(df, text_col, prefix)
        ids, weights = f"{prefix}term_ids", f"{prefix}weights"
        scores = f"{prefix}scores"
        out = out.withColumn(scores, F.array(*self.scores(ids, weights))).drop(ids, weights)
        code = (F.array_position(F.col(scores), F.array_max(scores)) - 1).cast("int")
        out = out.withColumn(f"{prefix}code", code)
        return out.withColumn(f"{prefix}label", self.labels.decode(f"{prefix}code"))

    # ------------------------------------------------------------------ tables
    def theta_frame(self, spark: SparkSession) -> DataFrame:
        """(label, term, log_prior, theta) for every class and vocabulary term."""
        priors = self.log_prior
        rows = [(self.labels.label_strings[c], term, priors[c], self.theta[c][t])
                for c in range(self.labels.size)
                for t, term in enumerate(self.vocabulary.terms)]
        return spark.createDataFrame(rows, "label string, term string, log_prior double, theta double")

    # ------------------------------------------------------------------ storage
    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"kind": "naive_bayes", "spec": self.spec.to_dict(), "alpha": self.alpha,
                "labels": self.labels.label_strings, "label_type": self.label_type,
                "class_counts": self.class_counts, "n_docs": self.vocabulary.n_docs,
                "extra": self.extra}
        write_meta(spark, f"{path}/meta", meta)
        self.vocabulary.to_frame(spark).write.mode("overwrite").parquet(f"{path}/vocabulary")
        rows = [(c, t, v) for c, row in enumerate(self.theta) for t, v in enumerate(row)]
        (spark.createDataFrame(rows, "label_enc int, term_id int, theta double")
         .write.mode("overwrite").parquet(f"{path}/theta"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayesTextModel:
        meta = read_meta(spark, f"{path}/meta")
        if meta.get("kind") != "naive_bayes":
            raise ValueError(f"{path} does not hold a Naive Bayes model")
        vocab = Vocabulary.from_frame(spark.read.parquet(f"{path}/vocabulary"), meta["n_docs"])
        n_classes = len(meta["labels"])
        theta = [[0.0] * vocab.size for _ in range(n_classes)]
        for r in spark.read.parquet(f"{path}/theta").collect():
            theta[r.label_enc][r.term_id] = r.theta
        label_type = meta["label_type"]
        values = [int(v) for v in meta["labels"]] if label_type == "int" else meta["labels"]
        return cls(FeatureSpec(**meta["spec"]), vocab, LabelDictionary(tuple(values)),
                   [int(c) for c in meta["class_counts"]], theta, meta["alpha"], label_type,
                   meta.get("extra", {}))


def log_probabilities(n_ct: list[float], alpha: float) -> list[float]:
    """theta of one class from its summed weights per term."""
    total = math.fsum(n_ct) + alpha * len(n_ct)
    return [math.log((v + alpha) / total) for v in n_ct]


def fit_naive_bayes(train: DataFrame, text_col: str = "text", label_col: str = "label",
                    spec: FeatureSpec = NAIVE_BAYES_SPEC, alpha: float = 1.0) -> NaiveBayesTextModel:
    """Fit on training rows (every row is a document; NULL text is an empty document)."""
    labels = fit_labels(train, label_col)
    require_two_classes(labels, "Naive Bayes")
    label_type = "int" if isinstance(labels.labels[0], int) else "string"
    docs = train.select(labels.encode(label_col).alias("label_enc"),
                        spec.terms(text_col).alias("terms"))
    docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        class_rows = docs.groupBy("label_enc").count().collect()
        class_counts = [0] * labels.size
        for r in class_rows:
            class_counts[r.label_enc] = int(r["count"])
        n_docs = sum(class_counts)
        vocab = Vocabulary.fit(docs, spec, "terms", n_docs=n_docs)
        weighted = vocab.weights(docs, "terms", spec.sublinear, prefix="")
        sums = (weighted
                .select("label_enc", F.explode(F.arrays_zip("term_ids", "weights")).alias("p"))
                .groupBy("label_enc", F.col("p.term_ids").alias("term_id"))
                .agg(F.sum("p.weights").alias("n_ct"))
                .collect())
    finally:
        docs.unpersist()
    n_ct = [[0.0] * vocab.size for _ in range(labels.size)]
    for r in sums:
        n_ct[r.label_enc][r.term_id] = float(r.n_ct)
    theta = [log_probabilities(sums_of_class, alpha) for sums_of_class in n_ct]
    return NaiveBayesTextModel(spec, vocab, labels, class_counts, theta, alpha, label_type)

