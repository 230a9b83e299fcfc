"""N-gram TF-IDF features: term statistics, a capped vocabulary and row-local weights.

Fitting needs exactly one large shuffle: per-document term frequencies are computed
row-locally, exploded to one row per (document, distinct term), and combined per term
with a partial (map-side) aggregation, so even a term that occurs in a third of all
documents costs one row per map task. The vocabulary is then capped at ``max_features``
terms, which bounds everything that reaches the driver or is embedded in a plan.

Weighting is row-local: term counts come from a ``CountVectorizerModel`` built from the
fixed vocabulary (a broadcast hash lookup inside the JVM), and IDF, sublinear scaling and
L2 normalisation are array expressions over the sparse vector's indices and values. No
document is regrouped, so empty and duplicate documents survive and streams can reuse it.

Formulas (n training documents, df(t) documents containing t, tf raw count):
    idf(t) = ln((1 + n) / (1 + df(t))) + 1
    w(d,t) = tf * idf(t), or (1 + ln tf) * idf(t) when sublinear
    x(d,t) = w(d,t) / sqrt(sum over the document's vocabulary terms of w^2)
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shabda.functions.literals import double_array
from shabda.functions.text import clean
from shabda.functions.tokens import tokenize, word_ngrams


@dataclass(frozen=True)
class FeatureSpec:
    """How a model turns raw text into terms and weights."""

    profile: str            # cleaning profile: basic, normalized or devanagari
    ngram_max: int = 1      # 1 for unigrams, 3 for 1-3-grams
    max_features: int = 5000
    min_df: int = 1
    sublinear: bool = False

    def terms(self, text: Column | str) -> Column:
        """Cleaned, tokenised and n-gram-expanded terms of a raw text column."""
        return self.terms_of_clean(clean(text, self.profile))

    def terms_of_clean(self, cleaned: Column | str) -> Column:
        """Terms of text already cleaned with this spec's profile."""
        tokens = tokenize(cleaned)
        return tokens if self.ngram_max == 1 else word_ngrams(tokens, 1, self.ngram_max)

    def to_dict(self) -> dict:
        return {"profile": self.profile, "ngram_max": self.ngram_max,
                "max_features": self.max_features, "min_df": self.min_df,
                "sublinear": self.sublinear}


# The Naive Bayes hate model: Devanagari cleaning, 1-3-grams, 10,000 terms, min_df 2,
# sublinear term frequencies. The logistic models: unigrams, 5,000 terms, min_df 1.
NAIVE_BAYES_SPEC = FeatureSpec("devanagari", ngram_max=3, max_features=10_000, min_df=2,
                               sublinear=True)
LOGISTIC_BASIC_SPEC = FeatureSpec("basic", ngram_max=1, max_features=5000, min_df=1)
LOGISTIC_NORMALIZED_SPEC = FeatureSpec("normalized", ngram_max=1, max_features=5000, min_df=1)


def term_stats(docs: DataFrame, terms_col: str = "terms", min_df: int = 1) -> DataFrame:
    """(term, df, cf) over all documents, keeping terms in at least ``min_df`` of them.

    Each document gives its terms once for ``cf`` and its distinct terms once for ``df``; one
    partial aggregation adds both up, so a very common term costs a row for each map task.
    """
    every = F.transform(terms_col, lambda t: F.struct(t.alias("term"), F.lit(0).alias("doc")))
    distinct = F.transform(F.array_distinct(terms_col), lambda t: F.struct(t.alias("term"), F.lit(1).alias("doc")))
    return (docs.select(F.explode(F.concat(every, distinct)).alias("_t"))
            .groupBy(F.col("_t.term").alias("term"))
            .agg(F.sum("_t.doc").alias("df"), F.sum(1 - F.col("_t.doc")).alias("cf"))
            .filter(F.col("df") >= min_df))


def top_k_vocabulary(stats: DataFrame, k: int) -> DataFrame:
    """The k terms with the highest cf (ties by term, code-point order), numbered by term.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k plus one merge of at most
    k rows per partition; the numbering window then sees only those k rows.
    """
    top = stats.orderBy(F.desc("cf"), F.asc("term")).limit(k)
    return top.select("term", (F.row_number().over(Window.orderBy("term")) - 1)
                      .cast("int").alias("term_id"), "df", "cf")


def idf_column(df_col: Column | str, n_docs: int | Column) -> Column:
    """Smoothed IDF: ln((1 + n) / (1 + df)) + 1, always at least 1."""
    d = F.col(df_col) if isinstance(df_col, str) else df_col
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    return F.log((F.lit(1.0) + n) / (F.lit(1.0) + d)) + F.lit(1.0)


@dataclass
class Vocabulary:
    """A fitted vocabulary: terms in term_id order with df, cf and IDF."""

    terms: list[str]
    df: list[int]
    cf: list[int]
    n_docs: int

    @property
    def size(self) -> int:
        return len(self.terms)

    @property
    def idf(self) -> list[float]:
        return [math.log((1.0 + self.n_docs) / (1.0 + d)) + 1.0 for d in self.df]

    @classmethod
    def fit(cls, docs: DataFrame, spec: FeatureSpec, terms_col: str = "terms",
            n_docs: int | None = None) -> Vocabulary:
        """Fit on training documents. Collects at most ``max_features`` rows."""
        if n_docs is None:
            n_docs = docs.count()
        vocab = top_k_vocabulary(term_stats(docs, terms_col, spec.min_df), spec.max_features)
        rows = vocab.orderBy("term_id").collect()
        if not rows:
            raise ValueError("empty vocabulary: no training term passes min_df")
        return cls([r.term for r in rows], [int(r.df) for r in rows],
                   [int(r.cf) for r in rows], int(n_docs))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(t, i, d, c, w) for i, (t, d, c, w)
                in enumerate(zip(self.terms, self.df, self.cf, self.idf))]
        return spark.createDataFrame(
            rows, "term string, term_id int, df bigint, cf bigint, idf double")

    @classmethod
    def from_frame(cls, frame: DataFrame, n_docs: int) -> Vocabulary:
        rows = frame.orderBy("term_id").collect()
        return cls([r.term for r in rows], [int(r.df) for r in rows],
                   [int(r.cf) for r in rows], int(n_docs))

    def counter(self, input_col: str, output_col: str) -> CountVectorizerModel:
        """Counts of vocabulary terms per document as a sparse vector (unknown terms ignored)."""
        return CountVectorizerModel.from_vocabulary(self.terms, inputCol=input_col,
                                                    outputCol=output_col)

    def weights(self, df: DataFrame, terms_col: str, sublinear: bool,
                prefix: str = "") -> DataFrame:
        """Add ``{prefix}term_ids`` (array<int>) and ``{prefix}weights`` (unit L2 length).

        A document without vocabulary terms gets two empty arrays (a zero vector).
        """
        counts = f"{prefix}_counts"
        out = self.counter(terms_col, counts).transform(df)
        parts = F.unwrap_udt(counts)
        ids, tf = f"{prefix}term_ids", f"{prefix}_tf"
        out = out.withColumn(ids, parts.getField("indices")).withColumn(tf, parts.getField("values"))
        idf = double_array(self.idf)
        if sublinear:
            raw = F.zip_with(ids, tf, lambda i, v: (F.lit(1.0) + F.log(v)) * F.element_at(idf, i + 1))
        else:
            raw = F.zip_with(ids, tf, lambda i, v: v * F.element_at(idf, i + 1))
        raw_col = f"{prefix}_raw"
        out = out.withColumn(raw_col, raw)
        norm = F.sqrt(F.aggregate(raw_col, F.lit(0.0), lambda acc, x: acc + x * x))
        unit = F.zip_with(raw_col, F.array_repeat(norm, F.size(raw_col)), lambda v, n: v / n)
        return out.withColumn(f"{prefix}weights", unit).drop(counts, tf, raw_col)


def long_weights(df: DataFrame, vocab_frame: DataFrame, keys: list[str],
                 ids_col: str = "term_ids", weights_col: str = "weights") -> DataFrame:
    """Explode row-local weights to (keys..., term, term_id, weight).

    The vocabulary side of the join is capped at ``max_features`` rows, so it is
    broadcast.
    """
    exploded = df.select(*keys, F.explode(F.arrays_zip(F.col(ids_col).alias("term_id"),
                                                       F.col(weights_col).alias("weight")))
                         .alias("_p"))
    exploded = exploded.select(*keys, F.col("_p.term_id").alias("term_id"),
                               F.col("_p.weight").alias("weight"))
    return exploded.join(F.broadcast(vocab_frame.select("term", "term_id")), "term_id") \
                   .select(*keys, "term", "term_id", "weight")
