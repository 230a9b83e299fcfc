"""Document quality from graded ratings, by ordinal cumulative-link regression.

One set of weights over hashed text tokens gives each text a position on a single scale, and
ordered thresholds cut the scale into grades: the probability of a grade up to ``j`` is the
logistic function of the ``j``-th threshold minus the position. The model yields an expected
grade and the probability of reaching a wanted grade, by which documents are selected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shabda.llm.common import id_bytes, unused_name
from shabda.operators.newton import newton_cg

BUCKETS = 1 << 18
RATED_ROWS = 12_000   # rated texts a model is fitted to, at most
LEAST_TEXTS = 8       # a token counts once this many rated texts hold it
PENALTY = 3.0
_TOKEN = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+")


def token_buckets(text: bytes) -> list[int]:
    """Sorted hash buckets of the distinct words and symbol runs of a text, of their beginnings
    and of its shape.

    Beginnings catch inflected and compound forms that no rated text holds. The shape is its
    length, the share of distinct tokens, and the shares of symbol runs and of tokens that repeat
    the one before, each as one of a few steps.
    """
    found = _TOKEN.findall(text.lower())
    n, distinct = len(found), set(found)
    symbols = sum(t[0] < 48 or 57 < t[0] < 97 or 122 < t[0] < 128 for t in found)
    again = sum(map(bytes.__eq__, found, found[1:]))
    shape = {b"size %d" % n.bit_length(), b"distinct %d" % (10 * len(distinct) // (n + 1)),
             b"symbols %d" % (10 * symbols // (n + 1)), b"again %d" % (20 * again // (n + 1))}
    starts = {t[:4] + b"-" for t in distinct if len(t) > 3}
    return sorted({crc32(t) % BUCKETS for t in distinct | starts | shape})


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class GradeModel:
    """Weights by bucket and ascending thresholds between grades 0, 1, ..."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def reach(self, buckets: list[int]) -> np.ndarray:
        """Probability of at least grade 1, 2, ..."""
        return _logistic(self.weights[buckets].sum() - self.thresholds)

    @classmethod
    def fit(cls, texts: list[np.ndarray], grades: np.ndarray) -> GradeModel:
        """Maximum penalised likelihood; every grade up to the highest must occur."""
        n, top = len(texts), int(grades.max())
        row = np.repeat(np.arange(n), [len(t) for t in texts])
        bucket = np.concatenate([*texts, np.zeros(0, np.int64)]).astype(np.int64)
        frequent = np.bincount(bucket, minlength=BUCKETS) >= LEAST_TEXTS
        row, bucket = row[frequent[bucket]], bucket[frequent[bucket]]
        used, column = np.unique(bucket, return_inverse=True)
        m = len(used)
        has_upper, has_lower = grades < top, grades > 0

        middle = np.bincount(grades, minlength=top + 1)[1:-1]  # rows between each two thresholds

        def distances(x: np.ndarray, edge: float) -> tuple[np.ndarray, np.ndarray]:
            """From each row's place to the thresholds above and below it; ``edge`` beyond the last."""
            place = np.bincount(row, x[column], minlength=n)
            cuts = np.concatenate([[-edge], x[m:], [edge]])
            return cuts[grades + 1] - place, cuts[grades] - place

        def spread(up: np.ndarray, down: np.ndarray) -> np.ndarray:
            """Parameter vector of per-row derivatives by upper and lower distance."""
            cuts = (np.bincount(grades[has_upper], up[has_upper], minlength=top)
                    + np.bincount(grades[has_lower] - 1, down[has_lower], minlength=top))
            return np.concatenate([-np.bincount(column, (up + down)[row], minlength=m), cuts])

        # The mass between two thresholds F(a) - F(b) equals F(a) F(-b) (1 - exp(b - a)), whose
        # logarithm never cancels; its last factor depends on the thresholds alone.
        def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
            gap = np.diff(x[m:])
            if (gap <= 0).any():
                return np.inf, np.full(len(x), np.inf)
            above, below = distances(x, np.inf)
            slope = spread(-_logistic(-above), _logistic(below))
            pull = middle / np.expm1(gap)
            slope[m:] += np.concatenate([pull, [0.0]]) - np.concatenate([[0.0], pull])
            slope[:m] += PENALTY * x[:m]
            value = np.logaddexp(0, -above).sum() + np.logaddexp(0, below).sum() - middle @ np.log(-np.expm1(-gap))
            return value + 0.5 * PENALTY * (x[:m] ** 2).sum(), slope

        def curvature(x: np.ndarray, v: np.ndarray) -> np.ndarray:
            above, below = distances(x, np.inf)
            d_above, d_below = distances(v, 0.0)
            out = spread(_logistic(above) * _logistic(-above) * d_above, _logistic(below) * _logistic(-below) * d_below)
            gap = np.diff(x[m:])
            pull = middle * np.exp(gap) / np.expm1(gap) ** 2 * np.diff(v[m:])
            out[m:] += np.concatenate([[0.0], pull]) - np.concatenate([pull, [0.0]])
            out[:m] += PENALTY * v[:m]
            return out

        share = np.cumsum(np.bincount(grades, minlength=top + 1))[:-1] / n
        start = np.concatenate([np.zeros(m), np.log(share / (1 - share))])
        x, _ = newton_cg(loss, curvature, start, tolerance=0.5)
        weights = np.zeros(BUCKETS)
        weights[used] = x[:m]
        return cls(weights, x[m:])


def fit_grades(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> GradeModel | None:
    """A model of ``ratings`` (id, grade), or None if they hold fewer than two grades.

    It is fitted to the rated rows with the smallest id hashes, up to a fixed number. Grades
    are ranked, so gaps between them do not matter.
    """
    some = (ratings.filter("grade is not null").select(id_col, "grade").distinct()
            .orderBy(F.xxhash64(id_col), "grade").limit(RATED_ROWS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [token_buckets(text) for _, text in id_bytes(batch.select([0, 1]))]
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(tokens, pa.list_(pa.int32()))],
                                             names=["grade", "tokens"])

    rated = (docs.select(id_col, text_col).join(F.broadcast(some), id_col).select(id_col, text_col, F.col("grade").cast("int"))
             .mapInArrow(read, "grade int, tokens array<int>").toArrow())
    found, grades = np.unique(rated["grade"].to_numpy(), return_inverse=True)
    if len(found) < 2:
        return None
    return GradeModel.fit(rated["tokens"].combine_chunks().to_numpy(zero_copy_only=False), grades)


def grade_documents(docs: DataFrame, model: GradeModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``top_probability``, that of the highest grade.

    All columns stay, whatever their names; those two are replaced if they exist. A missing text
    counts as empty and gets the grade of a text without tokens; repeated rows are graded each.
    """
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            reach = np.array([model.reach(token_buckets((t or "").encode())) for t in batch])
            reach = reach.reshape(len(batch), len(model.thresholds))
            yield pd.DataFrame({"expected_grade": reach.sum(axis=1), "top_probability": reach[:, -1]})

    graded = F.pandas_udf(judge, "expected_grade double, top_probability double")(text_col)
    names = [c for c in docs.columns if c not in ("expected_grade", "top_probability")]
    grade = unused_name(docs, "grade")
    return docs.select(*names, graded.alias(grade)).select(*names, f"{grade}.*")


def select_quality(docs: DataFrame, ratings: DataFrame, least: float = 0.5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that reach the highest grade with probability ``least`` or more.

    ``ratings`` has columns id and ``grade`` (higher is better). Without ratings of at least two
    grades nothing can be told apart: every row stays, with null scores. An empty table stays
    empty.
    """
    model = fit_grades(docs, ratings, id_col, text_col)
    if model is None:
        return docs.withColumns({c: F.lit(None).cast("double") for c in ("expected_grade", "top_probability")})
    return grade_documents(docs, model, id_col, text_col).filter(F.col("top_probability") >= least)
