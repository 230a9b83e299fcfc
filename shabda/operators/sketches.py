"""Approximate statistics of the tweet feed with bounded error and bounded memory.

* Distinct tokens: HyperLogLog++ (``approx_count_distinct``) per group. Its relative
  standard deviation is a parameter; the default (0.01) keeps a 5% error bound at five
  standard deviations while each sketch stays a few kilobytes.
* Heavy hitters: a frequent-items pass (``DataFrame.stat.freqItems``, a Misra-Gries style
  summary with ``1/support`` counters per partition) proposes candidates; only those
  candidates are then counted exactly. Every term above the support threshold is
  guaranteed to be a candidate, and the candidate set is bounded by ``1/support``, so
  it is broadcast. No pass counts every distinct token.
* Length percentiles: ``percentile_approx`` (Greenwald-Khanna), whose rank error is at
  most ``1/accuracy`` of the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct(tokens: DataFrame, by: list[str], token_col: str = "token",
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """(by..., approx_terms) with HyperLogLog++; groups without tokens give 0."""
    return tokens.groupBy(*by).agg(
        F.approx_count_distinct(token_col, rsd).cast("double").alias("approx_terms"))


def frequent_terms(tokens: DataFrame, report_share: float, candidate_share: float,
                   token_col: str = "token") -> DataFrame:
    """Terms whose occurrences reach ``report_share`` of all occurrences, with counts.

    ``candidate_share`` (below ``report_share``) is the support of the candidate pass;
    the gap absorbs the summary's undercount, so no qualifying term is missed.
    """
    if not 0 < candidate_share <= report_share:
        raise ValueError("candidate_share must be in (0, report_share]")
    candidates = (tokens.stat.freqItems([token_col], candidate_share)
                  .select(F.explode(f"{token_col}_freqItems").alias(token_col))
                  .withColumn("_candidate", F.lit(True)))
    # One pass counts each candidate exactly and all other occurrences together (NULL
    # term); the result has at most 1/candidate_share + 1 rows.
    marked = tokens.join(F.broadcast(candidates), token_col, "left")
    counts = marked.groupBy(F.when(F.col("_candidate"), F.col(token_col)).alias("term")).agg(
        F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("n_total", F.sum("n").over(Window.partitionBy()))
    return (counts.filter(F.col("term").isNotNull()
                          & (F.col("n") >= F.col("n_total") * F.lit(report_share)))
            .select("term", F.col("n").cast("double").alias("est_count")))


def length_quantiles(df: DataFrame, by: list[str], length_col: str,
                     quantiles: tuple[float, ...], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(by..., q, approx value, n) for each requested quantile."""
    agg = df.groupBy(*by).agg(
        F.percentile_approx(length_col, list(quantiles), accuracy).alias("_values"),
        F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"),
                         F.col("_values").alias("value"))
    return agg.select(*by, "n", F.explode(pairs).alias("_p")).select(
        *by, F.col("_p.q").alias("q"), F.col("_p.value").alias("value"), "n")
