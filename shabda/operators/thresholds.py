"""What each decision threshold on a probability would do, from one histogram."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def threshold_sweep(scored: DataFrame, probability: Column, is_positive: Column, splits: tuple[str, ...],
                    choose_on: str, step: int = 5) -> DataFrame:
    """(split, threshold_pct, n_flagged, precision, recall, f1, chosen) for every ``step`` percent.

    A row is flagged if its probability is at least the threshold. Rows are counted once, by
    the highest threshold they reach; running sums over that small histogram give all
    thresholds, those that flag nothing included. ``chosen`` marks the threshold with the best
    F1 on the split ``choose_on`` (ties: the lower one). A zero denominator gives 0.
    """
    last = (100 - 1) // step
    reached = F.least(F.floor(probability * 100 / step), F.lit(last)).cast("int")
    histogram = scored.groupBy("split", reached.alias("bin")).agg(
        F.count("*").alias("n"), F.count(F.when(is_positive, True)).alias("hits"))
    bins = scored.sparkSession.range(last + 1).select(
        F.explode(F.array(*map(F.lit, splits))).alias("split"), F.col("id").cast("int").alias("bin"))

    per_split = Window.partitionBy("split")
    from_here = per_split.orderBy(F.desc("bin"))
    swept = bins.join(histogram, ["split", "bin"], "left").fillna(0).select(
        "split", "bin", F.sum("n").over(from_here).alias("n_flagged"), F.sum("hits").over(from_here).alias("hits"),
        F.sum("hits").over(per_split).alias("positives")).filter("bin > 0")

    def share(part: str, whole: Column) -> Column:
        return F.when(whole == 0, 0.0).otherwise(F.col(part) / whole)

    rated = swept.withColumn("f1", 2 * share("hits", F.col("n_flagged") + F.col("positives")))
    judged = F.when(F.col("split") == choose_on, F.struct("f1", (-F.col("bin")).alias("low")))
    best = -F.max(judged).over(Window.partitionBy(F.lit(0))).low  # a few rows for each split
    return rated.select(
        "split", (F.col("bin") * step).cast("int").alias("threshold_pct"), "n_flagged",
        share("hits", F.col("n_flagged")).alias("precision"), share("hits", F.col("positives")).alias("recall"), "f1",
        (F.col("bin") == best).alias("chosen"))
