"""Evaluation reports: per-class precision, recall, F1 and support, and their averages.

The scored table is reduced to (group, truth, prediction, n) with one partial
aggregation; every later step works on that small confusion table. Each confusion cell
is emitted once for its true class and once for its predicted class, so per-class tp,
support and predicted counts come from one more aggregation, without a join. Classes are
those seen in the truth or the predictions of each group; a zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_counts(scored: DataFrame, label_col: str, pred_col: str,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., label, prediction, n) for every combination present."""
    return (scored.groupBy(*by, F.col(label_col).alias("label"),
                           F.col(pred_col).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def class_report(scored: DataFrame, label_col: str, pred_col: str,
                 by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., label, precision, recall, f1, support, predicted) per class."""
    cells = confusion_counts(scored, label_col, pred_col, by)
    zero = F.lit(0).cast("bigint")
    roles = F.array(
        F.struct(F.col("label").alias("cls"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(zero).alias("tp"),
                 F.col("n").alias("support"), zero.alias("predicted")),
        F.struct(F.col("prediction").alias("cls"), zero.alias("tp"), zero.alias("support"),
                 F.col("n").alias("predicted")))
    per_class = (cells.select(*by, F.explode(roles).alias("_r"))
                 .groupBy(*by, F.col("_r.cls").alias("cls"))
                 .agg(F.sum("_r.tp").alias("tp"), F.sum("_r.support").alias("support"),
                      F.sum("_r.predicted").alias("predicted")))
    return per_class.select(
        *by, F.col("cls").alias("label"),
        _safe_div(F.col("tp"), F.col("predicted")).alias("precision"),
        _safe_div(F.col("tp"), F.col("support")).alias("recall"),
        _safe_div(F.col("tp") * 2, F.col("predicted") + F.col("support")).alias("f1"),
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        F.col("tp").cast("bigint").alias("tp"))


def _summary_columns(by: tuple[str, ...]) -> dict[str, F.Column]:
    """Per-group averages of a class report as window aggregates (no extra shuffle)."""
    w = Window.partitionBy(*by)
    total = F.sum("support").over(w)
    return {
        "accuracy": _safe_div(F.sum("tp").over(w), total),
        "macro_precision": F.avg("precision").over(w),
        "macro_recall": F.avg("recall").over(w),
        "macro_f1": F.avg("f1").over(w),
        "weighted_precision": _safe_div(F.sum(F.col("precision") * F.col("support")).over(w), total),
        "weighted_recall": _safe_div(F.sum(F.col("recall") * F.col("support")).over(w), total),
        "weighted_f1": _safe_div(F.sum(F.col("f1") * F.col("support")).over(w), total),
        "total_support": total.cast("bigint"),
    }


def with_summary(report: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The class report with its group's averages beside every class row."""
    return report.select("*", *[c.alias(n) for n, c in _summary_columns(by).items()])


def report_summary(report: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Accuracy, macro and support-weighted averages per group of a class report."""
    summary = with_summary(report, by).withColumn(
        "_first", F.row_number().over(Window.partitionBy(*by).orderBy("label")) == 1)
    return summary.filter("_first").select(
        *by, "accuracy", "macro_precision", "macro_recall", "macro_f1", "weighted_precision",
        "weighted_recall", "weighted_f1", F.col("total_support").alias("support"))


_ROW = "struct<label:string,precision:double,recall:double,f1:double,support:bigint>"


def _row(label, precision, recall, f1, support) -> F.Column:
    return F.struct(label.alias("label"), precision.cast("double").alias("precision"),
                    recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                    support.cast("bigint").alias("support"))


def classification_report(scored: DataFrame, label_col: str, pred_col: str,
                          by: tuple[str, ...] = ("split",)) -> DataFrame:
    """Per-class rows plus 'macro avg', 'weighted avg' and 'accuracy' rows per group.

    Columns: by..., label, precision, recall, f1, support. On the averages support is the
    group's row count; on 'accuracy' precision and recall are NULL and f1 is the share of
    correct predictions. The extra rows are generated beside each group's first class
    row, so the scored table is aggregated once.
    """
    summary = with_summary(class_report(scored, label_col, pred_col, by), by).withColumn(
        "_first", F.row_number().over(Window.partitionBy(*by).orderBy("label")) == 1)
    null = F.lit(None).cast("double")
    extra = F.array(
        _row(F.lit("macro avg"), F.col("macro_precision"), F.col("macro_recall"),
             F.col("macro_f1"), F.col("total_support")),
        _row(F.lit("weighted avg"), F.col("weighted_precision"), F.col("weighted_recall"),
             F.col("weighted_f1"), F.col("total_support")),
        _row(F.lit("accuracy"), null, null, F.col("accuracy"), F.col("total_support")))
    rows = F.concat(F.array(_row(F.col("label"), F.col("precision"), F.col("recall"),
                                 F.col("f1"), F.col("support"))),
                    F.when(F.col("_first"), extra).otherwise(F.array().cast(f"array<{_ROW}>")))
    exploded = summary.select(*by, F.explode(rows).alias("_r"))
    return exploded.select(*by, "_r.label", "_r.precision", "_r.recall", "_r.f1", "_r.support")


def share_within(df: DataFrame, count_col: str, by: tuple[str, ...]) -> F.Column:
    """count / total count of its group, for small aggregated tables."""
    return _safe_div(F.col(count_col), F.sum(count_col).over(Window.partitionBy(*by)))
