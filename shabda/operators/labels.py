"""Label dictionaries: number the distinct training labels in their own sort order.

A class set is small by definition, whatever the number of rows, so the fitted
dictionary is held on the driver and applied row-locally as a constant map: encoding and
decoding need neither a join nor a shuffle. A label missing from the dictionary, or an
out-of-range code, fails the job through ``raise_error`` instead of producing NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def label_text(c: Column | str) -> Column:
    """A label as text: integers in decimal, strings unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


@dataclass(frozen=True)
class LabelDictionary:
    """Sorted distinct training labels; a label's code is its position."""

    labels: tuple  # values in the label's own type, sorted

    @property
    def size(self) -> int:
        return len(self.labels)

    @property
    def label_strings(self) -> list[str]:
        return [str(v) for v in self.labels]

    def code_of(self, label) -> int:
        return self.labels.index(label)

    def encode(self, c: Column | str) -> Column:
        """Code of each label; NULL or unknown labels fail the job."""
        col = F.col(c) if isinstance(c, str) else c
        keys = F.array(*[F.lit(v) for v in self.labels])
        codes = F.array(*[F.lit(i) for i in range(self.size)])
        code = F.element_at(F.map_from_arrays(keys, codes), col)
        return F.when(col.isNull(), F.raise_error(F.lit("label is NULL"))).when(
            code.isNull(),
            F.raise_error(F.concat(F.lit("label not in the training dictionary: "),
                                   col.cast("string")))).otherwise(code).cast("int")

    def decode(self, c: Column | str) -> Column:
        """Label text of each code; an unknown code fails the job."""
        col = F.col(c) if isinstance(c, str) else c
        names = F.array(*[F.lit(s) for s in self.label_strings])
        ok = col.isNotNull() & (col >= 0) & (col < self.size)
        return F.when(ok, F.element_at(names, col.cast("int") + 1)).otherwise(
            F.raise_error(F.concat(F.lit("unknown class code: "),
                                   F.coalesce(col.cast("string"), F.lit("NULL")))))

    def to_frame(self, spark: SparkSession, task: str | None = None) -> DataFrame:
        rows = [(s, i) for i, s in enumerate(self.label_strings)]
        df = spark.createDataFrame(rows, "label string, label_enc int")
        return df if task is None else df.select(F.lit(task).alias("task"), "*")


def fit_labels(df: DataFrame, label_col: str = "label") -> LabelDictionary:
    """Fit the dictionary on the distinct labels of ``df`` (training rows only).

    NULL labels are errors.
    """
    distinct = df.select(label_col).distinct()
    values = [r[0] for r in distinct.collect()]
    if any(v is None for v in values):
        raise ValueError(f"training labels in {label_col!r} contain NULL")
    return LabelDictionary(tuple(sorted(values)))


def label_dictionary_frame(df: DataFrame, label_col: str = "label") -> DataFrame:
    """The dictionary as a table (label as text, label_enc), computed by Spark.

    The window has no partition key, but it only sees the distinct labels, whose number
    is bounded by the class set.
    """
    distinct = df.select(F.col(label_col).alias("_label")).distinct()
    w = Window.orderBy("_label")
    return distinct.select(label_text("_label").alias("label"),
                           (F.row_number().over(w) - 1).cast("int").alias("label_enc"))


def require_two_classes(labels: LabelDictionary, what: str) -> None:
    if labels.size < 2:
        raise ValueError(f"{what}: training data holds fewer than two classes ({labels.labels})")

