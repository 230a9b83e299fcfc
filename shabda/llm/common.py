"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shabda.session import fresh_work_path

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Later steps then start from files every executor can reach, so a lost executor costs
    a re-read and never a recomputation of the whole lineage. The shuffle files of the query
    that wrote the table are removed with its end.
    """
    spark, path = df.sparkSession, fresh_work_path(df.sparkSession, name)
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_REMOVE_SHUFFLES) if before is None else spark.conf.set(_REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of the table is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other letter as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    only_ascii = F.char_length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def id_texts(batch: pa.RecordBatch) -> Iterator[tuple[int, str]]:
    """(id, text) of a two-column batch, a missing text read as empty."""
    for key, text in zip(batch.column(0), batch.column(1)):
        yield key.as_py(), text.as_py() or ""


def id_bytes(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """(id, UTF-8 bytes) of a two-column batch, a missing text read as empty."""
    for key, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
        yield key.as_py(), text.as_py() or b""
