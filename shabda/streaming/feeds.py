"""Streaming sources and sinks shared by the feed jobs.

Sources are file streams with an explicit schema. Progress lives in a checkpoint folder,
and sinks are either the exactly-once file sink or ``foreachBatch`` writes keyed by the
batch id (a replayed batch overwrites its own folder), so a job can be stopped and
restarted from its checkpoint without losing or doubling rows.

Deduplication of redelivered rows keeps each seen key in the state store. Without a
lateness bound the state grows with the number of keys (RocksDB keeps it on disk);
given a ``horizon`` and an event-time column, keys older than the watermark are evicted
and copies arriving after that are dropped as late.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shabda.session import RECOMMENDED_CONF


def _hadoop_is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def parquet_stream(spark: SparkSession, path: str, schema: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder (or one Parquet file) in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _hadoop_is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def deduplicate(stream: DataFrame, keys: list[str], horizon: str | None = None,
                event_col: str | None = None) -> DataFrame:
    """Drop redelivered copies of a key; see the module notes on ``horizon``."""
    if horizon:
        if not event_col:
            raise ValueError("a dedup horizon needs an event-time column")
        return stream.withWatermark(event_col, horizon).dropDuplicatesWithinWatermark(keys)
    return stream.dropDuplicates(keys)


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which state of one's own needs."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, RECOMMENDED_CONF[name])
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_to_files(stream: DataFrame, output_path: str, checkpoint: str,
                 available_now: bool = True, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append the stream to Parquet files with the exactly-once file sink."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_foreach_batch(stream: DataFrame, handler, checkpoint: str,
                      available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def wait(query: StreamingQuery) -> None:
    """Block until an availableNow run has consumed everything; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
