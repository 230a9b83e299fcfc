"""Small helpers to store model metadata through Spark, so any file system works."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession


def write_meta(spark: SparkSession, path: str, meta: dict) -> None:
    """Write a JSON document as a one-row text dataset."""
    (spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "value string")
     .coalesce(1).write.mode("overwrite").text(path))


def read_meta(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(path).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one metadata record in {path}, found {len(rows)}")
    return json.loads(rows[0].value)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order."""
    fs, hpath = _fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of all files below the paths: names, sizes and modification times."""
    h = hashlib.sha1()
    for p in paths:
        fs, hpath = _fs_and_path(spark, p)
        h.update(str(fs.makeQualified(hpath).toString()).encode())
        found, files = [], fs.listFiles(hpath, True) if fs.exists(hpath) else None
        while files and files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
        h.update("\n".join(sorted(found)).encode())
    return h.hexdigest()[:16]
