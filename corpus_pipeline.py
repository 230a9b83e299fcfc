"""From raw documents to a training mixture: the corpus operators one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shabda.llm import benchmarks, mixing, quality, queries, secrets, simhash
from shabda.llm.common import documents, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that readers would rate as toxic or of low quality."""
    return quality.select_quality(docs, queries.ratings(spark, sf_dir)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.without_near_copies(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold or reword a benchmark item."""
    return benchmarks.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials inside the texts."""
    return secrets.redact_secrets(docs)


def balance_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of the smaller languages until the languages have their wanted shares."""
    return mixing.mix(docs, queries.languages(spark, sf_dir), queries.LANGUAGE_SHARES)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret redaction", redact_secrets),
    ("language mixing", balance_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mixture made from the documents table of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
