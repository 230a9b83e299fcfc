"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shabda.llm import (alignment, benchmarks, licenses, lines, mixing, neighbours, ppm, quality, repeats, secrets, simhash,
                        token_counts)
from shabda.llm.common import documents


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_near_dedup(documents(spark, data_dir))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in tokens of every document, and whether it exceeds a 4,096-token window."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(documents(spark, data_dir), path)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, by pattern and by learnt format."""
    return secrets.secret_scan(documents(spark, data_dir))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_scan(documents(spark, data_dir))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a byte model of the training documents."""
    return ppm.language_model_scores(documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers' labels as one grade: 0 toxic, 1 of low quality, 2 good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def select_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that readers would probably rate as good, with their expected grade."""
    kept = quality.select_quality(documents(spark, data_dir), ratings(spark, data_dir))
    return kept.select("doc_id", "expected_grade", "top_probability")


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier documents hold already, and a digest of the rest."""
    trimmed = repeats.remove_repeats(documents(spark, data_dir))
    return trimmed.select("doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                          "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual their pairings are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.aligned_tokens(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"),
                                       os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.with_link_support(aligned.withColumn("groups_sha256", digest).drop("groups"))


def remove_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document ten or more documents share, and a digest of the rest."""
    cleaned = lines.drop_common_lines(documents(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold or reword benchmark items, with the items."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return benchmarks.benchmark_matches(documents(spark, data_dir), items)


# Shares of all words by language: English gives way to the three smaller languages.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every labelled document, as its domain."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id")
    return documents(spark, data_dir).select("doc_id", F.col("lang").alias("domain")).join(labels, "doc_id")


def mix_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to repeat every document for the wanted balance of languages."""
    return mixing.mixing_rates(documents(spark, data_dir), languages(spark, data_dir), LANGUAGE_SHARES, least_rate=1.0)
