"""Streaming jobs over the tweet feed: exactly-once ingestion, scoring and hourly counts.

Each job reads the feed as a file stream with an explicit schema, drops redelivered
copies by ``tweet_id``, and writes with a checkpoint, so it may be stopped and restarted
at any point. Scoring uses the saved Naive Bayes model, loaded once and never retrained
by the stream. The ``run_*`` functions are the reusable jobs (source, checkpoint and
output paths as arguments); the ``(spark, data_dir)`` functions run them once over the
feed table into fresh folders and return the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shabda.operators.naive_bayes import NaiveBayesTextModel
from shabda.plans.hate_nb_jobs import HOF, score_tweets_nb
from shabda.plans.models import HATE_NB, load_model
from shabda.session import fresh_work_path
from shabda.sources import tables as tb
from shabda.streaming.feeds import (deduplicate, parquet_stream, run_foreach_batch,
                                    run_to_files, wait)

HOUR = "1 hour"
SESSION_GAP = "30 minutes"


def run_tweet_dedup(spark: SparkSession, source: str, output: str, checkpoint: str,
                    horizon: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Ingest the feed into a table holding each tweet once (late tweets kept)."""
    stream = parquet_stream(spark, source, tb.RAW_TWEETS_SCHEMA, max_files_per_trigger)
    deduped = deduplicate(stream, ["tweet_id"], horizon, "received_at")
    wait(run_to_files(deduped, output, checkpoint))


def run_tweet_scoring(spark: SparkSession, model: NaiveBayesTextModel, source: str, output: str,
                      checkpoint: str, horizon: str | None = None,
                      max_files_per_trigger: int | None = None) -> None:
    """Score each distinct tweet with a fixed Naive Bayes model and append it."""
    stream = parquet_stream(spark, source, tb.RAW_TWEETS_SCHEMA, max_files_per_trigger)
    deduped = deduplicate(stream.select("tweet_id", "received_at", "tweet"), ["tweet_id"],
                          horizon, "received_at")
    scored = score_tweets_nb(model, deduped).select("tweet_id", "tweet", "hof_score",
                                                     "not_score", "label")
    wait(run_to_files(scored, output, checkpoint))


def run_hourly_hate(spark: SparkSession, model: NaiveBayesTextModel, source: str, output: str,
                    checkpoint: str, horizon: str | None = None,
                    max_files_per_trigger: int | None = None) -> None:
    """Per-batch hourly counts of new distinct tweets and hateful ones.

    Each micro-batch adds counts for the posting hours of its new tweets, written under
    ``batch_id=<id>``; a replayed batch overwrites its own folder. Hours never close, so
    a tweet posted days before it arrives is still counted in its hour.
    """
    stream = parquet_stream(spark, source, tb.RAW_TWEETS_SCHEMA, max_files_per_trigger)
    deduped = deduplicate(stream.select("tweet_id", "posted_at", "received_at", "tweet"),
                          ["tweet_id"], horizon, "received_at")
    scored = score_tweets_nb(model, deduped).select("tweet_id", "posted_at", "label")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("posted_at", HOUR).getField("start").alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_tweets"),
            F.count(F.when(F.col("label") == HOF, True)).alias("n_hof"))
        counts.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    wait(run_foreach_batch(scored, write_batch, checkpoint))


def read_hourly_hate(spark: SparkSession, output: str) -> DataFrame:
    """The hourly table: per-batch counts summed by hour.

    A long-running stream leaves one small folder per micro-batch; writing this result
    to a new table from time to time, and reading it plus later batches, keeps the
    number of files bounded.
    """
    deltas = spark.read.parquet(output)
    per_hour = deltas.groupBy("window_start").agg(
        F.sum("n_tweets").alias("n_tweets"), F.sum("n_hof").alias("n_hof"))
    return per_hour.select("window_start", F.col("n_tweets").cast("bigint").alias("n_tweets"),
                           F.col("n_hof").cast("bigint").alias("n_hof"),
                           (F.col("n_hof") / F.col("n_tweets")).alias("hof_share"))


def run_posting_spans(spark: SparkSession, model: NaiveBayesTextModel, source: str, output: str,
                      checkpoint: str, horizon: str | None = None,
                      max_files_per_trigger: int | None = None) -> None:
    """Per batch, account and half hour: first and last posting time, new tweets and hateful ones.

    Tweets of one half hour always belong to one session, so these spans are all that sessions
    need, and an account that posts a tenth of the feed still has at most 48 of them a day. No
    session is ever closed: a tweet that comes days late widens a span or adds one.
    """
    stream = parquet_stream(spark, source, tb.RAW_TWEETS_SCHEMA, max_files_per_trigger)
    deduped = deduplicate(stream.select("tweet_id", "author_id", "posted_at", "received_at", "tweet"),
                          ["tweet_id"], horizon, "received_at")
    scored = score_tweets_nb(model, deduped).select("author_id", "posted_at", "label")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        half_hour = F.window("posted_at", SESSION_GAP).getField("start").alias("half_hour")
        spans = batch.groupBy("author_id", half_hour).agg(
            F.min("posted_at").alias("first"), F.max("posted_at").alias("last"),
            F.count(F.lit(1)).alias("n_tweets"), F.count(F.when(F.col("label") == HOF, True)).alias("n_hof"))
        spans.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    wait(run_foreach_batch(scored, write_batch, checkpoint))


def read_posting_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Sessions of each account from its spans: a longer pause than the gap starts a new one."""
    totals = [F.sum("n_tweets").cast("bigint").alias("n_tweets"), F.sum("n_hof").cast("bigint").alias("n_hof")]
    spans = spark.read.parquet(output).groupBy("author_id", "half_hour").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *totals)
    in_order = Window.partitionBy("author_id").orderBy("half_hour")
    paused = F.col("first") > F.lag("last").over(in_order) + F.expr(f"INTERVAL {SESSION_GAP}")
    numbered = spans.withColumn("paused", paused).withColumn("session", F.count_if("paused").over(in_order))
    return numbered.groupBy("author_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), *totals).drop("session")


def tweet_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table with each tweet exactly once."""
    run = fresh_work_path(spark, "tweet_stream_dedup")
    run_tweet_dedup(spark, tb.table_path(data_dir, tb.RAW_TWEETS), f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table").select(
        "tweet_id", "author_id", "posted_at", "received_at", "split", "tweet")


def score_tweet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the saved Naive Bayes model into a scored table."""
    model = load_model(spark, data_dir, HATE_NB)
    run = fresh_work_path(spark, "score_tweet_stream")
    run_tweet_scoring(spark, model, tb.table_path(data_dir, tb.RAW_TWEETS), f"{run}/table",
                      f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def tweet_stream_hourly_hate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into hourly counts of tweets and hateful tweets."""
    model = load_model(spark, data_dir, HATE_NB)
    run = fresh_work_path(spark, "tweet_stream_hourly_hate")
    run_hourly_hate(spark, model, tb.table_path(data_dir, tb.RAW_TWEETS), f"{run}/hourly",
                    f"{run}/checkpoint")
    return read_hourly_hate(spark, f"{run}/hourly")


def account_posting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into each account's posting sessions, with the hateful tweets in each."""
    model = load_model(spark, data_dir, HATE_NB)
    run = fresh_work_path(spark, "account_posting_sessions")
    run_posting_spans(spark, model, tb.table_path(data_dir, tb.RAW_TWEETS), f"{run}/spans", f"{run}/checkpoint")
    return read_posting_sessions(spark, f"{run}/spans")
