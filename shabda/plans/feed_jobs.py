"""Monitoring jobs over the unlabelled tweet feed: timeliness and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shabda.functions.text import clean_basic
from shabda.functions.tokens import tokenize
from shabda.operators import sketches
from shabda.sources import tables as tb

# A tweet is late when it reaches the feed more than this long after it was posted.
LATE_AFTER_SECONDS = 3600

# Heavy-hitter thresholds as shares of all token occurrences: terms at or above the
# report share are listed; the candidate pass uses half of it.
FREQUENT_REPORT_SHARE = 0.001
FREQUENT_CANDIDATE_SHARE = 0.0005

LENGTH_QUANTILES = (0.5, 0.9, 0.99)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC posting day: rows, distinct tweets, redeliveries, late tweets, largest delay.

    Copies of a tweet share its posting time, so they meet in the same (day, tweet_id)
    group; the first aggregation collapses them, the second rolls days up. Both are
    partial aggregations.
    """
    tweets = tb.raw_tweets(spark, data_dir).select("tweet_id", "posted_at", "received_at")
    delay_us = F.unix_micros("received_at") - F.unix_micros("posted_at")
    per_tweet = (tweets.withColumn("day", tb.utc_date("posted_at"))
                 .groupBy("day", "tweet_id")
                 .agg(F.count(F.lit(1)).alias("copies"),
                      F.max(delay_us).alias("delay_us")))
    per_day = per_tweet.groupBy("day").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_tweets"),
        F.count(F.when(F.col("delay_us") > LATE_AFTER_SECONDS * 1_000_000, True)).alias("n_late"),
        F.max("delay_us").alias("max_delay_us"))
    return per_day.select(
        "day", F.col("n_rows").cast("bigint").alias("n_rows"), "n_tweets",
        (F.col("n_rows") - F.col("n_tweets")).cast("bigint").alias("n_redelivered"),
        "n_late", F.floor(F.col("max_delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"))


def _tweet_tokens(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    tweets = tb.distinct_tweets(tb.raw_tweets(spark, data_dir).select("tweet_id", "tweet", *keep))
    return tweets.select(*keep, tokenize(clean_basic("tweet")).alias("tokens"))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tokens per source file and posting month, with exact tweet counts.

    A HyperLogLog sketch ignores repeats, so redelivered copies need no deduplication for
    the estimate; only (split, month, tweet_id) is deduplicated for the exact count.
    """
    tweets = tb.raw_tweets(spark, data_dir).select(
        "tweet_id", "split", tb.utc_month("posted_at").alias("month"), "tweet")
    tokens = tweets.select("split", "month", F.explode(tokenize(clean_basic("tweet"))).alias("token"))
    sketch = sketches.approx_distinct(tokens, ["split", "month"], "token")
    counts = (tweets.select("split", "month", "tweet_id").dropDuplicates(["tweet_id"])
              .groupBy("split", "month").agg(F.count(F.lit(1)).alias("n_tweets")))
    return counts.join(sketch, ["split", "month"], "left").select(
        "split", "month", "n_tweets", F.coalesce("approx_terms", F.lit(0.0)).alias("approx_terms"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's most frequent tokens (at least 0.1% of all occurrences), bounded error."""
    tokens = _tweet_tokens(spark, data_dir, []).select(F.explode("tokens").alias("token"))
    return sketches.frequent_terms(tokens, FREQUENT_REPORT_SHARE, FREQUENT_CANDIDATE_SHARE)


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of tweet length per source file."""
    tweets = tb.distinct_tweets(tb.raw_tweets(spark, data_dir).select("tweet_id", "split", "tweet"))
    lengths = tweets.filter(F.col("tweet").isNotNull()).select(
        "split", F.length("tweet").alias("chars"))
    out = sketches.length_quantiles(lengths, ["split"], "chars", LENGTH_QUANTILES)
    return out.select("split", "q", F.col("value").cast("bigint").alias("approx_chars"),
                      F.col("n").cast("bigint").alias("n"))


# Reference SQL (DuckDB, one view per table) for the exact feed report.
LATE_ARRIVAL_REPORT_SQL = """WITH per_tweet AS (
    SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day, tweet_id, count(*) AS copies,
           max(epoch_us(received_at) - epoch_us(posted_at)) AS delay_us
    FROM raw_tweets GROUP BY day, tweet_id)
SELECT day, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_tweets,
       (sum(copies) - count(*))::BIGINT AS n_redelivered,
       count(*) FILTER (WHERE delay_us > 3600000000)::BIGINT AS n_late,
       (max(delay_us) // 1000000)::BIGINT AS max_delay_s
FROM per_tweet GROUP BY day"""
