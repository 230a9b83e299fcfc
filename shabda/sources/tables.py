"""Readers for the corpus and feed tables, and the deduplication each feed needs.

Every table is one Parquet dataset named ``<name>.parquet`` below a data folder. Readers
only declare the scan; Catalyst prunes columns and pushes filters such as
``split = 'train'`` into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HATE_POSTS = "hate_posts"
HATE_AUGMENT = "hate_augment"
EMOTION_TWEETS = "emotion_tweets"
RAW_TWEETS = "raw_tweets"
ACCOUNT_TWEETS = "account_tweets"
CHAT_MESSAGES = "chat_messages"
REPLY_RULES = "reply_rules"

# Explicit schemas of the feeds, used by the streaming readers.
RAW_TWEETS_SCHEMA = ("tweet_id bigint, author_id bigint, posted_at timestamp, "
                     "received_at timestamp, split string, tweet string")
CHAT_MESSAGES_SCHEMA = "session_id bigint, seq int, sent_at timestamp, text string"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def hate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HATE_POSTS)


def hate_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HATE_AUGMENT)


def emotion_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EMOTION_TWEETS)


def raw_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TWEETS)


def account_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCOUNT_TWEETS)


def chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHAT_MESSAGES)


def reply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPLY_RULES)


def distinct_tweets(tweets: DataFrame) -> DataFrame:
    """One row per tweet_id. Redelivered rows are exact copies, so any copy will do.

    Hash-partitions by tweet_id; a tweet is redelivered only a few times, so no key is hot.
    """
    return tweets.dropDuplicates(["tweet_id"])


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (session_id, seq). Resent messages are exact copies."""
    return messages.dropDuplicates(["session_id", "seq"])


def utc_date(ts_col) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400 * 1_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / F.lit(micros_per_day)).cast("int"))


def utc_month(ts_col) -> F.Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts_col), "month")
