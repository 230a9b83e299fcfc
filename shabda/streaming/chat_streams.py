"""Streaming jobs over the chat feed: page replies, bot scoring and the stop-word cut.

Resent copies are dropped by (session_id, seq) in the state store. Replies and scores are
row-local. The cut keeps each session's first stop as state and writes nothing that comes after
it. A stop may still arrive later than messages that follow it in its session; the stop itself is
stored, so the reader leaves those out. Gaps in ``seq`` and late messages need no special care.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from shabda.operators import messages as msg
from shabda.plans.chat_jobs import page_replies
from shabda.plans.hate_nb_jobs import HOF
from shabda.plans.logistic_jobs import score_with_both
from shabda.plans.models import EMOTION_LR, HATE_LR, load_models
from shabda.session import fresh_work_path
from shabda.sources import tables as tb
from shabda.streaming.feeds import deduplicate, keyed_state, parquet_stream, run_to_files, wait

MODEL_TAGS = HATE_TAG, ANGER_TAG, HAPPINESS_TAG, FALLBACK_TAG = "hate", "anger", "happiness", "fallback"


def run_page_replies(spark: SparkSession, rules: list[msg.ReplyRule], source: str, output: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """The chat page over the feed: trim, skip blanks, reply by keyword rule."""
    stream = parquet_stream(spark, source, tb.CHAT_MESSAGES_SCHEMA, max_files_per_trigger)
    deduped = deduplicate(stream, ["session_id", "seq"])
    wait(run_to_files(page_replies(msg.page_submissions(deduped), rules), output, checkpoint))


def run_message_scoring(spark: SparkSession, emotion, hate, source: str, output: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Clean and label every message with fixed logistic models; blanks are scored too."""
    stream = parquet_stream(spark, source, tb.CHAT_MESSAGES_SCHEMA, max_files_per_trigger)
    deduped = deduplicate(stream, ["session_id", "seq"])
    scored = score_with_both(emotion, hate, deduped, "text", clean_col="clean")
    wait(run_to_files(scored.select("session_id", "seq", "clean", "emotion", "hate"),
                      output, checkpoint))


def replies_by_tag(rules: DataFrame) -> dict[str, str]:
    """The reply of each tag a model can give, from its first rule by priority and id."""
    first = F.min_by("reply", F.struct("priority", "rule_id"))
    return {r.tag: r.reply for r in rules.filter(F.col("tag").isin(*MODEL_TAGS)).groupBy("tag").agg(first.alias("reply")).collect()}


def run_live_replies(spark: SparkSession, emotion, hate, replies: dict[str, str], source: str, output: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """The chat page with the two models in place of keyword rules: tag and answer each message."""
    stream = parquet_stream(spark, source, tb.CHAT_MESSAGES_SCHEMA, max_files_per_trigger)
    deduped = deduplicate(stream, ["session_id", "seq"]).withColumn("message", F.col("text"))
    scored = score_with_both(emotion, hate, msg.page_submissions(deduped, "message"), "text")
    tag = (F.when(F.col("hate") == HOF, HATE_TAG).when(F.col("emotion") == "-1", ANGER_TAG)
           .when(F.col("emotion") == "1", HAPPINESS_TAG).otherwise(FALLBACK_TAG))
    reply = F.coalesce(*[F.when(F.col("tag") == t, F.lit(replies.get(t)).cast("string")) for t in MODEL_TAGS])
    answered = scored.withColumn("tag", tag).select("session_id", "seq", "message", "tag", reply.alias("reply"))
    wait(run_to_files(answered, output, checkpoint))


class UntilStop(StatefulProcessor):
    """Keeps each session's first stop so far and passes on its messages up to that one."""

    def __init__(self, stops: tuple[str, ...]) -> None:
        self.stops = stops

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stop = handle.getValueState("first_stop", "seq int")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self.stop.get()
        first = before = known[0] if known else None
        for chunk in rows:
            stops = chunk["seq"][chunk["text"].str.lower().isin(self.stops)]
            if len(stops):
                first = int(stops.min()) if first is None else min(first, int(stops.min()))
            yield chunk if first is None else chunk[chunk["seq"] <= first]
        if first != before:
            self.stop.update((first,))

    def close(self) -> None:
        pass


def run_message_store(spark: SparkSession, source: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Each session's messages up to its first 'exit', once each, as a table for ``stored_until_exit``.

    A message that comes after a stop known by then is not written.
    """
    stream = parquet_stream(spark, source, tb.CHAT_MESSAGES_SCHEMA, max_files_per_trigger)
    sessions = deduplicate(stream, ["session_id", "seq"]).groupBy("session_id")
    kept = sessions.transformWithStateInPandas(UntilStop(msg.EXIT_STOPS), tb.CHAT_MESSAGES_SCHEMA, "Append", "None")
    with keyed_state(spark):
        wait(run_to_files(kept, output, checkpoint))


def stored_until_exit(spark: SparkSession, output: str) -> DataFrame:
    """The stored messages before each session's first 'exit', as far as the feed has come."""
    return msg.cut_at_stop(spark.read.parquet(output), msg.EXIT_STOPS)


def chat_page_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat page's replies, computed from the feed read as a stream."""
    rules = msg.load_rules(tb.reply_rules(spark, data_dir))
    run = fresh_work_path(spark, "chat_page_stream")
    run_page_replies(spark, rules, tb.table_path(data_dir, tb.CHAT_MESSAGES), f"{run}/table",
                     f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages labelled by the saved emotion and hate models, from the feed as a stream."""
    emotion, hate = load_models(spark, data_dir, (EMOTION_LR, HATE_LR))
    run = fresh_work_path(spark, "score_message_stream")
    run_message_scoring(spark, emotion, hate, tb.table_path(data_dir, tb.CHAT_MESSAGES),
                        f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def chat_page_live_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat page's feed answered by the saved emotion and hate models."""
    emotion, hate = load_models(spark, data_dir, (EMOTION_LR, HATE_LR))
    replies = replies_by_tag(tb.reply_rules(spark, data_dir))
    run = fresh_work_path(spark, "chat_page_live_replies")
    run_live_replies(spark, emotion, hate, replies, tb.table_path(data_dir, tb.CHAT_MESSAGES), f"{run}/table",
                     f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def chat_stream_cut_at_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's messages before its first 'exit', from the feed as a stream."""
    run = fresh_work_path(spark, "chat_stream_cut_at_exit")
    run_message_store(spark, tb.table_path(data_dir, tb.CHAT_MESSAGES), f"{run}/table",
                      f"{run}/checkpoint")
    return stored_until_exit(spark, f"{run}/table")
