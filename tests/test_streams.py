"""Streaming jobs: feeds arrive as files over several runs; results equal the batch jobs.

All tweets and messages below are made up for the tests.
"""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shabda.operators import messages as msg
from shabda.operators.features import FeatureSpec
from shabda.operators.logistic import fit_logistic
from shabda.operators.naive_bayes import fit_naive_bayes
from shabda.plans.chat_jobs import page_replies
from shabda.plans.hate_nb_jobs import score_tweets_nb
from shabda.plans.logistic_jobs import score_with_both
from shabda.sources import tables as tb
from shabda.streaming import chat_streams, tweet_streams

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _tweet(i, posted_min, delay_min, text, split="extra", author=1):
    posted = T0 + dt.timedelta(minutes=posted_min)
    return (i, author, posted, posted + dt.timedelta(minutes=delay_min), split, text)


def _write(spark, rows, schema, folder, name):
    """Write one Parquet file into the source folder, as a feed would deliver it."""
    os.makedirs(folder, exist_ok=True)
    table = spark.createDataFrame(rows, schema).toArrow()
    pq.write_table(table, f"{folder}/{name}.parquet")


TWEET_FILES = [
    [_tweet(1, 0, 1, "घर मन ठीक"), _tweet(2, 5, 1, "मन वाईट राग"), _tweet(3, 70, 1, None)],
    # A redelivered copy of tweet 2, and tweet 4 arriving three days late.
    [_tweet(2, 5, 1, "मन वाईट राग"), _tweet(4, 10, 3 * 24 * 60, "राग राग")],
    [_tweet(1, 0, 1, "घर मन ठीक"), _tweet(4, 10, 3 * 24 * 60, "राग राग"), _tweet(5, 130, 2, "")],
]


@pytest.fixture(scope="module")
def tiny_model(spark):
    train = spark.createDataFrame(
        [("राग वाईट", "HOF"), ("राग राग वाईट", "HOF"), ("घर ठीक", "NOT"), ("मन ठीक घर", "NOT"),
         ("वाईट मन", "HOF"), ("घर मन", "NOT")], "text string, label string")
    spec = FeatureSpec("basic", ngram_max=3, max_features=100, min_df=1, sublinear=True)
    return fit_naive_bayes(train, "text", "label", spec)


def _feed_in_steps(spark, scratch, files, schema, run):
    """Drop the files into the source folder one by one, restarting the job each time."""
    source = f"{scratch}/source"
    for n, rows in enumerate(files):
        _write(spark, rows, schema, source, f"part-{n}")
        run(source)


def test_tweet_dedup_survives_restarts(spark, scratch):
    out, cp = f"{scratch}/table", f"{scratch}/cp"
    _feed_in_steps(spark, scratch, TWEET_FILES, tb.RAW_TWEETS_SCHEMA,
                   lambda src: tweet_streams.run_tweet_dedup(spark, src, out, cp))
    tweet_streams.run_tweet_dedup(spark, f"{scratch}/source", out, cp)
    rows = spark.read.parquet(out).collect()
    assert sorted(r.tweet_id for r in rows) == [1, 2, 3, 4, 5]
    late = [r for r in rows if r.tweet_id == 4][0]
    assert late.received_at - late.posted_at == dt.timedelta(days=3)


def test_tweet_scoring_stream_equals_batch(spark, scratch, tiny_model):
    out, cp = f"{scratch}/scored", f"{scratch}/cp"
    _feed_in_steps(spark, scratch, TWEET_FILES, tb.RAW_TWEETS_SCHEMA,
                   lambda src: tweet_streams.run_tweet_scoring(spark, tiny_model, src, out, cp))
    streamed = {r.tweet_id: (r.label, round(r.hof_score, 9)) for r in spark.read.parquet(out).collect()}
    batch_input = spark.createDataFrame([r for f in TWEET_FILES for r in f], tb.RAW_TWEETS_SCHEMA)
    batch = score_tweets_nb(tiny_model, tb.distinct_tweets(batch_input)).collect()
    assert streamed == {r.tweet_id: (r.label, round(r.hof_score, 9)) for r in batch}


def test_hourly_counts_do_not_double(spark, scratch, tiny_model):
    out, cp = f"{scratch}/hourly", f"{scratch}/cp"
    _feed_in_steps(spark, scratch, TWEET_FILES, tb.RAW_TWEETS_SCHEMA,
                   lambda src: tweet_streams.run_hourly_hate(spark, tiny_model, src, out, cp))
    tweet_streams.run_hourly_hate(spark, tiny_model, f"{scratch}/source", out, cp)
    got = {r.window_start: (r.n_tweets, r.n_hof) for r in tweet_streams.read_hourly_hate(spark, out).collect()}
    batch_input = spark.createDataFrame([r for f in TWEET_FILES for r in f], tb.RAW_TWEETS_SCHEMA)
    scored = score_tweets_nb(tiny_model, tb.distinct_tweets(batch_input))
    want = scored.groupBy(F.window("posted_at", "1 hour").start.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("label") == "HOF", True)).alias("h")).collect()
    assert got == {r.w: (r.n, r.h) for r in want}
    assert sum(n for n, _ in got.values()) == 5


def _msg(session, seq, minute, text):
    return (session, seq, T0 + dt.timedelta(minutes=minute), text)


def test_posting_sessions_join_when_a_late_tweet_fills_the_pause(spark, scratch, tiny_model):
    day = 24 * 60
    files = [[_tweet(1, 0, 1, "राग"), _tweet(2, 30, 1, None), _tweet(3, 61, 1, "घर"), _tweet(4, 0, 1, "घर", author=2)],
             [_tweet(5, 120, 1, "राग वाईट"), _tweet(2, 30, 1, None), _tweet(6, 5 * day, 1, "घर")],
             [_tweet(7, 91, 4 * day, "घर"), _tweet(5, 120, 1, "राग वाईट")]]  # 7 joins 3 and 5
    out, cp = f"{scratch}/spans", f"{scratch}/cp"

    def sessions(upto):
        _write(spark, files[upto], tb.RAW_TWEETS_SCHEMA, f"{scratch}/source", f"part-{upto}")
        tweet_streams.run_posting_spans(spark, tiny_model, f"{scratch}/source", out, cp)
        rows = tweet_streams.read_posting_sessions(spark, out).collect()
        return sorted((r.author_id, (r.session_start - T0).total_seconds() / 60, (r.session_end - T0).total_seconds() / 60,
                       r.n_tweets) for r in rows)

    assert sessions(0) == [(1, 0, 30, 2), (1, 61, 61, 1), (2, 0, 0, 1)]  # a pause of 30 minutes goes on, 31 does not
    assert sessions(1) == [(1, 0, 30, 2), (1, 61, 61, 1), (1, 120, 120, 1), (1, 5 * day, 5 * day, 1), (2, 0, 0, 1)]
    assert sessions(2) == [(1, 0, 30, 2), (1, 61, 120, 3), (1, 5 * day, 5 * day, 1), (2, 0, 0, 1)]


CHAT_FILES = [
    # Session 1: seq 3 arrives before seq 2; seq 4 is the stop.
    [_msg(1, 1, 0, "hi hate"), _msg(1, 3, 2, "happy"), _msg(2, 1, 0, " exit")],
    [_msg(1, 2, 1, "angry"), _msg(1, 4, 3, "EXIT"), _msg(2, 2, 1, "Quit"), _msg(1, 3, 2, "happy")],
    # Messages after the stop, one with an earlier clock; a resent copy; a blank and a null.
    [_msg(1, 5, -60, "after"), _msg(2, 3, 2, "   "), _msg(2, 4, 3, None), _msg(2, 2, 1, "Quit"),
     _msg(3, 1, 5, "exit")],
    # Session 4 lacks seq 2 for good, and its stop arrives before an earlier message.
    [_msg(4, 1, 0, "hi"), _msg(4, 6, 4, "late")],
    [_msg(4, 5, 3, "exit"), _msg(4, 3, 2, "hate")],
]


def _all_messages(spark):
    rows = [r for f in CHAT_FILES for r in f]
    return tb.distinct_messages(spark.createDataFrame(rows, tb.CHAT_MESSAGES_SCHEMA))


def test_cut_stream_equals_batch(spark, scratch):
    out, cp = f"{scratch}/cut", f"{scratch}/cp"
    _feed_in_steps(spark, scratch, CHAT_FILES, tb.CHAT_MESSAGES_SCHEMA,
                   lambda src: chat_streams.run_message_store(spark, src, out, cp))
    chat_streams.run_message_store(spark, f"{scratch}/source", out, cp)
    streamed = sorted((r.session_id, r.seq, r.text) for r in chat_streams.stored_until_exit(spark, out).collect())
    batch = msg.cut_at_stop(_all_messages(spark), msg.EXIT_STOPS).collect()
    assert streamed == sorted((r.session_id, r.seq, r.text) for r in batch)
    assert (1, 5, "after") not in streamed and (2, 4, None) in streamed
    written = {(r.session_id, r.seq) for r in spark.read.parquet(out).collect()}
    assert (1, 5) not in written  # its session had stopped before it came


def test_page_stream_equals_batch(spark, scratch):
    rules_df = spark.createDataFrame(
        [(1, 1, "hate", "hate", "r1"), (2, 2, "angry", "anger", "r2"),
         (3, 3, "happy", "happiness", "r3"), (4, 99, None, "fallback", "r4")],
        "rule_id int, priority int, keyword string, tag string, reply string")
    rules = msg.load_rules(rules_df)
    out, cp = f"{scratch}/page", f"{scratch}/cp"
    _feed_in_steps(spark, scratch, CHAT_FILES, tb.CHAT_MESSAGES_SCHEMA,
                   lambda src: chat_streams.run_page_replies(spark, rules, src, out, cp))
    streamed = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    batch = page_replies(msg.page_submissions(_all_messages(spark)), rules).collect()
    assert streamed == sorted(tuple(r) for r in batch)


def test_message_scoring_stream_equals_batch(spark, scratch):
    emotion = fit_logistic(spark.createDataFrame(
        [("happy day", 1), ("angry hate", -1), ("ok day", 0), ("hate hate", -1), ("happy", 1),
         ("ok", 0)], "text string, label int"), "text")
    hate = fit_logistic(spark.createDataFrame(
        [("hate hate", "HOF"), ("angry hate", "HOF"), ("happy day", "NOT"), ("ok", "NOT")],
        "text string, label string"), "text")
    out, cp = f"{scratch}/scored", f"{scratch}/cp"
    _feed_in_steps(spark, scratch, CHAT_FILES, tb.CHAT_MESSAGES_SCHEMA,
                   lambda src: chat_streams.run_message_scoring(spark, emotion, hate, src, out, cp))
    streamed = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    batch = score_with_both(emotion, hate, _all_messages(spark), "text", clean_col="clean")
    expected = sorted(tuple(r) for r in batch.select("session_id", "seq", "clean", "emotion", "hate").collect())
    assert streamed == expected
    assert len(streamed) == _all_messages(spark).count()


def test_live_replies_follow_the_models(spark, scratch):
    emotion = fit_logistic(spark.createDataFrame(
        [("happy day", 1), ("angry hate", -1), ("ok day", 0), ("hate hate", -1), ("happy", 1), ("ok", 0)],
        "text string, label int"), "text")
    hate = fit_logistic(spark.createDataFrame(
        [("hate hate", "HOF"), ("hate", "HOF"), ("happy day", "NOT"), ("ok", "NOT")], "text string, label string"), "text")
    rules = spark.createDataFrame(
        [(5, 2, "x", "hate", "late"), (4, 1, "y", "hate", "second"), (3, 1, "z", "hate", "first"), (1, 1, "w", "anger", "calm"),
         (2, 9, None, "fallback", "hm"), (6, 1, "v", "other", "never")],
        "rule_id int, priority int, keyword string, tag string, reply string")
    replies = chat_streams.replies_by_tag(rules)
    assert replies == {"hate": "first", "anger": "calm", "fallback": "hm"}
    out, cp = f"{scratch}/live", f"{scratch}/cp"
    _feed_in_steps(spark, scratch, CHAT_FILES, tb.CHAT_MESSAGES_SCHEMA,
                   lambda src: chat_streams.run_live_replies(spark, emotion, hate, replies, src, out, cp))
    labels = {(r.session_id, r.seq): (r.hate, r.emotion) for r in
              score_with_both(emotion, hate, _all_messages(spark), "text").collect()}
    asked = {(r.session_id, r.seq): r.text for r in msg.page_submissions(_all_messages(spark)).collect()}
    rows = spark.read.parquet(out).collect()
    assert {(r.session_id, r.seq): r.message for r in rows} == asked and len(rows) == len(asked)
    for r in rows:
        is_hate, mood = labels[r.session_id, r.seq]
        tag = "hate" if is_hate == "HOF" else {"-1": "anger", "1": "happiness"}.get(mood, "fallback")
        assert (r.tag, r.reply) == (tag, replies.get(tag))
