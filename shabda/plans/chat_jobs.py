"""Chat jobs: the terminal bots and the chat page, re-expressed over the message table.

Each session is a conversation ordered by ``seq``. Resent copies (same session and seq)
are one message. The bots stop at their stop words and label each kept message with the
logistic emotion and hate models; the page trims input, skips blanks and replies by the
first matching keyword rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shabda.operators import messages as msg
from shabda.plans.cleaning_jobs import trim_sql
from shabda.plans.logistic_jobs import score_with_both
from shabda.plans.models import EMOTION_LR, EMOTION_LR_NORMALIZED, HATE_LR, HATE_LR_NORMALIZED, load_models
from shabda.session import checkpoint_root
from shabda.sources import tables as tb


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.distinct_messages(tb.chat_messages(spark, data_dir))


def drop_blank_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages trimmed as the page trims them, without NULL or empty ones."""
    return msg.page_submissions(_messages(spark, data_dir)).select("session_id", "seq", "sent_at", "text")


def cut_at_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's messages before its first 'exit'."""
    kept = msg.cut_at_stop(_messages(spark, data_dir), msg.EXIT_STOPS,
                           stop_source=tb.chat_messages(spark, data_dir))
    return kept.select("session_id", "seq", "sent_at", "text")


def keyword_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag of every non-null message by the first matching keyword rule."""
    rules = msg.load_rules(tb.reply_rules(spark, data_dir))
    messages = _messages(spark, data_dir).filter(F.col("text").isNotNull())
    return messages.select("session_id", "seq", msg.keyword_tag("text", rules).alias("tag"))


def chat_page_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page over all messages: trimmed message, rule tag and reply."""
    rules = msg.load_rules(tb.reply_rules(spark, data_dir))
    return page_replies(msg.page_submissions(_messages(spark, data_dir)), rules)


def page_replies(submissions: DataFrame, rules: list[msg.ReplyRule]) -> DataFrame:
    return submissions.select("session_id", "seq", F.col("text").alias("message"),
                              msg.keyword_tag("text", rules).alias("tag"),
                              msg.keyword_reply("text", rules).alias("reply"))


def chat_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: messages, blanks, first 'exit', kept messages and time range."""
    messages = _messages(spark, data_dir)
    stops = msg.first_stops(tb.chat_messages(spark, data_dir), msg.EXIT_STOPS)
    joined = messages.join(stops, "session_id", "left")
    return joined.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(msg.is_blank("text"), True)).alias("n_blank"),
        F.first("stop_seq", ignorenulls=True).cast("int").alias("stop_seq"),
        F.count(F.when(F.col("stop_seq").isNull() | (F.col("seq") < F.col("stop_seq")), True))
        .alias("n_kept"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"))


def score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message cleaned once and labelled by the emotion and hate models."""
    emotion, hate = load_models(spark, data_dir, (EMOTION_LR, HATE_LR))
    scored = score_with_both(emotion, hate, _messages(spark, data_dir), "text", clean_col="clean")
    return scored.select("session_id", "seq", "clean", "emotion", "hate")


def _bot_replies(spark: SparkSession, data_dir: str, stops: tuple[str, ...],
                 emotion_name: str, hate_name: str) -> DataFrame:
    emotion, hate = load_models(spark, data_dir, (emotion_name, hate_name))
    kept = msg.cut_at_stop(_messages(spark, data_dir), stops,
                           stop_source=tb.chat_messages(spark, data_dir))
    scored = score_with_both(emotion, hate, kept, "text")
    return scored.select("session_id", "seq", "emotion", "hate")


def chat_bot_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first terminal bot: stop at 'exit', basic cleaning, both logistic models."""
    return _bot_replies(spark, data_dir, msg.EXIT_STOPS, EMOTION_LR, HATE_LR)


def session_emotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the bot's labels over the messages it answered (before 'exit').

    Columns: n_scored, n_hof, n_negative, n_neutral, n_positive and last_emotion, the
    emotion of the last answered message by seq. One partial aggregation per session.
    """
    replies = chat_bot_replies(spark, data_dir)
    return replies.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count(F.when(F.col("hate") == "HOF", True)).alias("n_hof"),
        F.count(F.when(F.col("emotion") == "-1", True)).alias("n_negative"),
        F.count(F.when(F.col("emotion") == "0", True)).alias("n_neutral"),
        F.count(F.when(F.col("emotion") == "1", True)).alias("n_positive"),
        F.max_by("emotion", "seq").alias("last_emotion"))


def session_emotion_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the emotions of the messages before 'exit' in order, and how it ends.

    A session ends badly if its last message is negative or hateful; ``share_ends_badly`` is
    the share of such sessions, repeated in every row. Sessions without kept messages count.
    """
    checkpoint_root(spark)
    steps = F.array_sort(F.collect_list(F.struct("seq", "emotion", "hate")))
    paths = chat_bot_replies(spark, data_dir).groupBy("session_id").agg(steps.alias("steps"))
    sessions = tb.chat_messages(spark, data_dir).select("session_id").distinct().join(paths, "session_id", "left")
    steps = F.coalesce("steps", F.array().cast("array<struct<seq:int,emotion:string,hate:string>>"))
    last = F.try_element_at("steps", F.lit(-1))
    rows = sessions.withColumn("steps", steps).select(
        "session_id", F.size("steps").cast("bigint").alias("n_kept"),
        F.transform("steps", lambda s: s["emotion"]).alias("emotions"),
        last["emotion"].alias("last_emotion"), last["hate"].alias("last_hate"))
    badly = (F.col("last_emotion") == "-1") | (F.col("last_hate") == "HOF")
    rows = rows.withColumn("ends_badly", F.coalesce(badly, F.lit(False))).checkpoint()
    share = rows.agg(F.avg(F.col("ends_badly").cast("int"))).first()[0]
    return rows.withColumn("share_ends_badly", F.lit(share).cast("double"))


def chat_bot_replies_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second bot: stop at 'exit' or 'quit', Marathi-normalising cleaning."""
    return _bot_replies(spark, data_dir, msg.EXIT_QUIT_STOPS, EMOTION_LR_NORMALIZED,
                        HATE_LR_NORMALIZED)


# Reference SQL (DuckDB, one view per table) for the chat jobs. Resent copies are one
# message per (session_id, seq).
_MESSAGES_CTE = """messages AS (
    SELECT session_id, seq, any_value(sent_at) AS sent_at, any_value(text) AS text
    FROM chat_messages GROUP BY session_id, seq)"""
_PAGE_TRIM = r"\A[\t-\r\x{FEFF}\p{Z}]+|[\t-\r\x{FEFF}\p{Z}]+\z"
_RULE_PICK = """(SELECT r.{field} FROM reply_rules r
     WHERE r.keyword IS NOT NULL AND contains({text}, r.keyword)
     ORDER BY r.priority, r.rule_id LIMIT 1),
    (SELECT r.{field} FROM reply_rules r WHERE r.keyword IS NULL ORDER BY r.priority, r.rule_id LIMIT 1)"""

CUT_AT_EXIT_SQL = f"""WITH {_MESSAGES_CTE},
stops AS (SELECT session_id, min(seq) AS stop_seq FROM messages WHERE lower(text) = 'exit' GROUP BY session_id)
SELECT m.session_id, m.seq, m.sent_at, m.text FROM messages m LEFT JOIN stops s USING (session_id)
WHERE s.stop_seq IS NULL OR m.seq < s.stop_seq"""
DROP_BLANK_MESSAGES_SQL = f"""WITH {_MESSAGES_CTE},
trimmed AS (SELECT session_id, seq, sent_at, regexp_replace(text, '{_PAGE_TRIM}', '', 'g') AS text FROM messages)
SELECT session_id, seq, sent_at, text FROM trimmed WHERE text IS NOT NULL AND text <> ''"""
KEYWORD_TAG_SQL = f"""WITH {_MESSAGES_CTE}
SELECT m.session_id, m.seq, coalesce({_RULE_PICK.format(field='tag', text='m.text')}) AS tag
FROM messages m WHERE m.text IS NOT NULL"""
CHAT_PAGE_REPLIES_SQL = f"""WITH {_MESSAGES_CTE},
trimmed AS (SELECT session_id, seq, regexp_replace(text, '{_PAGE_TRIM}', '', 'g') AS message FROM messages)
SELECT t.session_id, t.seq, t.message,
       coalesce({_RULE_PICK.format(field='tag', text='t.message')}) AS tag,
       coalesce({_RULE_PICK.format(field='reply', text='t.message')}) AS reply
FROM trimmed t WHERE t.message IS NOT NULL AND t.message <> ''"""
CHAT_SESSION_SUMMARY_SQL = f"""WITH {_MESSAGES_CTE},
stops AS (SELECT session_id, min(seq) AS stop_seq FROM messages WHERE lower(text) = 'exit' GROUP BY session_id)
SELECT m.session_id, count(*)::BIGINT AS n_messages,
       count(*) FILTER (WHERE m.text IS NULL OR {trim_sql('m.text')} = '')::BIGINT AS n_blank,
       any_value(s.stop_seq)::INTEGER AS stop_seq,
       count(*) FILTER (WHERE s.stop_seq IS NULL OR m.seq < s.stop_seq)::BIGINT AS n_kept,
       min(m.sent_at) AS first_sent_at, max(m.sent_at) AS last_sent_at
FROM messages m LEFT JOIN stops s USING (session_id) GROUP BY m.session_id"""
