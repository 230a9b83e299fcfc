"""Chat message operators: stop words, the page's input guard and keyword replies.

Cutting a session at its first stop word is an aggregation plus a join, not a window
over the session: the per-session minimum stop ``seq`` is computed with a partial
aggregation (a session of any size costs one row per map task) and joined back, where
adaptive execution can split an oversized session across tasks.

Keyword rules are a small configuration table. They are read once (their number is
checked) and compiled into one ``CASE WHEN`` expression, evaluated row-locally.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shabda.functions.text import page_trim, trim_whitespace

# Stop words of the two terminal chat bots; a message stops its session when its whole
# text, lower-cased but not trimmed, equals one of them.
EXIT_STOPS = ("exit",)
EXIT_QUIT_STOPS = ("exit", "quit")


def is_stop(text: Column | str, stops: tuple[str, ...]) -> Column:
    """True when the lower-cased, untrimmed text equals a stop word; NULL is never a stop."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.lower(c).isin(*stops), F.lit(False))


def first_stops(messages: DataFrame, stops: tuple[str, ...], session: str = "session_id",
                order: str = "seq", text: str = "text") -> DataFrame:
    """(session, stop_seq): the smallest ``order`` value of a stop message per session."""
    return (messages.filter(is_stop(text, stops))
            .groupBy(session).agg(F.min(order).alias("stop_seq")))


def cut_at_stop(messages: DataFrame, stops: tuple[str, ...], session: str = "session_id",
                order: str = "seq", text: str = "text",
                stop_source: DataFrame | None = None) -> DataFrame:
    """Messages that come before their session's first stop (all, if it has none).

    ``stop_source`` may be the table before deduplication: resent copies are exact, so
    they do not change a session's first stop, and the stop search then needs no
    deduplication shuffle of its own.
    """
    stop = first_stops(messages if stop_source is None else stop_source, stops, session, order, text)
    joined = messages.join(stop, session, "left")
    kept = joined.filter(F.col("stop_seq").isNull() | (F.col(order) < F.col("stop_seq")))
    return kept.drop("stop_seq")


def page_submissions(messages: DataFrame, text: str = "text") -> DataFrame:
    """The page's input guard: trim, then drop NULL and empty messages."""
    trimmed = messages.withColumn(text, page_trim(text))
    return trimmed.filter(F.col(text).isNotNull() & (F.col(text) != ""))


def is_blank(text: Column | str) -> Column:
    """NULL, or empty after trimming Unicode white space."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNull() | (trim_whitespace(c) == "")


@dataclass(frozen=True)
class ReplyRule:
    rule_id: int
    priority: int
    keyword: str | None
    tag: str
    reply: str


def load_rules(rules: DataFrame) -> list[ReplyRule]:
    """Read the rule table; keyword rules in priority order, then the fallback rules.

    The rules are written by people and do not grow with the messages.
    """
    parsed = [ReplyRule(r.rule_id, r.priority, r.keyword, r.tag, r.reply) for r in rules.collect()]
    return sorted(parsed, key=lambda r: (r.keyword is None, r.priority, r.rule_id))


def _rule_choice(text: Column, rules: list[ReplyRule], field: str) -> Column:
    keyword_rules = [r for r in rules if r.keyword is not None]
    fallback = next((r for r in rules if r.keyword is None), None)
    expr = None
    for r in keyword_rules:
        cond = text.contains(F.lit(r.keyword))
        value = F.lit(getattr(r, field))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = F.lit(getattr(fallback, field)) if fallback else F.lit(None).cast("string")
    return default if expr is None else expr.otherwise(default)


def keyword_tag(text: Column | str, rules: list[ReplyRule]) -> Column:
    """Tag of the first rule whose keyword is a case-sensitive substring, else the fallback."""
    c = F.col(text) if isinstance(text, str) else text
    return _rule_choice(c, rules, "tag")


def keyword_reply(text: Column | str, rules: list[ReplyRule]) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return _rule_choice(c, rules, "reply")
