"""Sampling rates that bring a corpus to wanted shares of tokens by domain.

Documents belong to domains softly. A naive Bayes classifier learnt from a table of labelled
documents gives each text a probability for every domain, from its letters. Projected gradient
steps then fit a rate for each document, never below a given least, so that the expected tokens
of every domain match its target in the least-squares sense. A step needs only the domains'
current totals, one small aggregation; a document's rate follows from its own probabilities and
the sum of the steps. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shabda.llm.common import stored, unused_name

LETTERS = "abdghijkoqruvwyz"  # those that tell languages written in Latin script apart best
CAUTION = 4.0     # letters hang together, so this many of them count as one independent hint
TOLERANCE = 1e-4  # steps end once no domain moves by this part of its target


def _letters(text: Column) -> list[Column]:
    """How often each of the letters occurs in a text, and all bytes outside ASCII beyond the first."""
    whole = F.octet_length(text)
    counts = [whole - F.octet_length(F.replace(text, F.lit(c))) for c in LETTERS]
    return [*counts, whole - F.length(text)]


def _rate(shares: list[Column], pull: list[float], least: float) -> Column:
    """A document's rate under the sum of all gradient steps so far, projected onto what is allowed."""
    return F.greatest(F.lit(least), 1.0 + sum(p * F.lit(s) for p, s in zip(shares, pull)))


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least_rate: float = 0.0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, membership, rate, copies) for every row of ``docs``.

    ``labelled`` has columns id and ``domain`` for some documents; ``targets`` gives each domain's
    share of all words. ``membership`` maps domains to probabilities. The mixture is the smallest
    in which no domain shrinks. ``copies`` rounds the rate up or down by a hash of the row, so
    that its expectation is the rate. A domain without labelled text is left out and the others
    keep their proportions; if none is left, memberships are null and rates one. A missing text
    has no words and the domains' average membership; repeated rows are rated each; other columns
    are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"),
                              F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("n_words"),
                              F.array(*_letters(text)).alias("letters")), "letters")
    letters = [F.col("letters")[i].cast("double") for i in range(len(LETTERS) + 1)]
    known = {r[0]: r[1:] for r in
             rows.join(labelled.select(F.col(id_col).alias("id"), "domain").distinct(), "id")
             .filter(F.col("domain").isin(*targets)).groupBy("domain")
             .agg(F.count("*"), *(F.sum(c) for c in letters)).collect() if sum(r[2:])}
    domains = sorted(d for d in known if targets[d] > 0)
    if not domains:
        return rows.select(F.col("id").alias(id_col), "n_words", F.lit(None).cast("map<string,double>").alias("membership"),
                           F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))

    total = sum(known[d][0] for d in domains)
    hints = []
    for d in domains:
        counts = [c + 1 for c in known[d][1:]]
        logs = [F.log(F.lit(c / sum(counts))) / CAUTION for c in counts]
        hints.append(F.log(F.lit(known[d][0] / total)) + sum(n * w for n, w in zip(letters, logs)))
    odds = rows.withColumn("hints", F.array(*hints)).withColumn("best", F.array_max("hints"))
    odds = odds.withColumn("odds", F.array(*(F.exp(F.col("hints")[i] - F.col("best")) for i in range(len(domains)))))
    whole = sum(F.col("odds")[i] for i in range(len(domains)))
    rows = stored(odds.select("id", "print", "n_words", *((F.col("odds")[i] / whole).alias(f"p{i}")
                                                          for i in range(len(domains)))), "memberships")
    shares = [F.col(f"p{i}") for i in range(len(domains))]

    def totals(pull: list[float]) -> list[float]:
        """Expected words of each domain."""
        rated = rows.withColumn("words", F.col("n_words") * _rate(shares, pull, least_rate))
        return [x or 0.0 for x in rated.agg(*(F.sum(p * F.col("words")) for p in shares)).first()]

    pull = [0.0] * len(domains)
    now = reached = totals(pull)
    weights = [targets[d] / sum(targets[x] for x in domains) for d in domains]
    wanted = [w * max(n / v for n, v in zip(now, weights)) for w in weights]
    moved = math.inf
    while any(wanted) and moved > TOLERANCE:
        # Each domain's error is measured against its own size, for which a step of one is safe.
        pull = [p + (w - r) / max(n, 1.0) for p, w, r, n in zip(pull, wanted, reached, now)]
        before, reached = reached, totals(pull)
        moved = max(abs(r - b) / w for r, b, w in zip(reached, before, wanted))
    chance = F.pmod(F.xxhash64("id", "print"), F.lit(1 << 20)) / float(1 << 20)
    membership = F.map_from_arrays(F.array(*(F.lit(d) for d in domains)), F.array(*shares))
    return (rows.withColumn("rate", _rate(shares, pull, least_rate))
            .select(F.col("id").alias(id_col), "n_words", membership.alias("membership"), "rate",
                    F.floor(F.col("rate") + chance).cast("int").alias("copies")))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least_rate: float = 1.0,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each row as often as ``mixing_rates`` says; no row is lost at a least rate of one."""
    rates = mixing_rates(docs, labelled, targets, least_rate, id_col, text_col)
    copies, copy = unused_name(docs, "copies"), unused_name(docs, "copy")
    more = rates.groupBy(id_col).agg(F.max("copies").alias(copies))
    return (docs.join(more, id_col, "left")
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.greatest(F.lit(0), F.coalesce(copies, F.lit(1))))))
            .select(*docs.columns))
