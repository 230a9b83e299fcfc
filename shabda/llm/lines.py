"""Removal of lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shabda.llm.common import ascii_lower

# A common line is looked up in so many places, so that no task gets all documents that hold it.
_SPREAD = 32
_BLANKS = " \t\n\x0b\f\r"


def _keys(text: Column) -> Column:
    """The lines of a text with A-Z in lower case and without white space at their ends."""
    return F.transform(F.split(ascii_lower(text), "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)))


def _hashed(key: Column) -> list[Column]:
    """128 bits of a line, so that no two lines of a corpus are taken for one."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def drop_common_lines(docs: DataFrame, least_documents: int = 10, least_length: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, n_lines, n_dropped) for every row, its text without the common lines.

    Lines are compared without white space at their ends and with A-Z in lower case. Those of
    ``least_length`` characters or more that stand in ``least_documents`` rows or more are
    dropped wherever they stand; the others keep their order and spelling. ``n_lines`` counts
    the lines before that.

    A missing or empty text is one empty line. Every row counts as a document of its own,
    repeated rows and rows without an id included. A text whose lines are all dropped
    is empty. Other columns are ignored; an empty table gives an empty result.

    Only hashes and positions of lines are shuffled to find the common ones. Counting starts
    before that shuffle, so a line that a third of all documents hold costs one row a task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("key"), text.alias("body")).withColumn("digest", F.xxhash64("body"))
    long_enough = F.char_length("line") >= least_length

    common = (rows.select(F.explode(F.array_distinct(_keys(F.col("body")))).alias("line")).filter(long_enough)
              .groupBy(*_hashed(F.col("line"))).agg(F.count("*").alias("n"))
              .filter(F.col("n") >= least_documents)
              .select("h1", "h2", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))).alias("place")))
    dropped = (rows.select("key", "digest", F.posexplode(_keys(F.col("body"))).alias("at", "line"))
               .filter(long_enough)
               .select("key", "digest", "at", *_hashed(F.col("line")), F.pmod("digest", F.lit(_SPREAD)).cast("int").alias("place"))
               .join(common, ["h1", "h2", "place"], "left_semi")
               .groupBy("key", "digest").agg(F.collect_set("at").alias("dropped"))
               .withColumnsRenamed({"key": "of_key", "digest": "of_digest"}))

    lines = rows.select("key", "digest", F.split("body", "\n").alias("lines"))
    marked = lines.join(dropped, F.col("key").eqNullSafe(F.col("of_key")) & (F.col("digest") == F.col("of_digest")), "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.transform(places, lambda at: F.get("lines", at)))
    return marked.select(F.col("key").alias(id_col), F.array_join(kept, "\n").alias(text_col),
                         F.size("lines").cast("long").alias("n_lines"),
                         F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
