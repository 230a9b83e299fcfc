"""Labelled corpora: uniform layouts, augmentation and CSV exports.

The three corpus layouts (hate ``text``/``label``, emotion ``tweet``/``label`` and the
unlabelled tweet feed) are brought to one ``(corpus, doc_id, split, text, label)`` shape
with plain projections and ``unionByName`` - no shuffle. CSV exports are read with an
explicit schema, standard quoting and embedded newlines; the pandas missing-value words
become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shabda.sources.tables import distinct_tweets

# Words that CSV exports use for a missing value (the pandas defaults). A text field that
# is exactly one of them, or empty, is read as NULL.
MISSING_VALUE_WORDS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def select_text_label(df: DataFrame, corpus: str, key: str, text: str,
                      label: str | None, split: str | None = "split") -> DataFrame:
    """Project one layout onto (corpus, doc_id, split, text, label)."""
    return df.select(
        F.lit(corpus).alias("corpus"),
        F.col(key).cast("bigint").alias("doc_id"),
        (F.col(split) if split else F.lit(None)).cast("string").alias("split"),
        F.col(text).cast("string").alias("text"),
        (F.col(label).cast("string") if label else F.lit(None).cast("string")).alias("label"),
    )


def corpus_layout_union(hate: DataFrame, emotion: DataFrame, tweets: DataFrame) -> DataFrame:
    """The three layouts as one text-and-label table. Feed copies appear once."""
    return (select_text_label(hate, "hate", "post_id", "text", "label")
            .unionByName(select_text_label(emotion, "emotion", "tweet_id", "tweet", "label"))
            .unionByName(select_text_label(distinct_tweets(tweets), "tweets", "tweet_id",
                                           "tweet", None)))


def augment_union_all(posts: DataFrame, augment: DataFrame,
                      train_split: str = "train") -> DataFrame:
    """Training posts plus every augmentation row; each copy stays its own document.

    Held-out splits never receive augmentation rows.
    """
    train = posts.filter(F.col("split") == train_split).select(
        F.lit("posts").alias("source"), F.col("post_id").alias("doc_id"),
        "split", "text", "label")
    extra = augment.select(
        F.lit("augment").alias("source"), F.col("aug_id").alias("doc_id"),
        F.lit(train_split).alias("split"), "text", "label")
    return train.unionByName(extra)


def null_missing_words(c: F.Column, words: list[str] = MISSING_VALUE_WORDS) -> F.Column:
    """NULL where the text is exactly one of the missing-value words."""
    return F.when(~c.isin(*words), c)


def read_labelled_csv(spark: SparkSession, path: str, schema: T.StructType | str,
                      text_columns: list[str], rename: dict[str, str] | None = None,
                      multiline: bool = True) -> DataFrame:
    """Read a UTF-8 CSV export with a header into a typed table.

    * ``schema`` lists the columns with the header's names, case included. Reading is
      case-sensitive, so a ``Tweet`` column never silently replaces a ``tweet`` one.
    * Quoted fields may hold commas, doubled quotes and line breaks (``multiline``). A
      multi-line file cannot be split between tasks, so exports should be written as
      many files; pass ``multiline=False`` for exports known to have no line breaks.
    * A malformed record, or a value that does not fit its type, fails the job.
    * Blank lines are skipped; missing-value words in ``text_columns`` become NULL.
    * ``rename`` maps header names to output names, applied after reading.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    df = (spark.read
          .option("header", True)
          .option("encoding", "UTF-8")
          .option("multiLine", multiline)
          .option("quote", '"')
          .option("escape", '"')
          .option("mode", "FAILFAST")
          .option("enforceSchema", False)
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("nullValue", "")
          .option("emptyValue", "")
          .schema(schema)
          .csv(path))
    out = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in text_columns:
            c = null_missing_words(c)
        out.append(c.alias((rename or {}).get(field.name, field.name)))
    names = [c for c in ((rename or {}).get(f.name, f.name) for f in schema.fields)]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming would merge columns: {names}")
    return df.select(*out)


def write_labelled_csv(df: DataFrame, path: str) -> None:
    """Write a table as UTF-8 CSV with a header, '"' quoting and doubled inner quotes.

    NULL is written as an empty field and an empty string as '""', so a reader can tell
    them apart.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("encoding", "UTF-8")
       .option("quote", '"')
       .option("escape", '"')
       .option("quoteAll", False)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", "")
       .option("emptyValue", '""')
       .csv(path))
