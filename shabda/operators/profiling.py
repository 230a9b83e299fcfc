"""Corpus checks before training: profiles, held-out leakage and conflicting labels.

All three are aggregations keyed by (group) or by cleaned text. Grouping by text puts
all copies of a text in one group, so every aggregation here is partial (map-side):
a text repeated a million times still costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shabda.operators.messages import is_blank


def corpus_profile(corpus: DataFrame, known_labels: dict[str, list[str]],
                   training: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Rows, missing and blank texts, distinct texts and longest text per group.

    ``corpus`` has (corpus, task, split, label, text). ``known_labels`` maps a task to its
    training label dictionary (labels as text); a NULL or unknown label fails the job.
    ``training`` maps a task to the (corpus, split) pairs that form its training set;
    a training set with fewer than two classes fails the job.
    """
    groups = corpus.groupBy("corpus", "task", "split", "label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("text").isNull(), True)).alias("n_null"),
        F.count(F.when(F.col("text").isNotNull() & is_blank("text"), True)).alias("n_blank"),
        F.countDistinct("text").alias("n_distinct"),
        F.coalesce(F.max(F.length("text")), F.lit(0)).cast("bigint").alias("max_chars"))
    known = None
    for task, labels in known_labels.items():
        cond = (F.col("task") == task) & F.col("label").isin(*labels)
        known = cond if known is None else known | cond
    in_training = None
    for task, pairs in training.items():
        for corpus_name, split in pairs:
            cond = (F.col("task") == task) & (F.col("corpus") == corpus_name) & (F.col("split") == split)
            in_training = cond if in_training is None else in_training | cond
    n_classes = F.size(F.collect_set(F.when(in_training, F.col("label")))
                       .over(Window.partitionBy("task")))
    problem = (F.when(F.col("label").isNull(), F.concat(F.lit("NULL label in corpus "), F.col("corpus")))
               .when(~known, F.concat(F.lit("unknown label "), F.col("label"),
                                      F.lit(" in corpus "), F.col("corpus")))
               .when(n_classes < 2, F.concat(F.lit("fewer than two training classes for task "),
                                             F.col("task"))))
    # The check rides on an output column, so column pruning cannot drop it.
    checked = groups.withColumn("_problem", problem).withColumn(
        "n_rows", F.when(F.col("_problem").isNotNull(), F.raise_error(F.col("_problem")))
        .otherwise(F.col("n_rows")).cast("bigint"))
    return checked.select("corpus", "split", "label", "n_rows", "n_null", "n_blank",
                          "n_distinct", "max_chars")


def split_leakage(held_out: DataFrame, train: DataFrame) -> DataFrame:
    """Held-out rows whose cleaned text also occurs in training.

    ``held_out`` has (post_id, split, label, clean_text); ``train`` has (clean_text, label).
    The training side is first reduced to one row per distinct text.
    """
    usable = F.col("clean_text").isNotNull() & (F.col("clean_text") != "")
    per_text = train.filter(usable).groupBy("clean_text").agg(
        F.count(F.lit(1)).alias("n_train"),
        F.array_sort(F.collect_set("label")).alias("train_labels"))
    return held_out.filter(usable).join(per_text, "clean_text").select(
        "post_id", "split", "label", "n_train", "train_labels")


def label_noise(posts: DataFrame, train: DataFrame) -> DataFrame:
    """Posts whose label differs from that of more than half of the other copies of their text.

    ``posts`` has (post_id, label, clean_text) and is part of ``train`` (clean_text, label), so
    each post is taken out of its text's counts. Two copies with different labels are both
    listed. Counts are first summed per text and label, however often a text occurs.
    """
    usable = F.col("clean_text").isNotNull() & (F.col("clean_text") != "")
    per_text = (train.filter(usable).groupBy("clean_text", "label").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("clean_text").agg((F.sum("n") - 1).alias("n_copies"),
                                           F.collect_list(F.struct("label", "n")).alias("_labels"))
                .filter(F.size("_labels") > 1))
    joined = posts.filter(usable).join(per_text, "clean_text").withColumn("_major", F.filter(
        "_labels", lambda x: (x["label"] != F.col("label")) & (2 * x["n"] > F.col("n_copies"))))
    return joined.filter(F.size("_major") > 0).select(
        "post_id", "label", "clean_text", F.col("_major")[0]["label"].alias("majority_label"),
        "n_copies", F.col("_major")[0]["n"].alias("n_majority"))


def conflicting_labels(train: DataFrame, positive: str = "HOF", negative: str = "NOT") -> DataFrame:
    """Cleaned training texts that carry both labels, with their counts per label."""
    usable = F.col("clean_text").isNotNull() & (F.col("clean_text") != "")
    counts = train.filter(usable).groupBy("clean_text").agg(
        F.count(F.when(F.col("label") == positive, True)).alias("n_hof"),
        F.count(F.when(F.col("label") == negative, True)).alias("n_not"))
    return counts.filter((F.col("n_hof") > 0) & (F.col("n_not") > 0))
