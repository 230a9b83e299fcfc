"""Corpus jobs: layouts, augmentation, label dictionaries and pre-training checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shabda.functions.text import clean_devanagari
from shabda.operators import profiling
from shabda.operators.labels import fit_labels, label_dictionary_frame, label_text
from shabda.operators.near_copies import nearly_equal
from shabda.plans.cleaning_jobs import devanagari_sql, trim_sql
from shabda.plans.models import emotion_training, hate_nb_training
from shabda.session import checkpoint_root
from shabda.sources import corpus as cp
from shabda.sources import tables as tb

HATE, EMOTION = "hate", "emotion"


def corpus_layout_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hate posts, emotion tweets and the unlabelled feed as one text-and-label table."""
    return cp.corpus_layout_union(tb.hate_posts(spark, data_dir), tb.emotion_tweets(spark, data_dir),
                                  tb.raw_tweets(spark, data_dir))


def augment_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training posts plus every augmentation row, copies kept."""
    return cp.augment_union_all(tb.hate_posts(spark, data_dir), tb.hate_augment(spark, data_dir))


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task, the training labels numbered from 0 in their own sort order."""
    hate = label_dictionary_frame(hate_nb_training(spark, data_dir), "label")
    emotion = label_dictionary_frame(emotion_training(spark, data_dir), "label")
    return (hate.select(F.lit(HATE).alias("task"), "label", "label_enc")
            .unionByName(emotion.select(F.lit(EMOTION).alias("task"), "label", "label_enc")))


def _encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    hate_labels = fit_labels(hate_nb_training(spark, data_dir))
    emotion_labels = fit_labels(emotion_training(spark, data_dir))
    hate = tb.hate_posts(spark, data_dir).select(
        F.lit(HATE).alias("task"), F.col("post_id").alias("doc_id"), "split",
        label_text("label").alias("label"), hate_labels.encode("label").alias("label_enc"))
    emotion = tb.emotion_tweets(spark, data_dir).select(
        F.lit(EMOTION).alias("task"), F.col("tweet_id").alias("doc_id"), "split",
        label_text("label").alias("label"), emotion_labels.encode("label").alias("label_enc"))
    return hate.unionByName(emotion), hate_labels, emotion_labels


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled row with its task's training code; unknown labels fail the job."""
    encoded, _, _ = _encoded(spark, data_dir)
    return encoded


def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes mapped back to label names through the same dictionaries."""
    encoded, hate_labels, emotion_labels = _encoded(spark, data_dir)
    decoded = F.when(F.col("task") == HATE, hate_labels.decode("label_enc")).otherwise(
        emotion_labels.decode("label_enc"))
    return encoded.select("task", "doc_id", "label_enc", decoded.alias("decoded"))


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing, blank and distinct texts per corpus, split and label; validates labels."""
    hate = tb.hate_posts(spark, data_dir).select(
        F.lit("hate").alias("corpus"), F.lit(HATE).alias("task"), "split",
        label_text("label").alias("label"), "text")
    augment = tb.hate_augment(spark, data_dir).select(
        F.lit("augment").alias("corpus"), F.lit(HATE).alias("task"), F.lit("train").alias("split"),
        label_text("label").alias("label"), "text")
    emotion = tb.emotion_tweets(spark, data_dir).select(
        F.lit("emotion").alias("corpus"), F.lit(EMOTION).alias("task"), "split",
        label_text("label").alias("label"), F.col("tweet").alias("text"))
    known = {HATE: fit_labels(hate_nb_training(spark, data_dir)).label_strings,
             EMOTION: fit_labels(emotion_training(spark, data_dir)).label_strings}
    training = {HATE: [("hate", "train"), ("augment", "train")], EMOTION: [("emotion", "train")]}
    return profiling.corpus_profile(hate.unionByName(augment).unionByName(emotion), known, training)


def _cleaned_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return hate_nb_training(spark, data_dir).select(
        clean_devanagari("text").alias("clean_text"), "label")


def _cleaned_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.hate_posts(spark, data_dir).filter(F.col("split").isin("valid", "test")).select(
        "post_id", "split", "label", clean_devanagari("text").alias("clean_text"))


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out posts whose cleaned text also occurs among the training texts."""
    return profiling.split_leakage(_cleaned_held_out(spark, data_dir), _cleaned_training(spark, data_dir))


def near_copy_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out posts whose cleaned text is nearly that of a training text, with that text."""
    checkpoint_root(spark)
    held = _cleaned_held_out(spark, data_dir)
    training = _cleaned_training(spark, data_dir).select(F.col("clean_text").alias("text"))
    found = nearly_equal(held.select(F.col("clean_text").alias("text")), training)
    return held.join(found.withColumnRenamed("text", "clean_text"), "clean_text").select(
        "post_id", "split", "label", "clean_text", F.col("match").alias("train_text"), "similarity")


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned training texts that occur with both labels."""
    return profiling.conflicting_labels(_cleaned_training(spark, data_dir))


def label_noise_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training posts whose label disagrees with most other copies of their cleaned text."""
    posts = tb.hate_posts(spark, data_dir).filter(F.col("split") == "train").select(
        "post_id", "label", clean_devanagari("text").alias("clean_text"))
    return profiling.label_noise(posts, _cleaned_training(spark, data_dir))


# Reference SQL (DuckDB, one view per table) for the corpus jobs.
CORPUS_LAYOUT_UNION_SQL = """
SELECT 'hate' AS corpus, post_id AS doc_id, split, text, label FROM hate_posts
UNION ALL
SELECT 'emotion', tweet_id, split, tweet, CAST(label AS VARCHAR) FROM emotion_tweets
UNION ALL
SELECT 'tweets', tweet_id, any_value(split), any_value(tweet), NULL FROM raw_tweets GROUP BY tweet_id"""
AUGMENT_UNION_ALL_SQL = """
SELECT 'posts' AS source, post_id AS doc_id, split, text, label FROM hate_posts WHERE split = 'train'
UNION ALL
SELECT 'augment', aug_id, 'train', text, label FROM hate_augment"""
_DICTIONARY_CTE = """
hate_dict AS (
    SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_enc
    FROM (SELECT DISTINCT label FROM (
        SELECT label FROM hate_posts WHERE split = 'train' UNION ALL SELECT label FROM hate_augment))),
emotion_dict AS (
    SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_enc
    FROM (SELECT DISTINCT label FROM emotion_tweets WHERE split = 'train')),
encoded AS (
    SELECT 'hate' AS task, p.post_id AS doc_id, p.split, p.label, d.label_enc
    FROM hate_posts p JOIN hate_dict d USING (label)
    UNION ALL
    SELECT 'emotion', e.tweet_id, e.split, CAST(e.label AS VARCHAR), d.label_enc
    FROM emotion_tweets e JOIN emotion_dict d USING (label))"""
LABEL_DICTIONARY_SQL = f"""WITH {_DICTIONARY_CTE}
SELECT 'hate' AS task, label, label_enc FROM hate_dict
UNION ALL SELECT 'emotion', CAST(label AS VARCHAR), label_enc FROM emotion_dict"""
LABEL_ENCODE_SQL = f"WITH {_DICTIONARY_CTE} SELECT task, doc_id, split, label, label_enc FROM encoded"
LABEL_DECODE_SQL = f"WITH {_DICTIONARY_CTE} SELECT task, doc_id, label_enc, label AS decoded FROM encoded"
_TRAIN_TEXTS_CTE = f"""
train_texts AS (
    SELECT {devanagari_sql('text')} AS clean_text, label FROM hate_posts WHERE split = 'train'
    UNION ALL
    SELECT {devanagari_sql('text')}, label FROM hate_augment)"""
CONFLICTING_LABELS_SQL = f"""WITH {_TRAIN_TEXTS_CTE}
SELECT clean_text, count(*) FILTER (WHERE label = 'HOF')::BIGINT AS n_hof,
       count(*) FILTER (WHERE label = 'NOT')::BIGINT AS n_not
FROM train_texts WHERE clean_text IS NOT NULL AND clean_text <> '' GROUP BY clean_text
HAVING count(*) FILTER (WHERE label = 'HOF') > 0 AND count(*) FILTER (WHERE label = 'NOT') > 0"""
SPLIT_LEAKAGE_SQL = f"""WITH {_TRAIN_TEXTS_CTE},
per_text AS (
    SELECT clean_text, count(*)::BIGINT AS n_train, list_sort(list_distinct(list(label))) AS train_labels
    FROM train_texts WHERE clean_text IS NOT NULL AND clean_text <> '' GROUP BY clean_text),
held AS (
    SELECT post_id, split, label, {devanagari_sql('text')} AS clean_text
    FROM hate_posts WHERE split IN ('valid', 'test'))
SELECT h.post_id, h.split, h.label, p.n_train, p.train_labels FROM held h JOIN per_text p USING (clean_text)"""
LABEL_NOISE_AUDIT_SQL = f"""WITH {_TRAIN_TEXTS_CTE},
posts AS (SELECT post_id, label, {devanagari_sql('text')} AS clean_text FROM hate_posts WHERE split = 'train'),
counted AS (
    SELECT p.post_id, p.label, p.clean_text, o.label AS majority_label,
           (SELECT count(*) FROM train_texts a WHERE a.clean_text = p.clean_text) - 1 AS n_copies,
           count(*) AS n_majority
    FROM posts p JOIN train_texts o ON o.clean_text = p.clean_text AND o.label <> p.label
    WHERE p.clean_text <> '' GROUP BY ALL)
SELECT * FROM counted WHERE n_majority > n_copies / 2"""
CORPUS_PROFILE_SQL = f"""WITH corpus AS (
    SELECT 'hate' AS corpus, split, label, text FROM hate_posts
    UNION ALL SELECT 'augment', 'train', label, text FROM hate_augment
    UNION ALL SELECT 'emotion', split, CAST(label AS VARCHAR), tweet FROM emotion_tweets)
SELECT corpus, split, label, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE text IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE text IS NOT NULL AND {trim_sql('text')} = '')::BIGINT AS n_blank,
       count(DISTINCT text)::BIGINT AS n_distinct,
       coalesce(max(length(text)), 0)::BIGINT AS max_chars
FROM corpus GROUP BY corpus, split, label"""
