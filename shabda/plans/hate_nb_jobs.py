"""Jobs around the Naive Bayes hate model: training report, model tables, scoring.

The model is trained on the training posts plus every augmentation row, cleaned with the
Devanagari profile, with sublinear 1-3-gram TF-IDF. Scoring is row-local (constant
weight arrays, no shuffle); only reports and rollups aggregate.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shabda.operators.metrics import class_report as class_report_op
from shabda.operators.metrics import (classification_report, confusion_counts, report_summary,
                                      with_summary)
from shabda.operators.naive_bayes import NaiveBayesTextModel, fit_naive_bayes
from shabda.plans.cleaning_jobs import devanagari_sql
from shabda.plans.feature_jobs import (NB_VOCABULARY_CTE, POST_WEIGHTS_CTE, nb_vocabulary_cte,
                                       ngrams_sql, tokens_sql)
from shabda.plans.models import (EMOTION_LR, HATE_LR, HATE_NB, RECIPES, hate_lr_training,
                                 load_model, train_model)
from shabda.session import checkpoint_root
from shabda.sources import tables as tb

HELD_OUT = ("valid", "test")
HOF, NOT = "HOF", "NOT"


def _held_out_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.hate_posts(spark, data_dir).filter(F.col("split").isin(*HELD_OUT))


def _class_score(model: NaiveBayesTextModel, label: str) -> F.Column:
    return F.element_at("nb_scores", model.labels.code_of(label) + 1)


def score_posts(model: NaiveBayesTextModel, posts: DataFrame) -> DataFrame:
    """(post_id, split, label, hof_score, not_score, prediction) for the given posts."""
    scored = model.transform(posts.select("post_id", "split", "label", "text"), "text")
    return scored.select("post_id", "split", "label",
                         _class_score(model, HOF).alias("hof_score"),
                         _class_score(model, NOT).alias("not_score"),
                         F.col("nb_label").alias("prediction"))


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and predicted label of every valid and test post."""
    model = load_model(spark, data_dir, HATE_NB)
    return score_posts(model, _held_out_posts(spark, data_dir))


def hate_nb_train_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the Naive Bayes hate model and report on the valid and test splits."""
    scored = score_posts(train_model(spark, data_dir, HATE_NB), _held_out_posts(spark, data_dir))
    return classification_report(scored, "label", "prediction", ("split",))


def nb_normalized_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Naive Bayes training report with the normalising cleaning profile instead."""
    spec = replace(RECIPES[HATE_NB].spec, profile="normalized")
    model = fit_naive_bayes(RECIPES[HATE_NB].training(spark, data_dir), "text", "label", spec)
    scored = score_posts(model, _held_out_posts(spark, data_dir))
    return classification_report(scored, "label", "prediction", ("split",))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and class: precision, recall, F1, support and predicted count."""
    report = class_report_op(nb_predict(spark, data_dir), "label", "prediction", ("split",))
    return report.drop("tp")


def report_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: accuracy, macro and support-weighted averages."""
    report = class_report_op(nb_predict(spark, data_dir), "label", "prediction", ("split",))
    return report_summary(report, ("split",))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out posts counted by split, truth and prediction."""
    return confusion_counts(nb_predict(spark, data_dir), "label", "prediction", ("split",))


def nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class log priors and per-term log probabilities of the fitted model."""
    return train_model(spark, data_dir, HATE_NB).theta_frame(spark)


def top_terms_per_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k terms with the largest theta margin over the other class, per class."""
    theta = nb_fit(spark, data_dir).select("label", "term", "theta")
    other = theta.select("term", F.col("label").alias("other"), F.col("theta").alias("other_theta"))
    pairs = theta.join(other, "term").filter(F.col("label") != F.col("other"))
    margins = pairs.groupBy("label", "term", "theta").agg(
        (F.col("theta") - F.max("other_theta")).alias("margin"))
    w = Window.partitionBy("label").orderBy(F.desc("margin"), F.asc("term"))
    ranked = margins.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("label", "rank", "term", "theta", "margin")


def augmentation_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality with and without the augmentation rows in training."""
    held = _held_out_posts(spark, data_dir)
    with_aug = train_model(spark, data_dir, HATE_NB)
    without = fit_naive_bayes(hate_lr_training(spark, data_dir), "text", "label",
                              RECIPES[HATE_NB].spec)
    frames = []
    for variant, model in (("with", with_aug), ("without", without)):
        report = with_summary(class_report_op(score_posts(model, held), "label", "prediction",
                                              ("split",)), ("split",))
        is_hof = F.col("label") == HOF
        frames.append(report.groupBy("split").agg(
            F.first("accuracy").alias("accuracy"), F.first("macro_f1").alias("macro_f1"),
            F.coalesce(F.max(F.when(is_hof, F.col("recall"))), F.lit(0.0)).alias("hof_recall"),
            F.coalesce(F.max(F.when(is_hof, F.col("predicted"))), F.lit(0)).cast("bigint")
            .alias("n_pred_hof"))
            .select(F.lit(variant).alias("variant"), "split", "accuracy", "macro_f1",
                    "hof_recall", "n_pred_hof"))
    return frames[0].unionByName(frames[1])


def score_tweets_nb(model: NaiveBayesTextModel, tweets: DataFrame) -> DataFrame:
    """Naive Bayes hate label for each tweet row: tweet_id, tweet, scores, label, ..."""
    scored = model.transform(tweets, "tweet")
    return (scored.withColumn("hof_score", _class_score(model, HOF))
            .withColumn("not_score", _class_score(model, NOT))
            .withColumnRenamed("nb_label", "label")
            .drop("nb_scores", "nb_code"))


def score_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every distinct unlabelled tweet with the saved Naive Bayes hate model."""
    model = load_model(spark, data_dir, HATE_NB)
    tweets = tb.distinct_tweets(tb.raw_tweets(spark, data_dir).select("tweet_id", "tweet"))
    return score_tweets_nb(model, tweets).select("tweet_id", "tweet", "hof_score", "not_score", "label")


def dense_rank_desc(df: DataFrame, value_col: str, rank_col: str = "rank") -> DataFrame:
    """Dense rank of a non-negative count column, descending, without a single-partition
    window over all rows.

    Only the distinct values are ranked (their number is far smaller than the number of
    rows), and the ranks are joined back by value. The input is checkpointed to the
    shared checkpoint folder first, so it is computed once for both uses.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    values = df.select(value_col).distinct()
    ranks = values.withColumn(rank_col, F.row_number().over(Window.orderBy(F.desc(value_col)))
                              .cast("int"))
    return df.join(ranks, value_col)


def author_hate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting accounts ranked by their number of tweets labelled hateful.

    Tweets are scored where they are read and only (tweet_id, author_id, label) is
    shuffled to drop redelivered copies, which are exact. One partial aggregation per
    author absorbs even an account holding a large share of all tweets.
    """
    model = load_model(spark, data_dir, HATE_NB)
    tweets = tb.raw_tweets(spark, data_dir).select("tweet_id", "author_id", "tweet")
    scored = tb.distinct_tweets(score_tweets_nb(model, tweets).select("tweet_id", "author_id", "label"))
    per_author = scored.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_tweets"),
        F.count(F.when(F.col("label") == HOF, True)).alias("n_hof"))
    ranked = dense_rank_desc(per_author, "n_hof")
    return ranked.select("author_id", "n_tweets", "n_hof",
                         (F.col("n_hof") / F.col("n_tweets")).alias("hof_share"), "rank")


def hateful_bursts(labelled: DataFrame, factor: float = 3.0) -> DataFrame:
    """Hours in which an account posts over ``factor`` times its median of hateful tweets.

    ``labelled`` has (author_id, posted_at, label), one row per tweet. The median is taken over
    the account's hours with hateful tweets. An account has one row per such hour by then, so
    even the busiest stays small.
    """
    hours = (labelled.filter(F.col("label") == HOF)
             .groupBy("author_id", F.window("posted_at", "1 hour").start.alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("n_hof")))
    usual = F.median("n_hof").over(Window.partitionBy("author_id"))
    return hours.withColumn("median_hof", usual).filter(F.col("n_hof") > factor * F.col("median_hof"))


def author_burst_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that post far more hateful tweets within an hour than is usual for them."""
    model = load_model(spark, data_dir, HATE_NB)
    scored = score_tweets_nb(model, tb.account_tweets(spark, data_dir))
    return hateful_bursts(tb.distinct_tweets(scored.select("tweet_id", "author_id", "posted_at", "label")))


def train_and_save_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three production models once, save them, and describe each.

    The three fits are independent, so they are submitted from separate driver threads:
    each step of a logistic fit is a small job, and concurrent jobs keep the cluster busy.
    """
    names = (HATE_NB, HATE_LR, EMOTION_LR)
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        models = list(pool.map(lambda name: train_model(spark, data_dir, name), names))
    rows = [(name, int(m.vocabulary.n_docs), int(m.vocabulary.size), m.labels.label_strings)
            for name, m in zip(names, models)]
    return spark.createDataFrame(rows, "model string, n_docs bigint, n_terms int, classes array<string>")


# Reference SQL (DuckDB, one view per table) for the Naive Bayes jobs, built on the
# vocabulary and post-weight steps of the feature jobs.
NB_MODEL_STEPS = """
train_w AS (
    SELECT c.source, c.doc_id, v.term_id, (1 + ln(c.cnt)) * v.idf AS w
    FROM train_counts c JOIN vocabulary v USING (term)),
train_x AS (
    SELECT t.label, w.term_id, w.w / sqrt(sum(w.w * w.w) OVER (PARTITION BY w.source, w.doc_id)) AS x
    FROM train_w w JOIN train_docs t USING (source, doc_id)),
class_docs AS (SELECT label, count(*)::DOUBLE AS n_c FROM train_docs GROUP BY label),
n_ct AS (SELECT label, term_id, sum(x) AS n FROM train_x GROUP BY label, term_id),
totals AS (SELECT label, sum(n) AS total FROM n_ct GROUP BY label),
v_size AS (SELECT count(*)::DOUBLE AS v FROM vocabulary),
theta AS (
    SELECT c.label, v.term, v.term_id,
           ln((coalesce(n.n, 0) + 1) / (coalesce(t.total, 0) + s.v)) AS theta
    FROM class_docs c CROSS JOIN vocabulary v CROSS JOIN v_size s
    LEFT JOIN n_ct n ON n.label = c.label AND n.term_id = v.term_id
    LEFT JOIN totals t ON t.label = c.label),
prior AS (SELECT label, ln(n_c / n) AS log_prior FROM class_docs, n_docs)"""

NB_PREDICT_STEPS = """
class_scores AS (
    SELECT p.post_id, p.split, p.label, pr.label AS cls,
           pr.log_prior + coalesce(sum(x.weight * th.theta), 0) AS score
    FROM hate_posts p CROSS JOIN prior pr
    LEFT JOIN post_x x ON x.post_id = p.post_id
    LEFT JOIN theta th ON th.label = pr.label AND th.term_id = x.term_id
    WHERE p.split IN ('valid', 'test')
    GROUP BY p.post_id, p.split, p.label, pr.label, pr.log_prior),
pred AS (
    SELECT post_id, split, label,
           max(score) FILTER (WHERE cls = 'HOF') AS hof_score,
           max(score) FILTER (WHERE cls = 'NOT') AS not_score
    FROM class_scores GROUP BY post_id, split, label),
predictions AS (
    SELECT *, CASE WHEN hof_score >= not_score THEN 'HOF' ELSE 'NOT' END AS prediction FROM pred)"""

REPORT_CTE = """
cells AS (SELECT split, label, prediction, count(*) AS n FROM predictions GROUP BY split, label, prediction),
roles AS (
    SELECT split, label AS cls, CASE WHEN label = prediction THEN n ELSE 0 END AS tp,
           n AS support, 0 AS predicted FROM cells
    UNION ALL
    SELECT split, prediction, 0, 0, n FROM cells),
per_class AS (
    SELECT split, cls AS label, sum(tp)::DOUBLE AS tp, sum(support)::DOUBLE AS support,
           sum(predicted)::DOUBLE AS predicted FROM roles GROUP BY split, cls),
report AS (
    SELECT split, label,
           CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
           CASE WHEN predicted + support = 0 THEN 0.0 ELSE 2 * tp / (predicted + support) END AS f1,
           support, predicted, tp FROM per_class),
summary AS (
    SELECT split, sum(tp) / sum(support) AS accuracy,
           avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
           sum(precision * support) / sum(support) AS weighted_precision,
           sum(recall * support) / sum(support) AS weighted_recall,
           sum(f1 * support) / sum(support) AS weighted_f1,
           sum(support)::BIGINT AS support
    FROM report GROUP BY split)"""

NB_MODEL_CTE = f"{NB_VOCABULARY_CTE},{NB_MODEL_STEPS}"
NB_PREDICT_CTE = f"{NB_MODEL_CTE}, {POST_WEIGHTS_CTE},{NB_PREDICT_STEPS}"

# CTE names of one model chain; the ablation renames them per variant.
_CHAIN_NAMES = ("train_docs", "train_tokens", "train_terms", "n_docs", "train_counts",
                "term_stats", "top_terms", "vocabulary", "train_w", "train_x", "class_docs",
                "n_ct", "totals", "v_size", "theta", "prior", "post_tokens", "post_terms",
                "post_counts", "post_w", "post_x", "class_scores", "pred", "predictions",
                "cells", "roles", "per_class", "report", "summary")


def _renamed_chain(with_augment: bool, prefix: str) -> str:
    chain = (f"{nb_vocabulary_cte(with_augment)},{NB_MODEL_STEPS}, {POST_WEIGHTS_CTE},"
             f"{NB_PREDICT_STEPS}, {REPORT_CTE}")
    pattern = r"\b(" + "|".join(_CHAIN_NAMES) + r")\b"
    return re.sub(pattern, lambda m: f"{prefix}_{m.group(1)}", chain)


AUGMENTATION_ABLATION_SQL = f"""WITH {_renamed_chain(True, "w")}, {_renamed_chain(False, "wo")}
SELECT 'with' AS variant, s.split, s.accuracy, s.macro_f1, coalesce(r.recall, 0.0) AS hof_recall,
       coalesce(r.predicted, 0)::BIGINT AS n_pred_hof
FROM w_summary s LEFT JOIN w_report r ON r.split = s.split AND r.label = 'HOF'
UNION ALL
SELECT 'without', s.split, s.accuracy, s.macro_f1, coalesce(r.recall, 0.0),
       coalesce(r.predicted, 0)::BIGINT
FROM wo_summary s LEFT JOIN wo_report r ON r.split = s.split AND r.label = 'HOF'"""

NB_FIT_SQL = f"""WITH {NB_MODEL_CTE}
SELECT th.label, th.term, pr.log_prior, th.theta FROM theta th JOIN prior pr USING (label)"""
NB_PREDICT_SQL = f"""WITH {NB_PREDICT_CTE}
SELECT post_id, split, label, hof_score, not_score, prediction FROM predictions"""
CONFUSION_MATRIX_SQL = f"""WITH {NB_PREDICT_CTE}
SELECT split, label, prediction, count(*)::BIGINT AS n FROM predictions GROUP BY split, label, prediction"""
CLASS_REPORT_SQL = f"""WITH {NB_PREDICT_CTE}, {REPORT_CTE}
SELECT split, label, precision, recall, f1, support::BIGINT AS support, predicted::BIGINT AS predicted
FROM report"""
REPORT_SUMMARY_SQL = f"""WITH {NB_PREDICT_CTE}, {REPORT_CTE}
SELECT split, accuracy, macro_precision, macro_recall, macro_f1, weighted_precision,
       weighted_recall, weighted_f1, support FROM summary"""
HATE_NB_TRAIN_REPORT_SQL = f"""WITH {NB_PREDICT_CTE}, {REPORT_CTE}
SELECT split, label, precision, recall, f1, support::BIGINT AS support FROM report
UNION ALL SELECT split, 'macro avg', macro_precision, macro_recall, macro_f1, support FROM summary
UNION ALL SELECT split, 'weighted avg', weighted_precision, weighted_recall, weighted_f1, support FROM summary
UNION ALL SELECT split, 'accuracy', NULL, NULL, accuracy, support FROM summary"""
TOP_TERMS_PER_CLASS_SQL = f"""WITH {NB_MODEL_CTE},
margins AS (
    SELECT a.label, a.term, a.theta, a.theta - b.theta AS margin
    FROM theta a JOIN theta b ON a.term_id = b.term_id AND a.label <> b.label),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY margin DESC, term ASC)::INTEGER AS rank
    FROM margins)
SELECT label, rank, term, theta, margin FROM ranked WHERE rank <= 20"""

TWEET_SCORES_CTE = f"""{NB_MODEL_CTE},
tweets AS (
    SELECT tweet_id, any_value(author_id) AS author_id, any_value(posted_at) AS posted_at,
           any_value(split) AS split, any_value(tweet) AS tweet
    FROM raw_tweets GROUP BY tweet_id),
tweet_tokens AS (SELECT tweet_id, {tokens_sql(devanagari_sql('tweet'))} AS tok FROM tweets),
tweet_terms AS (SELECT tweet_id, {ngrams_sql('tok')} AS terms FROM tweet_tokens),
tweet_counts AS (
    SELECT tweet_id, term, count(*) AS cnt
    FROM (SELECT tweet_id, unnest(terms) AS term FROM tweet_terms) GROUP BY tweet_id, term),
tweet_w AS (
    SELECT c.tweet_id, v.term_id, c.cnt, (1 + ln(c.cnt)) * v.idf AS w
    FROM tweet_counts c JOIN vocabulary v USING (term)),
tweet_x AS (
    SELECT tweet_id, term_id, w / sqrt(sum(w * w) OVER (PARTITION BY tweet_id)) AS weight FROM tweet_w),
tweet_class AS (
    SELECT t.tweet_id, pr.label AS cls, pr.log_prior + coalesce(sum(x.weight * th.theta), 0) AS score
    FROM tweets t CROSS JOIN prior pr
    LEFT JOIN tweet_x x ON x.tweet_id = t.tweet_id
    LEFT JOIN theta th ON th.label = pr.label AND th.term_id = x.term_id
    GROUP BY t.tweet_id, pr.label, pr.log_prior),
tweet_pair AS (
    SELECT tweet_id, max(score) FILTER (WHERE cls = 'HOF') AS hof_score,
           max(score) FILTER (WHERE cls = 'NOT') AS not_score
    FROM tweet_class GROUP BY tweet_id),
tweet_scores AS (
    SELECT t.*, p.hof_score, p.not_score,
           CASE WHEN p.hof_score >= p.not_score THEN 'HOF' ELSE 'NOT' END AS label
    FROM tweets t JOIN tweet_pair p USING (tweet_id))"""

SCORE_SENTENCES_SQL = f"""WITH {TWEET_SCORES_CTE}
SELECT tweet_id, tweet, hof_score, not_score, label FROM tweet_scores"""
AUTHOR_HATE_SHARE_SQL = f"""WITH {TWEET_SCORES_CTE},
per_author AS (
    SELECT author_id, count(*)::BIGINT AS n_tweets, count(*) FILTER (WHERE label = 'HOF')::BIGINT AS n_hof
    FROM tweet_scores GROUP BY author_id)
SELECT author_id, n_tweets, n_hof, n_hof / n_tweets AS hof_share,
       dense_rank() OVER (ORDER BY n_hof DESC)::INTEGER AS rank
FROM per_author"""
TWEET_VOCABULARY_DRIFT_SQL = f"""WITH {TWEET_SCORES_CTE},
per_tweet AS (
    SELECT t.tweet_id, CAST(date_trunc('month', timezone('UTC', t.posted_at)) AS DATE) AS month,
           len(tt.terms) AS n_grams, coalesce(sum(w.cnt), 0) AS n_known
    FROM tweets t JOIN tweet_terms tt USING (tweet_id) LEFT JOIN tweet_w w USING (tweet_id)
    GROUP BY t.tweet_id, t.posted_at, tt.terms)
SELECT month, count(*)::BIGINT AS n_tweets, sum(n_grams)::BIGINT AS n_grams,
       sum(n_known)::BIGINT AS n_known,
       CASE WHEN sum(n_grams) = 0 THEN 0.0 ELSE sum(n_known)::DOUBLE / sum(n_grams) END AS coverage,
       count(*) FILTER (WHERE n_known = 0)::BIGINT AS n_empty
FROM per_tweet GROUP BY month"""
TWEET_STREAM_HOURLY_HATE_SQL = f"""WITH {TWEET_SCORES_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, posted_at, 'UTC') AS window_start, count(*)::BIGINT AS n_tweets,
       count(*) FILTER (WHERE label = 'HOF')::BIGINT AS n_hof,
       count(*) FILTER (WHERE label = 'HOF')::DOUBLE / count(*) AS hof_share
FROM tweet_scores GROUP BY window_start"""
TWEET_STREAM_DEDUP_SQL = """SELECT DISTINCT tweet_id, author_id, posted_at, received_at, split, tweet
FROM raw_tweets"""
ACCOUNT_POSTING_SESSIONS_SQL = f"""WITH {TWEET_SCORES_CTE},
spaced AS (
    SELECT author_id, posted_at, tweet_id, label,
           posted_at - lag(posted_at) OVER (PARTITION BY author_id ORDER BY posted_at, tweet_id) > INTERVAL 30 MINUTE AS paused
    FROM tweet_scores),
numbered AS (
    SELECT *, count(*) FILTER (WHERE paused) OVER (PARTITION BY author_id ORDER BY posted_at, tweet_id) AS session FROM spaced)
SELECT author_id, min(posted_at) AS session_start, max(posted_at) AS session_end, count(*)::BIGINT AS n_tweets,
       count(*) FILTER (WHERE label = 'HOF')::BIGINT AS n_hof
FROM numbered GROUP BY author_id, session"""
