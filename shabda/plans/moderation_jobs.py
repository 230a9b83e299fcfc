"""Jobs for those who tune the hate models and review what they flag."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shabda.functions.literals import double_array
from shabda.functions.text import clean
from shabda.operators.metrics import classification_report
from shabda.operators.model_selection import fit_candidates, predict_with_each
from shabda.operators.naive_bayes import NaiveBayesTextModel
from shabda.operators.thresholds import threshold_sweep
from shabda.plans.cleaning_jobs import devanagari_sql
from shabda.plans.hate_nb_jobs import HELD_OUT, HOF, NOT, TWEET_SCORES_CTE
from shabda.plans.models import HATE_LR, HATE_NB, RECIPES, load_model
from shabda.sources import tables as tb


def hate_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which hate probability to flag a post: what each threshold does on held-out posts."""
    model = load_model(spark, data_dir, HATE_LR)
    posts = tb.hate_posts(spark, data_dir).filter(F.col("split").isin(*HELD_OUT))
    scored = model.transform(posts.select("split", "label", "text"), "text", "lr_")
    hof = F.element_at("lr_prob", model.labels.code_of(HOF) + 1)
    return threshold_sweep(scored, hof, F.col("label") == HOF, HELD_OUT, choose_on="valid")


def nb_model_selection(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (1, 2, 3),
                       caps: tuple[int, ...] = (1000, 5000, 10_000)) -> DataFrame:
    """Choose n-gram length and vocabulary size on the valid posts; measure the choice on the test posts."""
    recipe = RECIPES[HATE_NB]
    specs = [replace(recipe.spec, ngram_max=n, max_features=k) for n in lengths for k in caps]
    models = fit_candidates(recipe.training(spark, data_dir), "text", "label", specs)
    posts = tb.hate_posts(spark, data_dir).filter(F.col("split").isin(*HELD_OUT)).select("split", "label", "text")
    report = classification_report(predict_with_each(models, posts, "text"), "label", "prediction", ("model", "split"))
    scores = (report.filter(F.col("label") == "macro avg").groupBy("model")
              .agg(F.max(F.when(F.col("split") == "valid", F.col("f1"))).alias("valid_macro_f1"),
                   F.max(F.when(F.col("split") == "test", F.col("f1"))).alias("test_macro_f1")))
    settings = spark.createDataFrame(
        [(i, s.ngram_max, s.max_features, m.vocabulary.size) for i, (s, m) in enumerate(zip(specs, models))],
        "model int, max_ngram int, max_terms int, n_terms int")
    best_first = Window.partitionBy(F.lit(0)).orderBy(F.desc("valid_macro_f1"), "max_ngram", "max_terms")  # one row a setting
    return (settings.join(scores, "model", "left").withColumn("chosen", F.row_number().over(best_first) == 1)
            .select("max_ngram", "max_terms", "n_terms", "valid_macro_f1", "chosen",
                    F.when(F.col("chosen"), F.col("test_macro_f1")).alias("test_macro_f1")))


def least_sure(model: NaiveBayesTextModel, tweets: DataFrame, labelled_texts: DataFrame, k: int) -> DataFrame:
    """The k distinct cleaned texts between whose classes the model decides by the smallest margin.

    Copies of a text are grouped before it is scored, so a template that an account posts
    thousands of times is scored once. Texts in ``labelled_texts`` (clean_text) are left out.
    """
    texts = tweets.withColumn("clean_text", clean("tweet", model.spec.profile)).filter("clean_text <> ''")
    candidates = texts.groupBy("clean_text").agg(
        F.min("tweet_id").alias("tweet_id"), F.min_by("tweet", "tweet_id").alias("tweet"), F.count("*").alias("n_tweets"))
    new = candidates.join(labelled_texts, "clean_text", "left_anti")
    weighted = model.vocabulary.weights(new.withColumn("_terms", model.spec.terms_of_clean("clean_text")), "_terms",
                                        model.spec.sublinear)
    first, second = model.scores("term_ids", "weights")
    top = (weighted.withColumn("margin", F.round(F.abs(first - second), 9))
           .select("clean_text", "tweet_id", "tweet", "n_tweets", "margin").orderBy("margin", "clean_text").limit(k))
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("margin", "clean_text"))  # over k rows
    return top.select(rank.alias("rank"), "clean_text", "tweet_id", "tweet", "n_tweets", "margin")


def annotation_queue(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The unlabelled texts about which the Naive Bayes hate model is least sure, to label next."""
    model = load_model(spark, data_dir, HATE_NB)
    texts = tb.hate_posts(spark, data_dir).select("text").union(tb.hate_augment(spark, data_dir).select("text"))
    labelled = texts.select(clean("text", model.spec.profile).alias("clean_text")).distinct()
    tweets = tb.distinct_tweets(tb.raw_tweets(spark, data_dir).select("tweet_id", "tweet"))
    return least_sure(model, tweets, labelled, k)


def explain_label(model: NaiveBayesTextModel, rows: DataFrame, key: str, text_col: str, label: str, other: str) -> DataFrame:
    """(key, term, contribution) for the rows that the model gives ``label`` rather than ``other``.

    A term contributes its weight in the text times the difference of its two log
    probabilities. With the difference of the priors, a text's contributions add up to that of its scores.
    Copies of a key give one set of rows; the texts themselves are not shuffled.
    """
    code, other_code = model.labels.code_of(label), model.labels.code_of(other)
    weighted = model.featurize(rows.select(key, text_col), text_col, prefix="")
    scores = model.scores("term_ids", "weights")
    ahead = scores[code] >= scores[other_code] if code < other_code else scores[code] > scores[other_code]
    # A filter would move below the weights and compute them anew for each use; an empty row of explode does not.
    vector = F.explode(F.when(ahead, F.array(F.struct("term_ids", "weights")))).alias("_vector")
    labelled = weighted.select(key, vector).select(key, "_vector.*").dropDuplicates([key])
    margins = double_array([a - b for a, b in zip(model.theta[code], model.theta[other_code])])
    parts = F.zip_with("term_ids", "weights", lambda i, x: F.struct(
        i.alias("term_id"), (x * F.element_at(margins, i + 1)).alias("contribution")))
    terms = model.vocabulary.to_frame(rows.sparkSession).select("term_id", "term")  # capped, so it may be broadcast
    return (labelled.select(key, F.inline(parts)).join(F.broadcast(terms), "term_id")
            .select(key, "term", "contribution"))


def hate_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each term of a tweet labelled hateful spoke for or against that label."""
    model = load_model(spark, data_dir, HATE_NB)
    return explain_label(model, tb.raw_tweets(spark, data_dir), "tweet_id", "tweet", HOF, NOT)


# Reference SQL (DuckDB, one view per table), on the steps that score every tweet.
ANNOTATION_QUEUE_SQL = f"""WITH {TWEET_SCORES_CTE},
labelled AS (
    SELECT {devanagari_sql('text')} AS clean_text FROM hate_posts
    UNION SELECT {devanagari_sql('text')} FROM hate_augment),
cleaned AS (
    SELECT {devanagari_sql('tweet')} AS clean_text, tweet_id, tweet, round(abs(hof_score - not_score), 9) AS margin
    FROM tweet_scores),
candidates AS (
    SELECT clean_text, min(tweet_id) AS tweet_id, arg_min(tweet, tweet_id) AS tweet, count(*)::BIGINT AS n_tweets,
           min(margin) AS margin
    FROM cleaned WHERE clean_text <> '' AND clean_text NOT IN (SELECT clean_text FROM labelled WHERE clean_text IS NOT NULL)
    GROUP BY clean_text)
SELECT row_number() OVER (ORDER BY margin, clean_text)::INTEGER AS rank, *
FROM candidates ORDER BY margin, clean_text LIMIT 1000"""
HATE_EXPLANATIONS_SQL = f"""WITH {TWEET_SCORES_CTE}
SELECT x.tweet_id, v.term, x.weight * (h.theta - n.theta) AS contribution
FROM tweet_x x JOIN tweet_scores s USING (tweet_id) JOIN vocabulary v USING (term_id)
JOIN theta h ON h.term_id = x.term_id AND h.label = 'HOF'
JOIN theta n ON n.term_id = x.term_id AND n.label = 'NOT'
WHERE s.label = 'HOF'"""
