"""Jobs around the logistic hate and emotion models: reports, coefficients, scoring.

Training takes distributed Newton steps over cached unigram TF-IDF vectors and saves the
model for the scoring jobs; scoring is
``PipelineModel.transform``, row-local with the saved vocabulary and weights. Tweets
and messages are cleaned once; both models read the same column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shabda.functions.text import clean
from shabda.operators.logistic import LogisticTextModel
from shabda.operators.metrics import classification_report, confusion_counts, share_within
from shabda.plans.hate_nb_jobs import HOF, score_tweets_nb
from shabda.plans.models import (EMOTION_LR, EMOTION_LR_NORMALIZED, HATE_LR, HATE_LR_NORMALIZED,
                                 HATE_NB, load_model, load_models, train_model)
from shabda.session import fresh_work_path
from shabda.sources import tables as tb


def _report(model: LogisticTextModel, rows: DataFrame, text_col: str, label_col: str) -> DataFrame:
    scored = model.transform(rows, text_col, "lr_")
    scored = scored.withColumn("_truth", F.col(label_col).cast("string"))
    return classification_report(scored, "_truth", "lr_label", ("split",))


def hate_lr_train_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic hate model (basic cleaning) evaluated on the valid split."""
    model = train_model(spark, data_dir, HATE_LR)
    valid = tb.hate_posts(spark, data_dir).filter(F.col("split") == "valid")
    return _report(model, valid, "text", "label")


def hate_lr_normalized_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic hate model with Marathi-normalising cleaning, on the valid split."""
    model = train_model(spark, data_dir, HATE_LR_NORMALIZED)
    valid = tb.hate_posts(spark, data_dir).filter(F.col("split") == "valid")
    return _report(model, valid, "text", "label")


def emotion_lr_train_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax emotion model (basic cleaning) evaluated on the validation split."""
    model = train_model(spark, data_dir, EMOTION_LR)
    valid = tb.emotion_tweets(spark, data_dir).filter(F.col("split") == "validation")
    return _report(model, valid, "tweet", "label")


def emotion_lr_normalized_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax emotion model with Marathi-normalising cleaning, on the validation split."""
    model = train_model(spark, data_dir, EMOTION_LR_NORMALIZED)
    valid = tb.emotion_tweets(spark, data_dir).filter(F.col("split") == "validation")
    return _report(model, valid, "tweet", "label")


def _binary_weights(spark: SparkSession, model: LogisticTextModel) -> DataFrame:
    rows = [(term, coef) for _label, term, coef in model.coefficient_rows()]
    return spark.createDataFrame(rows, "term string, coef double")


def lr_fit_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the binary hate model per vocabulary term, plus its intercept."""
    return _binary_weights(spark, train_model(spark, data_dir, HATE_LR))


def lr_fit_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the softmax emotion model per (class, term), plus centred intercepts."""
    model = train_model(spark, data_dir, EMOTION_LR)
    return spark.createDataFrame(model.coefficient_rows(), "label string, term string, coef double")


def hate_lr_top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k terms that push the logistic hate model hardest towards each class.

    The binary model has one weight per term for the second class ('NOT'); the largest
    weights are its most indicative terms and the most negative ones those of 'HOF'.
    Ties go by term in code-point order.
    """
    model = train_model(spark, data_dir, HATE_LR)
    weights = _binary_weights(spark, model).filter(F.col("term") != "(intercept)")
    negative, positive = model.labels.label_strings
    towards = weights.select(
        "term", "coef",
        F.explode(F.array(F.struct(F.lit(positive).alias("label"), F.col("coef").alias("strength")),
                          F.struct(F.lit(negative).alias("label"), (-F.col("coef")).alias("strength"))))
        .alias("_t"))
    w = Window.partitionBy("label").orderBy(F.desc("strength"), F.asc("term"))
    ranked = towards.select(F.col("_t.label").alias("label"), "term", "coef",
                            F.col("_t.strength").alias("strength"))
    ranked = ranked.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("label", "rank", "term", "coef")


def _prob_of(model: LogisticTextModel, prob_col: str, label) -> F.Column:
    return F.element_at(prob_col, model.labels.code_of(label) + 1)


def lr_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and predicted emotion of every validation tweet."""
    model = load_model(spark, data_dir, EMOTION_LR)
    valid = tb.emotion_tweets(spark, data_dir).filter(F.col("split") == "validation")
    scored = model.transform(valid.select("tweet_id", "label", "tweet"), "tweet", "lr_")
    return scored.select("tweet_id", F.col("label").cast("string").alias("label"),
                         _prob_of(model, "lr_prob", -1).alias("prob_neg"),
                         _prob_of(model, "lr_prob", 0).alias("prob_neu"),
                         _prob_of(model, "lr_prob", 1).alias("prob_pos"),
                         F.col("lr_label").alias("prediction"))


def lr_predict_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of 'NOT' and predicted label of every valid hate post."""
    model = load_model(spark, data_dir, HATE_LR)
    valid = tb.hate_posts(spark, data_dir).filter(F.col("split") == "valid")
    scored = model.transform(valid.select("post_id", "label", "text"), "text", "lr_")
    return scored.select("post_id", "label", _prob_of(model, "lr_prob", "NOT").alias("prob_not"),
                         F.col("lr_label").alias("prediction"))


def emotion_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation tweets counted by true and predicted emotion."""
    return confusion_counts(lr_predict(spark, data_dir), "label", "prediction")


def score_with_both(emotion: LogisticTextModel, hate: LogisticTextModel, df: DataFrame,
                    text_col: str, clean_col: str | None = None) -> DataFrame:
    """Add emotion, emotion_prob, hate and hof_prob.

    When both models share a cleaning profile the text is cleaned and tokenised once
    (into ``clean_col`` if given) and both models read the same terms.
    """
    if emotion.spec == hate.spec:
        cleaned = clean_col or "_clean"
        out = df.withColumn(cleaned, clean(text_col, emotion.spec.profile))
        out = out.withColumn("_terms", emotion.spec.terms_of_clean(cleaned))
        out = emotion.transform(out, text_col, "emo_", terms_col="_terms")
        out = hate.transform(out, text_col, "hate_", terms_col="_terms").drop("_terms")
        if clean_col is None:
            out = out.drop(cleaned)
    else:
        out = emotion.transform(df, text_col, "emo_")
        out = hate.transform(out, text_col, "hate_")
        if clean_col:
            out = out.withColumn(clean_col, clean(text_col, emotion.spec.profile))
    return (out.withColumn("emotion", F.col("emo_label"))
            .withColumn("emotion_prob", F.element_at("emo_prob", F.col("emo_code") + 1))
            .withColumn("hate", F.col("hate_label"))
            .withColumn("hof_prob", _prob_of(hate, "hate_prob", HOF))
            .drop("emo_label", "emo_prob", "emo_code", "hate_label", "hate_prob", "hate_code"))


def _scored_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scored row per distinct tweet, without the text.

    Scoring is row-local, so it runs before deduplication; redelivered rows are exact
    copies and score identically, and the shuffle then carries no tweet text.
    """
    emotion, hate = load_models(spark, data_dir, (EMOTION_LR, HATE_LR))
    tweets = tb.raw_tweets(spark, data_dir).select(
        "tweet_id", "author_id", "posted_at", "split", "tweet")
    scored = score_with_both(emotion, hate, tweets, "tweet").drop("tweet")
    return tb.distinct_tweets(scored)


def score_tweets_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emotion and hate labels for every distinct tweet, written once as a scored table."""
    path = fresh_work_path(spark, "scored_tweets")
    (_scored_tweets(spark, data_dir)
     .select("tweet_id", "author_id", "posted_at", "emotion", "emotion_prob", "hate", "hof_prob")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def hate_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the Naive Bayes and logistic hate models agree, per source file."""
    nb, hate = load_models(spark, data_dir, (HATE_NB, HATE_LR))
    tweets = tb.raw_tweets(spark, data_dir).select("tweet_id", "split", "tweet")
    scored = score_tweets_nb(nb, tweets).withColumnRenamed("label", "nb")
    scored = hate.transform(scored, "tweet", "hate_").withColumnRenamed("hate_label", "lr")
    distinct = tb.distinct_tweets(scored.select("tweet_id", "split", "nb", "lr"))
    return distinct.groupBy("split", "nb", "lr").agg(F.count(F.lit(1)).alias("n"))


def daily_emotion_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC posting day and predicted emotion: tweets, hateful tweets and share."""
    scored = _scored_tweets(spark, data_dir).withColumn("day", tb.utc_date("posted_at"))
    cells = scored.groupBy("day", "emotion").agg(
        F.count(F.lit(1)).alias("n_tweets"),
        F.count(F.when(F.col("hate") == HOF, True)).alias("n_hof"))
    return cells.select("day", "emotion", "n_tweets", "n_hof",
                        share_within(cells, "n_tweets", ("day",)).alias("share"))
