"""How far the production models' numbers can be trusted: report intervals and calibrated probabilities."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shabda.operators.intervals import f1_intervals
from shabda.operators.logistic import LogisticTextModel
from shabda.plans.hate_nb_jobs import HELD_OUT, HOF, score_posts
from shabda.plans.models import (EMOTION_LR, HATE_LR, HATE_NB, load_model, load_models, model_path,
                                 newest_version, save_version)
from shabda.session import checkpoint_root
from shabda.sources import tables as tb


def model_report_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals of every F1 value in the three production models' reports."""
    hate_nb, hate_lr, emotion_lr = load_models(spark, data_dir, (HATE_NB, HATE_LR, EMOTION_LR))
    posts = tb.hate_posts(spark, data_dir).filter(F.col("split").isin(*HELD_OUT))
    tweets = tb.emotion_tweets(spark, data_dir).filter(F.col("split") == "validation")

    def labelled(name: str, scored: DataFrame, prediction: str) -> DataFrame:
        return scored.select(F.lit(name).alias("model"), "split", F.col("label").cast("string").alias("label"),
                             F.col(prediction).alias("prediction"))

    scored = (labelled(HATE_NB, score_posts(hate_nb, posts), "prediction")
              .unionByName(labelled(HATE_LR, hate_lr.transform(posts.filter("split = 'valid'"), "text", "lr_"), "lr_label"))
              .unionByName(labelled(EMOTION_LR, emotion_lr.transform(tweets, "tweet", "lr_"), "lr_label")))
    return f1_intervals(scored, "label", "prediction", ("model", "split"))


def with_hof_probability(model: LogisticTextModel, posts: DataFrame) -> DataFrame:
    """The posts with ``hof_prob``, the model's probability that a post is hateful, in place of ``text``."""
    scored = model.transform(posts, "text", "lr_")
    kept = [c for c in posts.columns if c != "text"]
    return scored.select(*kept, F.element_at("lr_prob", model.labels.code_of(HOF) + 1).alias("hof_prob"))


def _calibration_path(spark: SparkSession, data_dir: str) -> str:
    return f"{model_path(spark, data_dir, HATE_LR)}_calibration"


def load_calibration(spark: SparkSession, data_dir: str) -> IsotonicRegressionModel:
    """The newest saved calibration; it adds ``calibrated_prob`` to rows with ``hof_prob``."""
    version = newest_version(spark, _calibration_path(spark, data_dir))
    if version is None:
        raise FileNotFoundError("no saved calibration for these tables; run hate_probability_calibration first")
    return IsotonicRegressionModel.load(version)


def hate_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities that match how often posts are hateful, fitted on valid posts and saved; Brier scores of both."""
    checkpoint_root(spark)
    posts = tb.hate_posts(spark, data_dir).filter(F.col("split").isin(*HELD_OUT))
    scored = with_hof_probability(load_model(spark, data_dir, HATE_LR), posts.select("post_id", "split", "label", "text"))
    scored = scored.withColumn("_y", (F.col("label") == HOF).cast("double")).checkpoint()
    calibration = IsotonicRegression(featuresCol="hof_prob", labelCol="_y", predictionCol="calibrated_prob").fit(
        scored.filter("split = 'valid'"))
    save_version(spark, _calibration_path(spark, data_dir), calibration.save)
    rows = calibration.transform(scored)

    def brier(prob: str):
        return F.avg((F.col(prob) - F.col("_y")) ** 2)

    errors = rows.groupBy("split").agg(brier("hof_prob").alias("brier_raw"), brier("calibrated_prob").alias("brier_calibrated"))
    return rows.join(F.broadcast(errors), "split").select(  # two rows
        "post_id", "split", "label", "hof_prob", "calibrated_prob", "brier_raw", "brier_calibrated")
