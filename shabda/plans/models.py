"""The production models, their training sets, and a store that trains each model once.

Models live below ``<spark.checkpoint.dir>/models/<fingerprint>/<name>``, where the
fingerprint covers every file of the training tables (path, size, modification time) and
the model format. Each training run writes a folder of its own there and a marker file
last, so a job never loads a model that is still being written. A scoring job loads the
newest complete model; only when none exists for the current inputs is one trained first.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shabda.operators.features import (LOGISTIC_BASIC_SPEC, LOGISTIC_NORMALIZED_SPEC,
                                       NAIVE_BAYES_SPEC, FeatureSpec)
from shabda.operators.logistic import LogisticTextModel, fit_logistic
from shabda.operators.naive_bayes import NaiveBayesTextModel, fit_naive_bayes
from shabda.operators.persist import fingerprint, matching, touch
from shabda.session import work_path
from shabda.sources import tables as tb
from shabda.sources.corpus import augment_union_all

MODEL_FORMAT = "shabda-models-1"
COMPLETE_MARKER = "_MODEL_COMPLETE"

HATE_NB = "hate_nb"
HATE_LR = "hate_lr"
EMOTION_LR = "emotion_lr"
HATE_LR_NORMALIZED = "hate_lr_normalized"
EMOTION_LR_NORMALIZED = "emotion_lr_normalized"


def hate_nb_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training posts plus every augmentation row (copies kept): (doc_id, text, label)."""
    return augment_union_all(tb.hate_posts(spark, data_dir), tb.hate_augment(spark, data_dir))


def hate_lr_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training posts without augmentation."""
    return tb.hate_posts(spark, data_dir).filter(F.col("split") == "train")


def emotion_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.emotion_tweets(spark, data_dir).filter(F.col("split") == "train")


@dataclass(frozen=True)
class ModelRecipe:
    kind: str                       # "naive_bayes" or "logistic"
    tables: tuple[str, ...]         # tables the training set reads
    training: Callable[[SparkSession, str], DataFrame]
    text_col: str
    spec: FeatureSpec

    def fit(self, spark: SparkSession, data_dir: str):
        train = self.training(spark, data_dir)
        if self.kind == "naive_bayes":
            return fit_naive_bayes(train, self.text_col, "label", self.spec)
        return fit_logistic(train, self.text_col, "label", self.spec)

    def load(self, spark: SparkSession, path: str):
        cls = NaiveBayesTextModel if self.kind == "naive_bayes" else LogisticTextModel
        return cls.load(spark, path)


RECIPES: dict[str, ModelRecipe] = {
    HATE_NB: ModelRecipe("naive_bayes", (tb.HATE_POSTS, tb.HATE_AUGMENT), hate_nb_training,
                         "text", NAIVE_BAYES_SPEC),
    HATE_LR: ModelRecipe("logistic", (tb.HATE_POSTS,), hate_lr_training, "text",
                         LOGISTIC_BASIC_SPEC),
    EMOTION_LR: ModelRecipe("logistic", (tb.EMOTION_TWEETS,), emotion_training, "tweet",
                            LOGISTIC_BASIC_SPEC),
    HATE_LR_NORMALIZED: ModelRecipe("logistic", (tb.HATE_POSTS,), hate_lr_training, "text",
                                    LOGISTIC_NORMALIZED_SPEC),
    EMOTION_LR_NORMALIZED: ModelRecipe("logistic", (tb.EMOTION_TWEETS,), emotion_training,
                                       "tweet", LOGISTIC_NORMALIZED_SPEC),
}


# Models already loaded or trained by this process, by storage path. A saved model
# predicts exactly as the in-memory one, so either may serve later jobs.
_LOADED: dict[str, object] = {}


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    recipe = RECIPES[name]
    key = fingerprint(spark, [tb.table_path(data_dir, t) for t in recipe.tables])
    return work_path(spark, "models", f"{MODEL_FORMAT}-{key}", name)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of what is saved below a path."""
    found = matching(spark, f"{path}/*/{COMPLETE_MARKER}")
    return found[-1].rsplit("/", 1)[0] if found else None


def save_version(spark: SparkSession, path: str, save: Callable[[str], None]) -> None:
    """Save a new version below a path; readers see it once it is complete."""
    version = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    save(version)
    touch(spark, f"{version}/{COMPLETE_MARKER}")


def saved_model(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Folder of the newest complete model for these inputs."""
    return newest_version(spark, model_path(spark, data_dir, name))


def train_model(spark: SparkSession, data_dir: str, name: str):
    """Train a model from the tables and save it; returns the in-memory model."""
    model = RECIPES[name].fit(spark, data_dir)
    path = model_path(spark, data_dir, name)
    save_version(spark, path, lambda version: model.save(spark, version))
    _LOADED[path] = model
    return model


def load_model(spark: SparkSession, data_dir: str, name: str, train_if_missing: bool = True):
    """Load the saved model for these inputs, training and saving it first if needed."""
    path = model_path(spark, data_dir, name)
    if path in _LOADED:
        return _LOADED[path]
    version = saved_model(spark, data_dir, name)
    if version is None:
        if not train_if_missing:
            raise FileNotFoundError(f"no saved model {name!r} at {path}")
        return train_model(spark, data_dir, name)
    model = RECIPES[name].load(spark, version)
    _LOADED[path] = model
    return model


def load_models(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> list:
    """Load several models; those not yet saved are trained concurrently first.

    Fits are independent jobs of many small steps, so submitting them from separate
    driver threads overlaps them on the cluster.
    """
    missing = [n for n in names
               if model_path(spark, data_dir, n) not in _LOADED
               and saved_model(spark, data_dir, n) is None]
    if len(missing) > 1:
        with ThreadPoolExecutor(max_workers=len(missing)) as pool:
            list(pool.map(lambda n: train_model(spark, data_dir, n), missing))
    return [load_model(spark, data_dir, n) for n in names]
