"""Interfaces and helpers shared by the three model families."""

import math
from collections.abc import Sequence
from typing import Protocol

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from coursewatch.evaluation.scores import prediction
from coursewatch.operators.features import FEATURES
from coursewatch.storage.scratch import materialize

ROWS_PER_FIT_TASK = 10_000


class Classifier(Protocol):
    """A fitted model."""

    def predict_probability(self, users: DataFrame) -> DataFrame:
        """Add ``score``, the completion probability, to rows with the six feature columns."""

    def save(self, path: str) -> None:
        """Write the model to a new folder."""


class Learner(Protocol):
    """An estimator for one model family, with fixed hyperparameters."""

    def fit(self, train: DataFrame) -> Classifier:
        """Fit a model of ``label`` on the six features. Deterministic for a given set of users."""

    def load(self, spark: SparkSession, path: str) -> Classifier:
        """Load a model that was fitted with these hyperparameters."""


def predict_label(model: Classifier, users: DataFrame) -> DataFrame:
    """Add ``score`` and the ``prediction`` derived from it."""
    return model.predict_probability(users).withColumn("prediction", prediction())


def predict_risk(model: Classifier, users: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of not completing the course."""
    return (
        model.predict_probability(users)
        .withColumn("risk", 1 - col("score"))
        .drop("score")
    )


def assemble_features(users: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Add the ``features`` vector column that MLlib expects."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(
        users
    )


def sample_training_users(train: DataFrame, max_users: int, seed: int) -> DataFrame:
    """Sample up to ``max_users`` users by hash, then partition and sort them by ``user_id``.

    Even a seeded MLlib fit depends on input partitioning and row order. This makes both depend only
    on the data, rather than on the cluster or the source files.
    """
    hash_ordered_df = train.orderBy(xxhash64("user_id", lit(seed)), "user_id")
    users = materialize(
        hash_ordered_df.limit(max_users).select("user_id", *FEATURES, "label")
    )
    n_partitions = max(1, math.ceil(users.count() / ROWS_PER_FIT_TASK))
    return materialize(
        users.repartition(n_partitions, "user_id").sortWithinPartitions("user_id")
    )
