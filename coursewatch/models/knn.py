"""k-nearest-neighbour classification with uniform weights.

Users with the same features have the same neighbours, so each distinct feature vector (point) is
queried once, and one ranked list of neighbours is reused for every k.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from coursewatch.evaluation.roc import roc_auc
from coursewatch.functions.measures import deterministic_mean
from coursewatch.models.neighbours import nearest_neighbours
from coursewatch.models.search import (
    ACCURACY,
    MEAN_COLUMNS,
    comparable,
    fold_means,
    mark_best,
)
from coursewatch.operators.features import FEATURES, TRAINING_SCHEMA
from coursewatch.operators.joins import attach
from coursewatch.operators.sampling import FOLDS, assign_stratified_folds
from coursewatch.storage.scratch import materialize


@dataclass(frozen=True)
class KnnLearner:
    """KNN estimator. Fitting only stores the training data; the search runs at prediction time."""

    k: int = 5

    def fit(self, train_df: DataFrame) -> "Knn":
        return Knn(self.k, train_df.select("user_id", *FEATURES, "label"))

    def load(self, spark: SparkSession, path: str) -> "Knn":
        return Knn(self.k, spark.read.schema(TRAINING_SCHEMA).parquet(path))


@dataclass(frozen=True)
class Knn:
    """Scores a user by the mean label of their ``k`` neighbours, or null if ``train`` is empty."""

    k: int
    train: DataFrame

    def predict_probability(self, users: DataFrame) -> DataFrame:
        neighbours = nearest_neighbours(
            users.select(*FEATURES).distinct(), self.train, self.k
        )
        scores = neighbours.groupBy(*FEATURES).agg(
            avg("neighbour_label").alias("score")
        )
        return attach(users, materialize(scores), FEATURES, "left").select(
            *users.columns, "score"
        )

    def save(self, path: str) -> None:
        self.train.write.parquet(path)


@dataclass(frozen=True)
class KnnSearch:
    """Grid search that ranks values of k by their mean ``metric`` across folds.

    A value of k is skipped if any fold has fewer than k training users.
    """

    name: ClassVar[str] = "knn"

    k: Sequence[int] = range(1, 30)
    metric: str = ACCURACY

    def learner(self, candidate: Row) -> KnnLearner:
        return KnnLearner(candidate.k)

    def cross_validate(self, folded_df: DataFrame) -> DataFrame:
        means = self.mean_scores(
            compute_knn_scores_by_k(folded_df, folded_df, self.k, other_folds=True)
        )
        results = mark_best(means, comparable("mean_score"), "k")
        return results.withColumnRenamed("mean_score", MEAN_COLUMNS[self.metric])

    def mean_scores(
        self, cv_scores: DataFrame, by: Sequence[str] = (), metric: str | None = None
    ) -> DataFrame:
        """Return the ``mean_score`` per ``by`` group and ``k`` from out-of-fold predictions."""
        num_folds = F.max("scored_folds").over(Window.partitionBy(*by))
        return (
            fold_means(cv_scores, [*by, "k"], metric or self.metric)
            .withColumn("is_possible", col("scored_folds") == num_folds)
            .filter(col("is_possible") & col("k").isin(*self.k))
            .select(*by, "k", "mean_score")
        )


def compute_knn_scores_by_k(
    users: DataFrame,
    train_df: DataFrame,
    k_values: Sequence[int],
    by: Sequence[str] = (),
    other_folds: bool = False,
) -> DataFrame:
    """Return the ``score`` and ``users`` count per point and label, for each k up to the max."""
    keys = [*by, "fold"] if other_folds else list(by)
    points = users.groupBy(*keys, *FEATURES).agg(
        F.sum(1 - col("label")).alias("failed"), F.sum("label").alias("completed")
    )
    label_counts = posexplode(array("failed", "completed")).alias("label", "users")
    return nearest_neighbours(points, train_df, max(k_values), by, other_folds).select(
        *keys, col("place").alias("k"), col("mean_label").alias("score"), label_counts
    )


def nested_cv_score(
    users: DataFrame,
    search: KnnSearch = KnnSearch(),
    outer_folds: int = 7,
    inner_folds: int = FOLDS,
) -> DataFrame:
    """Evaluate the search, including the selection of k, with nested cross-validation.

    For each ``outer_fold``, the search runs on the remaining users and its ``best_k`` scores the
    fold. All outer folds share the same Spark jobs. ``mean_auc`` is the mean of the folds' AUCs.
    """
    by = ["outer_fold"]
    outer_df = materialize(
        assign_stratified_folds(users, outer_folds).withColumnRenamed("fold", *by)
    )
    other_folds = array_except(lit(list(range(outer_folds))), array("outer_fold"))
    train_df = outer_df.withColumn("outer_fold", explode(other_folds))
    inner_df = materialize(assign_stratified_folds(train_df, inner_folds, by=by))

    rank_key = struct(comparable("mean_score"), -col("k"))
    cv_scores = compute_knn_scores_by_k(
        inner_df, inner_df, search.k, by, other_folds=True
    )
    best_k_df = (
        search.mean_scores(cv_scores, by)
        .groupBy(*by)
        .agg(max_by("k", rank_key).alias("best_k"))
    )
    best_k_df = broadcast(materialize(best_k_df))

    points = outer_df.groupBy(*by, *FEATURES, "label").agg(count("*").alias("users"))
    scored = (
        nearest_neighbours(points, inner_df, max(search.k), by)
        .join(best_k_df, by)
        .filter(col("place") <= col("best_k"))
        .groupBy(*points.columns)
        .agg(avg("neighbour_label").alias("score"))
    )
    results = materialize(
        outer_df.groupBy(*by)
        .agg(count("*").alias("users"))
        .join(best_k_df, by, "left")
        .join(roc_auc(scored, by, "users").select(*by, "roc_auc"), by, "left")
    )
    return results.withColumn(
        "mean_auc", results.agg(deterministic_mean(col("roc_auc"))).scalar()
    )


def approx_nearest_users(
    users: DataFrame, train_df: DataFrame, k: int = 5, reach: float = 0.5
) -> DataFrame:
    """Return each user's approximate ``k`` nearest training users, with exact ``distance``.

    The search skips tiles that barely overlap a user's search radius. The default ``reach`` avoids
    about half of the probes of other tiles, and misses about 1% of the neighbours.
    """
    neighbour = struct("distance", "neighbour_id", "neighbour_label")
    neighbour_lists = (
        nearest_neighbours(users.select(*FEATURES).distinct(), train_df, k, reach=reach)
        .groupBy(*FEATURES)
        .agg(sort_array(collect_list(neighbour)).alias("neighbours"))
    )
    return (
        attach(users, materialize(neighbour_lists), FEATURES)
        .select("user_id", posexplode("neighbours").alias("index", "neighbour"))
        .select(
            "user_id",
            (col("index") + 1).alias("place"),
            "neighbour.neighbour_id",
            "neighbour.distance",
            "neighbour.neighbour_label",
        )
    )
