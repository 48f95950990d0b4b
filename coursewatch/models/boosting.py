"""Gradient-boosted trees with logistic loss, in one distributed pass per tree.

MLlib scans its input once per level of every tree and cannot share a scan between models, so a
grid search would need a quarter of a million Spark jobs. Here each round samples a few candidate
thresholds per feature, as in extremely randomised trees (Geurts et al., 2006). One aggregation
over all users then yields that round's tree for every fold, depth and learning rate at once.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    log,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    when,
)

from coursewatch.evaluation.roc import roc_auc
from coursewatch.functions.measures import floor_div, deterministic_mean, total
from coursewatch.models.boosting_passes import Margins, probability
from coursewatch.models.boxes import BoxGrid
from coursewatch.models.search import candidate_grid, mark_best
from coursewatch.models.trees import Trees
from coursewatch.operators.distributions import compute_value_ranks
from coursewatch.operators.features import FEATURES, unpivot_features
from coursewatch.operators.sampling import SEED, Split
from coursewatch.storage.scratch import materialize
from coursewatch.storage.shipping import ship_package

_MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class BoostingLearner:
    """Boosting estimator that starts from the completion rate and takes a Newton step per tree.

    Attributes:
        min_leaf: Minimum number of users per leaf. Smaller leaves overfit to individual users.
        l2: L2 regularisation strength. Shrinks the output of leaves with little data.
        max_bins: Maximum number of approximately equal-frequency bins per feature.
        cuts_per_round: Number of bin edges sampled per feature as candidate thresholds. A pass
            returns at most ``(cuts_per_round + 1) ** 6`` sums per model.
    """

    num_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    min_leaf: int = 20
    l2: float = 1.0
    max_bins: int = 256
    cuts_per_round: int = 3
    seed: int = SEED

    def fit(self, train_df: DataFrame) -> "BoostedTrees":
        # Hold out an empty fold so that all users are used for training.
        booster = Booster(train_df.withColumn("fold", lit(1)), [0], [self])
        first_tree, *other_trees = (booster.grow()[0] for _ in range(self.num_trees))
        first_tree = replace(first_tree, output=booster.start[0] + first_tree.output)
        return BoostedTrees(Trees.joined([first_tree, *other_trees]))

    def load(self, spark: SparkSession, path: str) -> "BoostedTrees":
        return BoostedTrees(Trees.load(spark, path))


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model whose tree outputs sum to the log-odds of completion."""

    trees: Trees

    def predict_probability(self, users: DataFrame) -> DataFrame:
        return self.trees.score(users, probability)

    def save(self, path: str) -> None:
        self.trees.save(path)


class Booster:
    """Trains one model per learner and held-out fold, adding a tree to all of them each round.

    The learners may differ in depth and learning rate.
    """

    def __init__(
        self,
        folded_df: DataFrame,
        folds: Sequence[int],
        learners: Sequence[BoostingLearner],
    ) -> None:
        self._shared = learners[0]
        self._depths = np.array([learner.max_depth for learner in learners])
        self._rates = np.array([learner.learning_rate for learner in learners])
        self._rounds = 0
        points = _count_labels_by_point(folded_df, folds)
        self._edges = _compute_bin_edges(points, folds, self._shared.max_bins)
        label_counts = (
            points.groupBy("fold").agg(F.sum("trained_0"), F.sum("trained_1")).collect()
        )
        odds = {
            fold: (completed + 1) / (failed + 1)
            for fold, failed, completed in label_counts
        }
        self.start = {fold: math.log(odds.get(fold, 1)) for fold in folds}
        self.margins = Margins(points, self.start, len(learners))

    def grow(self) -> dict[int, Trees]:
        """Add one tree to every model and return each fold's new trees, in learner order."""
        params, trees, step = self._shared, {}, {}
        self._rounds += 1
        seed = [params.seed, self._rounds]
        grids = {
            fold: BoxGrid.draw(
                edges, params.cuts_per_round, np.random.default_rng(seed)
            )
            for fold, edges in self._edges.items()
        }
        box_sums = self.margins.box_sums(grids)
        for fold, grid in grids.items():
            boxes, sums = box_sums.get(
                fold, (np.zeros(1, int), np.zeros((3, 1, len(self._rates))))
            )
            tree_params = self._depths, self._rates, params.min_leaf, params.l2
            trees[fold], outputs = grid.grow(boxes, sums, *tree_params)
            step[fold] = grid, boxes, outputs
        self.margins.add(step)
        return trees


def _count_labels_by_point(folded_df: DataFrame, folds: Sequence[int]) -> DataFrame:
    """Count training and held-out users by label for each fold and feature vector."""
    subsets = {
        "trained": col("own") != col("fold"),
        "held_out": col("own") == col("fold"),
    }
    count_cols = (
        total(when(in_subset & (col("label") == label), col("count"))).alias(
            f"{subset}_{label}"
        )
        for subset, in_subset in subsets.items()
        for label in (0, 1)
    )
    user_counts = folded_df.groupBy(
        col("fold").alias("own"), *FEATURES, "label"
    ).count()
    per_fold = user_counts.withColumn("fold", explode(lit(list(folds))))
    return materialize(per_fold.groupBy("fold", *FEATURES).agg(*count_cols))


def _compute_bin_edges(
    points: DataFrame, folds: Sequence[int], max_bins: int
) -> dict[int, list[np.ndarray]]:
    """Return the upper bin edges per fold and feature, using only that fold's training users.

    The edges come from exact ranks, since a quantile sketch can differ from run to run.
    """
    train_df = points.withColumn("users", col("trained_0") + col("trained_1")).where(
        "users > 0"
    )
    keys = ["fold", "feature"]
    rows = (
        compute_value_ranks(
            unpivot_features(train_df, ["fold", "users"]), "value", keys, weight="users"
        )
        .groupBy(*keys, floor_div(col("below") * max_bins, col("rows")))
        .agg(F.max("value").alias("edge"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("edge")))
        .collect()
    )
    edges = {(fold, feature): values for fold, feature, values in rows}
    return {
        fold: [np.array(edges.get((fold, name), [0.0])) for name in FEATURES]
        for fold in folds
    }


def evaluate_boosting_rounds(model: BoostedTrees, split: Split) -> DataFrame:
    """Return the training log loss, holdout log loss and holdout AUC after each boosting round.

    ``is_best`` marks the round with the lowest holdout loss; later rounds overfit.
    """
    spark = split.train.sparkSession
    ship_package(spark)

    @pandas_udf("array<double>")
    def predict_staged_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for features in batches:
            margins = model.trees.outputs(features.to_numpy(float)).cumsum(axis=1)
            yield pd.Series(list(probability(margins)))

    combined_df = split.train.withColumn("is_test", lit(False)).unionByName(
        split.holdout.withColumn("is_test", lit(True))
    )
    stages = posexplode(predict_staged_scores(struct(*FEATURES))).alias(
        "index", "score"
    )
    scored = materialize(
        combined_df.groupBy("is_test", *FEATURES, "label")
        .agg(count("*").alias("users"))
        .select("is_test", "label", "users", stages)
        .withColumn("num_trees", col("index") + 1)
    )

    def compute_log_loss(condition: Column) -> Column:
        label_prob = when(col("label") == 1, col("score")).otherwise(1 - col("score"))
        loss = -log(greatest(label_prob, lit(_MIN_PROBABILITY)))
        return deterministic_mean(when(condition, loss), col("users"))

    losses = scored.groupBy("num_trees").agg(
        compute_log_loss(~col("is_test")).alias("train_loss"),
        compute_log_loss(col("is_test")).alias("holdout_loss"),
    )
    auc_df = roc_auc(scored.where("is_test"), ["num_trees"], "users")
    results = (
        candidate_grid(
            spark, num_trees=range(1, np.count_nonzero(model.trees.depth == 0) + 1)
        )
        .join(losses, "num_trees", "left")
        .join(auc_df, "num_trees", "left")
        .select(*losses.columns, col("roc_auc").alias("holdout_auc"))
    )
    return mark_best(results, -col("holdout_loss"), "num_trees")
