"""Tests for tree ensemble training and the exactness of hyperparameter search optimizations."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from coursewatch.jobs.modelling import score_labelled_users
from coursewatch.models import boosting_passes
from coursewatch.models.boosting import BoostingLearner, evaluate_boosting_rounds
from coursewatch.models.boosting_search import BoostingSearch
from coursewatch.models.boxes import BoxGrid
from coursewatch.models.knn import KnnLearner
from coursewatch.operators.features import FEATURES, TRAINING_SCHEMA
from coursewatch.operators.sampling import Split, assign_stratified_folds
from coursewatch.storage.scratch import materialize
from tests.samples import make_noisy_users, make_separable_users
from tests.support import pairwise_auc, table


@pytest.fixture(scope="module")
def planted(spark):
    return Split.of(table(spark, TRAINING_SCHEMA, make_separable_users()))


@pytest.fixture(scope="module")
def noisy(spark):
    return Split.of(table(spark, TRAINING_SCHEMA, make_noisy_users(1500)))


@pytest.fixture(scope="module")
def folded(noisy):
    return materialize(assign_stratified_folds(noisy.train, folds=2))


def to_feature_matrix(users_df):
    return users_df.select(*FEATURES).toPandas().to_numpy(float)


def test_trees_from_binned_aggregates_match_row_level_reference():
    rng = np.random.default_rng(3)
    points = rng.integers(10, size=(400, 3)).astype(float)
    gradient = rng.normal(points[:, 0] - points[:, 1])
    hessian = rng.random(400)
    grid = BoxGrid(np.array([[2.0, 5, 7], [1, 4, 4], [0, 3, 9]]))

    def score_node(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    def compute_reference_outputs(mask, depth):
        left_masks = (
            points[:, f] <= threshold
            for f, thresholds in enumerate(grid.cuts)
            for threshold in thresholds
        )
        splits = [(mask & left_mask, mask & ~left_mask) for left_mask in left_masks]
        splits = [split for split in splits if depth and min(map(sum, split)) >= 15]
        best_split = max(
            splits, key=lambda split: sum(map(score_node, split)), default=[mask]
        )
        if sum(map(score_node, best_split)) <= score_node(mask):
            return mask * -0.1 * gradient[mask].sum() / (hessian[mask].sum() + 1)
        return sum(
            compute_reference_outputs(child_mask, depth - 1)
            for child_mask in best_split
        )

    boxes, box_indices = np.unique(grid.boxes(points), return_inverse=True)
    sums = np.array(
        [np.bincount(box_indices, weights) for weights in (None, gradient, hessian)]
    )
    depths = np.array([1, 5])
    trees, outputs = grid.grow(
        boxes, np.dstack([sums, sums]), depths, np.full(2, 0.1), 15, 1.0
    )
    expected = np.column_stack(
        [compute_reference_outputs(np.ones(400, bool), depth) for depth in depths]
    )
    assert outputs[box_indices] == pytest.approx(expected)
    assert trees.outputs(points) == pytest.approx(expected)


def test_boosting_search_auc_matches_standalone_fit_with_different_partitioning(
    folded, monkeypatch
):
    search = BoostingSearch(
        learning_rate=(0.4, 0.1), max_depth=(1, 9), num_trees=(3, 14)
    )
    candidates = search.cross_validate(folded).collect()
    assert len({candidate.mean_auc for candidate in candidates}) > 6

    monkeypatch.setattr(boosting_passes, "MARGINS_PER_TASK", 100)
    deepest_candidate, fold_aucs = max(candidates), []
    for in_fold in (col("fold") == 0, col("fold") == 1):
        model = search.learner(deepest_candidate).fit(folded.where(~in_fold))
        scored = score_labelled_users(model, folded.where(in_fold)).toPandas()
        fold_aucs.append(pairwise_auc(scored.label, scored.score))
    assert deepest_candidate.mean_auc == pytest.approx(np.mean(fold_aucs), abs=1e-14)


def test_boosting_respects_max_bins_and_min_leaf(noisy):
    trees = (
        BoostingLearner(num_trees=8, max_depth=9, min_leaf=70, max_bins=3)
        .fit(noisy.train)
        .trees
    )
    split_points = set(
        zip(trees.feature[trees.left > 0], trees.threshold[trees.left > 0])
    )
    assert trees.users.min() >= 70 and 0 < len(split_points) <= 2 * len(FEATURES)


def test_boosting_stage_metrics_match_model_with_same_num_trees(noisy):
    stages = sorted(
        evaluate_boosting_rounds(
            BoostingLearner(num_trees=6).fit(noisy.train), noisy
        ).collect()
    )
    assert [stage.num_trees for stage in stages] == [1, 2, 3, 4, 5, 6]
    assert np.all(np.diff([stage.train_loss for stage in stages]) < 0)
    assert [s for s in stages if s.is_best] == [
        min(stages, key=lambda s: s.holdout_loss)
    ]

    scored = score_labelled_users(
        BoostingLearner(num_trees=3).fit(noisy.train), noisy.holdout
    ).toPandas()
    loss = -np.log(np.where(scored.label, scored.score, 1 - scored.score)).mean()
    auc = pairwise_auc(scored.label, scored.score)
    assert (stages[2].holdout_loss, stages[2].holdout_auc) == pytest.approx(
        (loss, auc), abs=1e-12
    )
