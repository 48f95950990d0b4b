"""Tests for classifier metrics on a hand-computed example and for approximation error bounds."""

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from coursewatch.evaluation import decisions, roc
from coursewatch.plans import attendance, evaluation
from coursewatch.plans.definitions import with_log_ctes
from coursewatch.sources.dataset import SCORE_SCHEMA
from tests.support import assert_rows_equal, run_sql, table

POSITIVE_SCORES = [0.9, 0.8, 0.6, 0.5]
NEGATIVE_SCORES = [0.8, 0.7, 0.5, 0.3, 0.2, 0.1]


@pytest.fixture
def scored(spark):
    rows = [(1, score) for score in POSITIVE_SCORES] + [
        (0, score) for score in NEGATIVE_SCORES
    ]
    return table(
        spark, SCORE_SCHEMA, [(user_id, "m", *row) for user_id, row in enumerate(rows)]
    )


def test_roc_curve_drops_only_points_between_equal_increments(scored):
    assert_rows_equal(
        roc.roc_curve(scored, by=()).select("point", "threshold", "fpr", "tpr"),
        [
            (0, None, 0.0, 0.0),
            (1, 0.9, 0.0, 0.25),
            (2, 0.8, 1 / 6, 0.5),
            (3, 0.7, 2 / 6, 0.5),
            (4, 0.6, 2 / 6, 0.75),
            (5, 0.5, 0.5, 1.0),
            (6, 0.1, 1.0, 1.0),
        ],
    )


def test_auc_implementations_agree(scored):
    assert_rows_equal(roc.roc_auc(scored), [("m", 4, 6, 19 / 24, 19 / 24)])
    assert_rows_equal(
        roc.curve_area(roc.roc_curve(scored, drop_intermediate=False)), [("m", 19 / 24)]
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert evaluator.evaluate(scored) == pytest.approx(19 / 24)


def test_auc_does_not_overflow_with_large_weights(spark):
    weight = 10**12
    rows = [(1, 0.9, weight), (1, 0.1, weight), (0, 0.1, weight)]
    result = roc.roc_auc(
        table(spark, "label int, score double, users bigint", rows), (), "users"
    )
    assert_rows_equal(result, [(2 * weight, weight, 0.75, 0.75)])


def test_best_cutoff_breaks_ties_by_lowest_value(scored):
    assert_rows_equal(decisions.find_best_cutoff(scored), [("m", 0.3, 0.7, 7, 0.7)])


def test_decile_boundary_can_split_duplicate_rows(spark):
    scores_df = table(
        spark, SCORE_SCHEMA, [(1, "m", 0, 0.1)] * 7 + [(2, "m", 1, 0.9)] * 13
    )
    result = decisions.compute_targeting_lift(scores_df).select(
        "tenths", "targeted", "failures"
    )
    assert_rows_equal(
        result, [(decile, 2 * decile, min(7, 2 * decile)) for decile in range(1, 11)]
    )


@pytest.fixture(params=["course_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_auc_is_within_error_bound(spark, data_dir):
    exact = sorted(run_sql(evaluation.ROC_AUC_SQL, data_dir)[1])
    estimates = sorted(evaluation.approx_roc_auc(spark, data_dir).collect())
    for estimate, expected in zip(estimates, exact, strict=True):
        assert tuple(estimate) == pytest.approx(expected[:4], abs=0.0014)


def test_approx_active_users_are_within_error_bound(spark, data_dir):
    sql = """
        SELECT grain, date_trunc(grain, day)::DATE, count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM visits) GROUP BY ALL"""
    exact = sorted(run_sql(with_log_ctes(sql), data_dir)[1])
    estimates = sorted(attendance.approx_active_users(spark, data_dir).collect())
    for estimate, expected in zip(estimates, exact, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate.active_users == pytest.approx(expected[2], rel=0.03)


def test_approx_gap_quantiles_are_within_error_bound(spark, data_dir):
    gaps = np.sort([row[2] for row in run_sql(attendance.VISIT_GAPS_SQL, data_dir)[1]])
    estimates = sorted(attendance.approx_gap_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in estimates] == [(pct, len(gaps)) for pct in range(1, 100)]
    for pct, count, estimate in estimates:
        min_rank = max(1, math.floor((pct / 100 - 0.0002) * count))
        max_rank = min(count, math.ceil((pct / 100 + 0.0002) * count) + 1)
        assert (
            gaps[min_rank - 1] <= estimate <= gaps[max_rank - 1]
            if count
            else estimate is None
        )
