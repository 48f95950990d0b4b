"""Tests on small inputs with hand-computed expected results."""

import logging
import math

import pytest
from pyspark.sql.functions import expr, lit

from coursewatch.evaluation.drift import compute_feature_drift
from coursewatch.evaluation.significance import compute_pairwise_significance
from coursewatch.models.explanations import explain_risks
from coursewatch.operators.clock import set_now_to_latest_event
from coursewatch.operators.features import FEATURE_SCHEMA, FEATURES
from coursewatch.operators.retention import retention_curve
from coursewatch.operators.tables import head_rows, tail_rows
from coursewatch.operators.users import action_counts
from coursewatch.rules import SECONDS_PER_DAY, CourseRules
from coursewatch.sources.dataset import SCORE_SCHEMA
from coursewatch.sources.logs import EVENTS
from tests.support import assert_rows_equal, table


@pytest.mark.parametrize(("now", "warns"), [(49, True), (50, False)])
def test_now_is_set_to_latest_valid_event(spark, caplog, now, warns):
    events_df = table(
        spark, EVENTS.schema, [(1, None, 50, None), (2, 1, 7, "x"), (None, 1, 99, "x")]
    )
    with caplog.at_level(logging.WARNING):
        assert set_now_to_latest_event(
            events_df, CourseRules(now, pass_threshold=3)
        ) == CourseRules(50, pass_threshold=3)
    assert ("past the fixed now" in caplog.text) == warns
    assert set_now_to_latest_event(events_df.limit(0), CourseRules(now)).now == now


def test_action_counts_supports_custom_action_columns(spark):
    rows = [(1, 1, 0, "task_opened")] * 2 + [
        (1, None, 0, "task_opened"),
        (2, 1, 0, "viewed"),
    ]
    counts_df = action_counts(
        table(spark, EVENTS.schema, rows), ["task_opened", "bookmarked"]
    )
    assert counts_df.columns == [
        "user_id",
        "task_opened",
        "bookmarked",
        "other_actions",
    ]
    assert_rows_equal(counts_df, [(1, 2, 0, 0), (2, 0, 0, 1)])


def test_head_and_tail_preserve_all_columns(spark):
    df = table(spark, "name string, time int", [("c", 1), ("b", 2), ("a", 2), ("d", 3)])
    assert_rows_equal(head_rows(df, ["time"], 2), [(1, "c", 1), (2, "a", 2)])
    assert_rows_equal(tail_rows(df, ["time"], 2), [(1, "b", 2), (2, "d", 3)])


def test_retention_censors_undecided_users_after_last_event(spark):
    activity_spans = {
        1: (0, 0, "viewed"),
        2: (99, 100, "viewed"),
        3: (0, 2, "passed"),
        4: (0, 5, "viewed"),
    }
    rows = [
        (user_id, 1, day * SECONDS_PER_DAY, action)
        for user_id, (*days, action) in activity_spans.items()
        for day in days
    ]
    retention_df = retention_curve(
        table(spark, EVENTS.schema, rows),
        CourseRules(100 * SECONDS_PER_DAY, pass_threshold=1),
    )
    assert_rows_equal(
        retention_df,
        [
            (0, 4, 0, 1, 0, 3 / 4, 1 / 4, 0.0),
            (1, 3, 0, 0, 1, 3 / 4, 1 / 4, 0.0),
            (2, 2, 1, 0, 0, 3 / 8, 1 / 4, 3 / 8),
            (5, 1, 0, 1, 0, 0.0, 5 / 8, 3 / 8),
        ],
    )


def test_drift_detects_max_cdf_distance_at_baseline_value(spark):
    def make_users(*values):
        return table(
            spark, FEATURE_SCHEMA, [(value, 0, 0, 0, 0.0, 0) for value in values]
        )

    drift_df = compute_feature_drift(
        make_users(1, 2, 3, 6), make_users(5, 9).withColumn("month", lit(1)), "month"
    )
    assert_rows_equal(
        drift_df.filter("feature = 'days'"), [(1, "days", 2, 7.0, 3.0, 0.75, 1)]
    )


def test_standard_error_of_auc_difference(spark):
    scores_by_model = {"a": (0.9, 0.8, 0.2, 0.1), "b": (0.9, 0.3, 0.4, 0.1)}
    rows = [
        (n, name, int(n < 2), s)
        for name, scores in scores_by_model.items()
        for n, s in enumerate(scores)
    ]
    significance_df = compute_pairwise_significance(
        table(spark, SCORE_SCHEMA, [*rows, (0, "a", 0, 0.3)])
    )
    assert_rows_equal(
        significance_df, [("a", "b", 4, 1, 0, 1.0, 0.75, math.sqrt(0.125))]
    )


def test_interacting_features_have_equal_contributions(spark):
    class StubModel:
        def predict_probability(self, users_df):
            return users_df.withColumn(
                "score", expr("1 - days * correct * wrong / 8 - viewed / 100")
            )

    users_df = table(
        spark, f"user_id bigint, {FEATURE_SCHEMA}", [(7, 1, 9, 2, 3, 0.4, 5)]
    )
    explanations_df = explain_risks(StubModel(), users_df, dict.fromkeys(FEATURES, 0.0))
    expected_contributions = zip(FEATURES, (0.25, 0.0, 0.25, 0.25, 0.0, 0.05))
    assert_rows_equal(
        explanations_df.select("feature", "contribution"), expected_contributions
    )
    assert_rows_equal(
        explanations_df.select("risk", "typical_risk").distinct(), [(0.8, 0.0)]
    )
