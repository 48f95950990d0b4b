"""Boundary tests of thresholds and tie-breaking rules against hand-computed results."""

from datetime import date, datetime

import pytest

from coursewatch.operators import (
    attendance,
    early,
    features,
    gaps,
    quality,
    summary,
    users,
)
from coursewatch.operators.joins import natural_outer_join, outer_join_on_key
from coursewatch.operators.tables import fill_nulls, project_columns
from coursewatch.rules import SECONDS_PER_DAY, CourseRules
from coursewatch.sources import dataset
from coursewatch.sources.logs import EVENTS, SUBMISSIONS
from tests.samples import EDGE_EVENTS, EDGE_SUBMISSIONS, NOW, START
from tests.support import assert_rows_equal, get_physical_plan, settings, table


@pytest.fixture
def events(spark):
    return table(spark, EVENTS.schema, EDGE_EVENTS)


@pytest.fixture
def submissions(spark):
    return table(spark, SUBMISSIONS.schema, EDGE_SUBMISSIONS)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_training_set(spark, events, submissions, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows_equal(
            features.training_set(events, submissions),
            [
                (1, 2, 2, 2, 1, 2 / 3, 2, 1),
                (2, 0, 0, 0, 0, 0.0, 1, 0),
                (4, 0, 0, 0, 0, 0.0, 0, 0),
                (5, 1, 1, 0, 2, 0.0, 0, 1),
            ],
        )


def test_training_set_applies_custom_rules(events, submissions):
    rules = CourseRules(
        now=NOW + 2,
        idle_seconds=30 * SECONDS_PER_DAY + 1,
        pass_threshold=169,
        window_seconds=10,
    )
    result_df = features.training_set(events, submissions, rules)
    assert_rows_equal(
        result_df.select("user_id", "correct", "viewed", "label"),
        [(1, 0, 1, 1), (2, 0, 1, 1), (3, 0, 1, 0), (4, 0, 0, 0), (5, 0, 0, 1)],
    )


@pytest.mark.parametrize("rule", ["idle_seconds", "pass_threshold", "window_seconds"])
def test_rejects_negative_rule_values(rule):
    with pytest.raises(ValueError, match=rule):
        CourseRules(**{rule: -1})


def test_user_with_only_submissions_is_not_flagged_as_churned(events, submissions):
    summary_df = summary.user_summary(events, submissions)
    assert_rows_equal(
        summary_df.filter("user_id = 6"),
        [(6, None, 0, False, 1, 0, None, None, None, None, False)],
    )
    assert_rows_equal(quality.user_coverage(summary_df), [(6, 5, 1, False)])


def test_summary_matches_join_of_individual_aggregates(events, submissions):
    submission_counts_df = project_columns(
        users.count_user_submissions(submissions), drop=["active_days"]
    )
    churn_flags_df = users.flag_gone_users(users.get_last_seen(events))
    joined_df = fill_nulls(outer_join_on_key(churn_flags_df, submission_counts_df))
    for aggregate in (users.action_counts, users.active_days, users.first_seen):
        joined_df = natural_outer_join(joined_df, aggregate(events))
    summary_df = summary.user_summary(events, submissions)
    assert_rows_equal(
        summary_df, users.flag_completed(joined_df).select(*summary_df.columns)
    )


def test_merged_partial_aggregates_match_summary(spark, events, submissions):
    partial_aggregates = (
        summary.user_tallies(
            table(spark, EVENTS.schema, EDGE_EVENTS[offset::2]),
            table(spark, SUBMISSIONS.schema, EDGE_SUBMISSIONS[offset::2]),
        )
        for offset in (0, 1)
    )
    merged_df = summary.summarise_user_aggregates(
        summary.merge_user_aggregates(*partial_aggregates)
    )
    assert_rows_equal(merged_df, summary.user_summary(events, submissions))


def test_visit_gaps_and_quantiles(events):
    gaps_df = gaps.visit_gaps(events)
    assert_rows_equal(
        gaps_df.select("user_id", "gap_days"), [(1, 3.0), (1, 1.5), (2, 1.0)]
    )
    assert_rows_equal(gaps.gap_quantiles(gaps_df), [(90, 3, 2.7), (95, 3, 2.85)])
    assert gaps.filter_gaps_below(gaps_df, max_days=3).count() == 2


def test_early_window_compares_timestamps_numerically(spark):
    rows = [(1, 1, 999_999_990, "viewed"), (1, 1, 1_000_000_010, "viewed")]
    assert early.early_events(table(spark, EVENTS.schema, rows)).count() == 2


def test_as_of_training_set_excludes_data_after_cutoff(events, submissions):
    result_df = features.build_training_set_as_of(
        events, submissions, [START + 388_799, START + 388_800]
    )
    assert_rows_equal(
        result_df.select("as_of", "user_id", "label"), [(START + 388_800, 1, 1)]
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Sao_Paulo"])
def test_date_columns_use_utc_in_any_session_time_zone(spark, zone):
    timestamps_df = table(
        spark, "timestamp bigint", [(-1,), (1_508_025_600,), (9_999_999_999,)]
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_rows_equal(
            attendance.add_date_columns(timestamps_df).drop("timestamp"),
            [
                (datetime(1969, 12, 31, 23, 59, 59), date(1969, 12, 31)),
                (datetime(2017, 10, 15), date(2017, 10, 15)),
                (datetime(2286, 11, 20, 17, 46, 39), date(2286, 11, 20)),
            ],
        )


def test_project_columns_rejects_unknown_column(events):
    with pytest.raises(ValueError, match="acton"):
        project_columns(events, drop=["acton"])


def test_scans_use_column_pruning_and_predicate_pushdown(spark, course_dir):
    events, submissions = dataset.logs(spark, course_dir)
    assert "struct<user_id:bigint,timestamp:bigint>" in get_physical_plan(
        gaps.visit_gaps(events)
    )
    assert "EqualTo(action,viewed)" in get_physical_plan(
        features.training_set(events, submissions)
    )
