"""Tests for the prepare and refresh jobs: outputs, crash recovery and idempotency."""

import logging
import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import raise_error

from coursewatch.jobs import refresh, user_state
from coursewatch.jobs.landing import LandingZone
from coursewatch.operators.features import training_set
from coursewatch.operators.joins import MIN_BUSY_ROWS, attach
from coursewatch.operators.summary import user_summary
from coursewatch.plans import attendance, deliveries, outcomes, quality
from coursewatch.plans.definitions import (
    INGESTED_LOGS,
    STORED_AND_LATER_LOGS,
    with_log_ctes,
)
from coursewatch.rules import SECONDS_PER_DAY, DEFAULT_RULES, CourseRules
from coursewatch.sources import dataset
from coursewatch.sources.deliveries import FILE_SCHEMA, TableCsvSource
from coursewatch.sources.logs import EVENTS, SUBMISSIONS, combine_logs
from tests.samples import NOW, START, arrival_time
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_rows_equal,
    executed_plans,
    run_sql,
    settings,
    stopping_before,
    table,
    write_data_dir,
)

SECONDARY_OUTPUTS = {
    deliveries.absence_threshold_study: {
        "daily_active_users": attendance.DAILY_ACTIVE_USERS_SQL,
        "action_histogram": outcomes.ACTION_HISTOGRAM_SQL,
        "gap_histogram": attendance.GAP_HISTOGRAM_SQL,
    },
    deliveries.training_set_from_files: {
        "user_summary": outcomes.USER_SUMMARY_SQL,
        "user_coverage": quality.USER_COVERAGE_SQL,
        "early_window_check": quality.EARLY_WINDOW_CHECK_SQL,
        "completion_rate": outcomes.COMPLETION_RATE_SQL,
        "outcome_counts": outcomes.OUTCOME_COUNTS_SQL,
    },
}


@pytest.mark.parametrize("job", SECONDARY_OUTPUTS)
def test_secondary_outputs_match_reference_sql_on_ingested_rows(
    spark, odd_dir, tmp_path, output, job
):
    events, submissions = (run_sql(log, odd_dir)[1] for log in INGESTED_LOGS)
    reference_dir = write_data_dir(
        tmp_path, course_events=events, course_submissions=submissions
    )
    job(spark, odd_dir, output_dir=output.path)
    for name, sql in SECONDARY_OUTPUTS[job].items():
        assert_matches_sql(spark.read.parquet((output / name).path), sql, reference_dir)


def test_summary_warns_about_users_without_events_and_continues(spark, odd_dir, caplog):
    with caplog.at_level(logging.WARNING):
        assert not outcomes.user_summary(spark, odd_dir).isEmpty()
    assert "have only submissions" in caplog.text


@pytest.mark.parametrize(
    ("query", "sql", "entry"),
    [
        (
            deliveries.user_summary_upsert,
            deliveries.USER_SUMMARY_UPSERT_SQL,
            "user_summary",
        ),
        (
            deliveries.training_set_refresh,
            deliveries.TRAINING_SET_REFRESH_SQL,
            "training_set",
        ),
    ],
    ids=["summary", "training set"],
)
def test_refresh_recovers_from_crash_and_is_idempotent(
    spark, odd_dir, output, query, sql, entry
):
    with stopping_before(f"{entry}/changes/batch=1"):
        query(spark, odd_dir, output_dir=output.path)
    for _ in range(2):
        assert_matches_sql(query(spark, odd_dir, output_dir=output.path), sql, odd_dir)


def test_incremental_refresh_matches_full_recompute_as_time_advances(
    spark, odd_dir, output
):
    stored_logs = dataset.logs(spark, odd_dir)
    landing = LandingZone(output / "landing")
    event_source, submission_source = dataset.get_file_sources(spark, odd_dir)
    for source, now in (
        (submission_source, DEFAULT_RULES.now),
        (event_source, 1_600_000_000),
    ):
        rules = CourseRules(now=now)
        landing.load([source])
        summary = refresh.upsert_user_summary(*stored_logs, landing, output, rules)
        refresh.refresh_training_set(*stored_logs, landing, output, rules)

    logs = [
        log.unionByName(ingested) for log, ingested in zip(stored_logs, landing.logs())
    ]
    assert_rows_equal(summary.drop("merge_result"), user_summary(*logs, rules))
    assert_rows_equal(
        refresh.get_training_table(output).read(), training_set(*logs, rules)
    )


def test_incremental_refresh_does_not_read_stored_logs(spark, output):
    def ingest_file(name, *lines):
        content = "\n".join([",".join(EVENTS.columns), *lines])
        landing.load(
            [
                TableCsvSource(
                    EVENTS,
                    table(spark, FILE_SCHEMA, [(name, arrival_time(0), content)]),
                )
            ]
        )

    landing = LandingZone(output / "landing")
    views = [
        (user_id, 1, START + day * SECONDS_PER_DAY, "viewed")
        for user_id in (1, 2, 4)
        for day in (0, 3)
    ]
    submissions = [
        (1, 1, START, "wrong"),
        (1, 1, START + 3 * SECONDS_PER_DAY, "correct"),
    ]
    stored_logs = table(spark, EVENTS.schema, views), table(
        spark, SUBMISSIONS.schema, submissions
    )
    assert_rows_equal(refresh.refresh_training_set(*stored_logs, landing, output), [])

    ingest_file(
        "news",
        f"1,1,{START - SECONDS_PER_DAY},discovered",
        f"2,1,{NOW},viewed",
        f"3,1,{START},viewed",
    )
    unreadable_logs = [
        log.filter(raise_error("a stored log was read").isNull()) for log in stored_logs
    ]
    assert_rows_equal(
        refresh.refresh_training_set(*unreadable_logs, landing, output),
        [
            (1, "updated", 1, 1, 0, 1, 0.0, 1, 0),
            (2, "deleted", 0, 0, 0, 0, 0.0, 2, 0),
            (3, "inserted", 0, 0, 0, 0, 0.0, 1, 0),
        ],
    )


def test_refresh_scans_retained_rows_only_to_compute_features(spark, odd_dir, tmp_path):
    with settings(spark, NO_BROADCAST_CONF), executed_plans(
        spark, tmp_path / "log"
    ) as plans:
        changes = deliveries.training_set_refresh(spark, odd_dir)
    scan_plans = [plan for plan in plans if re.search(r"ReadSchema: .*is_event", plan)]
    assert len(scan_plans) == 2
    assert all("steps_tried" in plan for plan in scan_plans)
    assert_matches_sql(changes, deliveries.TRAINING_SET_REFRESH_SQL, odd_dir)


@pytest.mark.parametrize(
    "has_counts", [True, False], ids=["with counts", "without counts"]
)
def test_refresh_detects_hot_keys_from_stored_totals(spark, output, has_counts):
    hot_key_events = [(1, 1, START + 3 * SECONDS_PER_DAY, "viewed")] * MIN_BUSY_ROWS
    events = [
        (1, 1, START, "viewed"),
        (1, None, START, None),
        (None, 1, START, "viewed"),
    ]
    submissions = [
        (1, None, START, "wrong"),
        (1, 1, None, "wrong"),
        (2, 1, START, "correct"),
    ]
    stored_logs = (
        table(spark, EVENTS.schema, events + hot_key_events),
        table(spark, SUBMISSIONS.schema, submissions),
    )
    late_file = (
        "late",
        arrival_time(0),
        f"{','.join(EVENTS.columns)}\n1,1,{START - SECONDS_PER_DAY},discovered",
    )
    landing = LandingZone(output / "landing")
    schema = user_state._TOTALS_SCHEMA
    initial_schema = schema if has_counts else schema.replace(", count bigint", "")

    with settings(spark, NO_BROADCAST_CONF):
        with patch.object(user_state, "_TOTALS_SCHEMA", initial_schema):
            user_state.UserState(output).advance(
                combine_logs(*stored_logs), 0, DEFAULT_RULES
            )
        landing.load([TableCsvSource(EVENTS, table(spark, FILE_SCHEMA, [late_file]))])
        with patch.object(user_state, "attach", wraps=attach) as attach_spy:
            changes = refresh.refresh_training_set(*stored_logs, landing, output)

    assert_rows_equal(changes, [(1, "updated", 1, 0, 0, 0, 0.0, 1, 0)])
    key_sizes = attach_spy.call_args.kwargs["key_sizes"].select("user_id", "count")
    assert_rows_equal(key_sizes, [(1, MIN_BUSY_ROWS + 4 if has_counts else 1)])


def test_roll_forward_warns_and_writes_labelled_users(spark, odd_dir, output, caplog):
    with caplog.at_level(logging.WARNING):
        users = deliveries.outcome_roll_forward(spark, odd_dir, output_dir=output.path)
    assert f"past the fixed now of {NOW}" in caplog.text
    updated_rules = CourseRules(now=users.first().clock)
    labelled_sql = with_log_ctes(
        "SELECT * FROM labelled", STORED_AND_LATER_LOGS, updated_rules
    )
    assert_matches_sql(
        spark.read.parquet(f"{output.path}/training_set"), labelled_sql, odd_dir
    )


def test_edge_case_dataset_covers_all_change_types(odd_dir):
    changes = run_sql(deliveries.TRAINING_SET_REFRESH_SQL, odd_dir)[1]
    assert {row[1] for row in changes} == {"inserted", "updated", "deleted"}
