"""Tests for the data quality audit of stored logs: reported counts and shuffle volume."""

import itertools
import json

import pytest
from pyspark.sql.functions import explode, lit

from coursewatch.operators.quality import audit_log_quality
from coursewatch.sources.logs import EVENTS, LOGS
from tests.support import assert_rows_equal, executed_plans, table


def test_known_kinds_with_same_timestamp_are_aggregated_before_shuffle(spark, tmp_path):
    users = spark.range(200, numPartitions=2).selectExpr("id % 100 AS user_id")
    visits = users.withColumns({"step_id": lit(1), "timestamp": lit(5)})
    events = visits.withColumn("action", explode(lit([*EVENTS.known_kinds, "viewed"])))
    with executed_plans(spark, tmp_path / "log"):
        (report,) = audit_log_quality(EVENTS, events).collect()
    assert (report.row_count, report.repeated_rows) == (800, 500)

    entries = map(json.loads, (tmp_path / "log" / "events").read_bytes().splitlines())
    shuffle_metrics = [
        e["Task Metrics"]["Shuffle Write Metrics"]
        for e in entries
        if "Task Metrics" in e
    ]
    assert max(metrics["Shuffle Records Written"] for metrics in shuffle_metrics) == 100


@pytest.mark.parametrize("log", LOGS, ids=lambda log: log.name)
def test_counts_nulls_unknown_kinds_and_duplicates_exactly(spark, log):
    # The misspelled kinds are synthetic test values.
    unknown_kinds = ["", " ", log.known_kinds[0].upper(), f"{log.known_kinds[-1]} "]
    kinds = [None, *unknown_kinds, *log.known_kinds]
    combinations = itertools.product([None, 1, 2], [None, 1], [None, 5], kinds)
    rows = [row for index, row in enumerate(combinations) for _ in range(index % 3)]
    expected = (
        log.name,
        len(rows),
        4,
        *(column.count(None) for column in zip(*rows)),
        sum(kind in unknown_kinds for *_, kind in rows),
        len(rows) - len(set(rows)),
        sum(user_id is None or ts is None for user_id, _, ts, _ in rows),
    )
    assert_rows_equal(
        audit_log_quality(log, table(spark, log.schema, rows).repartition(3)),
        [expected],
    )


def test_rows_differing_in_extra_column_are_not_duplicates(spark):
    rows = [(1, 1, 5, "viewed", device) for device in ("phone", "laptop", "laptop")]
    report = audit_log_quality(
        EVENTS, table(spark, f"{EVENTS.schema}, device string", rows)
    )
    assert_rows_equal(
        report.select("row_count", "column_count", "repeated_rows"), [(3, 5, 1)]
    )


def test_empty_log_reports_zeros_except_column_count(spark):
    report = audit_log_quality(EVENTS, table(spark, EVENTS.schema, []))
    assert_rows_equal(report, [("events", 0, 4, 0, 0, 0, 0, 0, 0, 0)])
