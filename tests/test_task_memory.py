"""Tests that tasks process full logs without buffering them in memory for a sort."""

import json
import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, nullifzero

from coursewatch.operators import joins
from coursewatch.operators.summary import user_tallies
from coursewatch.plans.catalogue import discover_queries
from coursewatch.plans.deliveries import QUARANTINED_LINES_SQL
from coursewatch.sources import dataset
from coursewatch.storage.folders import write_partitioned
from tests.support import (
    MULTI_PARTITION_CONF,
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_rows_equal,
    executed_plans,
    get_physical_plan,
    count_plan_nodes,
    settings,
)

CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def sorted_columns(spark, odd_dir, tmp_path):
    """Return a helper that finds a query's sort keys in its large-data (no-broadcast) plans."""

    def get_sort_keys(query_name: str) -> set[str]:
        with settings(spark, NO_BROADCAST_CONF), executed_plans(
            spark, tmp_path / "log"
        ) as plans:
            assert discover_queries()[query_name](spark, odd_dir).collect()
        assert plans
        return set(re.findall(r"(\w+)#\d+L? ASC NULLS", "".join(plans)))

    return get_sort_keys


@pytest.fixture
def buffered_columns(spark, odd_dir, tmp_path):
    """Return a helper that finds all Sort input columns in a query's large-data (no-broadcast) plans."""

    def get_sort_input_columns(query_name: str) -> set[str]:
        with settings(spark, NO_BROADCAST_CONF), executed_plans(
            spark, tmp_path / "log"
        ) as plans:
            assert discover_queries()[query_name](spark, odd_dir).collect()
        assert plans
        sort_inputs = re.findall(
            r"^\(\d+\) Sort\b.*\nInput (.*)", "".join(plans), re.MULTILINE
        )
        return set(re.findall(r"(\w+)#\d+", "".join(sort_inputs)))

    return get_sort_input_columns


def test_early_window_check_joins_logs_without_sorting(sorted_columns):
    assert "_salt" not in sorted_columns("early_window_check")


def test_join_partitions_scale_with_lookup_size(spark):
    lookup_df = spark.range(1000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    df = spark.range(3000).select((col("id") % 1000).alias("key"))
    with (
        settings(spark, NO_BROADCAST_CONF | MULTI_PARTITION_CONF),
        patch.object(joins, "LOOKUP_BYTES_PER_TASK", 1200),
    ):
        joined_df = joins.attach(df, lookup_df, ["key"])
        assert joined_df.rdd.getNumPartitions() == 1000 * 24 / 1200
        assert_rows_equal(joined_df, df.join(lookup_df, "key"))


def test_early_events_are_filtered_without_sorting_log(sorted_columns):
    assert "_salt" not in sorted_columns("max_active_days")


def test_action_screening_does_not_sort_log(sorted_columns):
    assert "_salt" not in sorted_columns("action_screening")


def test_event_files_load_writes_partitions_without_sorting(sorted_columns):
    assert "shelf" not in sorted_columns("event_files_load")


def test_summary_upsert_ingests_batches_without_sorting(sorted_columns):
    assert "shelf" not in sorted_columns("user_summary_upsert")


def test_user_tallies_preaggregates_log_before_collecting_days(spark, odd_dir):
    plan = get_physical_plan(user_tallies(*dataset.logs(spark, odd_dir)))
    assert (
        re.search(r"^\(\d+\) (\w*Aggregate)", plan, re.MULTILINE)[1] == "HashAggregate"
    )


def test_training_set_refresh_ingests_joins_and_writes_without_sorting(sorted_columns):
    assert not {"shelf", "_salt", "bucket"} & sorted_columns("training_set_refresh")


def test_absence_study_ingests_files_without_sorting(sorted_columns):
    assert "shelf" not in sorted_columns("absence_threshold_study")


def test_training_set_from_files_ingests_and_joins_logs_without_sorting(sorted_columns):
    assert not {"shelf", "_salt"} & sorted_columns("training_set_from_files")


def test_concurrent_log_loads_write_partitions_without_sorting(spark, sorted_columns):
    assert "shelf" not in sorted_columns("quarantined_lines")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_absence_study_selects_files_without_sorting_contents(buffered_columns):
    assert "content" not in buffered_columns("absence_threshold_study")


def test_filter_by_keys_partitions_scale_with_key_count(spark):
    keys_df = spark.range(1000).select(col("id").alias("key"))
    df = spark.range(3000).select(col("id").alias("key"))
    with (
        settings(spark, NO_BROADCAST_CONF | MULTI_PARTITION_CONF),
        patch.object(joins, "LOOKUP_BYTES_PER_TASK", 800),
    ):
        filtered_df = joins.filter_by_keys(df, keys_df)
        assert filtered_df.rdd.getNumPartitions() == 1000 * 16 / 800
        assert_rows_equal(filtered_df, keys_df)


def test_training_set_from_files_selects_files_without_sorting_contents(
    buffered_columns,
):
    assert "content" not in buffered_columns("training_set_from_files")


def test_quarantined_lines_does_not_sort_file_contents(buffered_columns):
    assert "content" not in buffered_columns("quarantined_lines")


@pytest.mark.parametrize("open_files", ["0", "1", "2"])
def test_partitioned_write_does_not_buffer_rows_with_low_writer_limit(
    spark, tmp_path, open_files
):
    session = spark.newSession()
    path = str(tmp_path / "table")
    session.conf.set(CONCURRENT_WRITERS_KEY, open_files)
    df = session.range(100, numPartitions=1).selectExpr("id", "id % 2 AS part")
    with executed_plans(session, tmp_path / "log"):
        write_partitioned(df, "part", path)
    # Check task metrics: hitting the writer limit triggers a fallback sort that is not in the plan.
    events = map(json.loads, (tmp_path / "log" / "events").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    assert [metrics["Peak On Heap Execution Memory"] for metrics in task_metrics] == [0]
    assert_rows_equal(spark.read.parquet(path), df)
    assert session.conf.get(CONCURRENT_WRITERS_KEY) == open_files


def test_training_set_from_files_ingests_without_sorting_with_zero_writer_limit(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set(CONCURRENT_WRITERS_KEY, "0")
    with executed_plans(session, tmp_path / "log") as plans:
        assert discover_queries()["training_set_from_files"](session, odd_dir).collect()
    assert plans and not re.search(r"shelf#\d+ ASC NULLS", "".join(plans))
    assert session.conf.get(CONCURRENT_WRITERS_KEY, None) == "0"


@pytest.mark.parametrize("wanted, shuffles", [(1000, 0), (990, 0), (500, 2)])
def test_filter_by_keys_avoids_shuffle_when_few_keys_are_excluded(
    spark, wanted, shuffles
):
    value_col = col("id") % 1000
    df = spark.range(2000).select(
        nullifzero(value_col).alias("key"), value_col.alias("value")
    )
    keys_df = spark.range(wanted).select(nullifzero("id").alias("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        filtered_df = joins.filter_by_keys(df, keys_df)
        assert count_plan_nodes(filtered_df, "Exchange") == shuffles
        assert_rows_equal(filtered_df, [(key, key) for key in range(1, wanted)] * 2)


def test_quarantined_lines_does_not_shuffle_file_contents(spark, odd_dir, tmp_path):
    tiny_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "1"}
    with settings(spark, tiny_broadcast_conf), executed_plans(
        spark, tmp_path / "log"
    ) as plans:
        quarantined_df = discover_queries()["quarantined_lines"](spark, odd_dir)
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\b.*\nInput (.*)", "".join(plans), re.MULTILINE
    )
    assert shuffle_inputs and "content#" not in "".join(shuffle_inputs)
    assert_matches_sql(quarantined_df, QUARANTINED_LINES_SQL, odd_dir)
