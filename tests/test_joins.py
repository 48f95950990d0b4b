"""Tests for joins on skewed data."""

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from coursewatch.operators.joins import (
    attach,
    compare_versions,
    filter_by_keys,
    natural_outer_join,
)
from coursewatch.plans.features import training_set
from tests.support import (
    MULTI_PARTITION_CONF,
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_physical_plan,
    count_plan_nodes,
    settings,
    table,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: half the rows share one hot key, and some keys are null."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 11 > 0, col("id"))
    return spark.range(4000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return table(
        spark, "key bigint, name string", [(n, f"user {n}") for n in range(3000)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize("planning", [{}, NO_BROADCAST_CONF])
def test_attach_matches_plain_join(spark, rows, lookup, how, planning):
    with settings(spark, planning):
        result = attach(rows, lookup, ["key"], how)
        assert_rows_equal(result, rows.join(lookup, "key", how))


@pytest.mark.parametrize("planning", [{}, NO_BROADCAST_CONF])
def test_filter_by_keys_uses_semi_join_semantics_for_duplicates_and_nulls(
    spark, planning
):
    df = table(
        spark, "key bigint, name string", [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    )
    keys_df = table(spark, "key bigint", [(1,), (1,), (3,), (None,)])
    with settings(spark, planning):
        assert_rows_equal(filter_by_keys(df, keys_df), [(1, "a"), (1, "a")])


def test_identical_hot_key_rows_are_spread_across_partitions(spark, rows, lookup):
    with settings(spark, NO_BROADCAST_CONF | MULTI_PARTITION_CONF):
        joined = attach(rows, lookup, ["key"])
        partition_counts = (
            joined.groupBy(spark_partition_id())
            .agg(count_if(col("key") == 0))
            .collect()
        )
    assert max(count for _, count in partition_counts) < 2000 / 2


def test_many_to_one_outer_join_spreads_hot_key_across_partitions(spark, rows, lookup):
    with settings(spark, NO_BROADCAST_CONF | MULTI_PARTITION_CONF):
        joined = natural_outer_join(rows, lookup, many_to_one=True)
        partition_counts = (
            joined.groupBy(spark_partition_id())
            .agg(count_if(col("key") == 0))
            .collect()
        )
    assert (
        sum(count for _, count in partition_counts)
        == 2000
        > 2 * max(count for _, count in partition_counts)
    )


def test_training_set_scans_each_log_once(spark, odd_dir):
    with settings(spark, NO_BROADCAST_CONF):
        assert count_plan_nodes(training_set(spark, odd_dir), "Scan parquet") == 2


def test_lookup_is_broadcast_only_within_threshold(spark, rows):
    def is_salted(names: list[str]) -> bool:
        lookup = table(
            spark, "key bigint, names array<string>", [(n, names) for n in range(9)]
        )
        return "_salt" in get_physical_plan(attach(rows, lookup, ["key"]))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"}):
        assert not is_salted(["short"])
        assert is_salted(["long" * 50] * 2)


def test_rejects_invalid_joins(rows, lookup):
    with pytest.raises(ValueError, match="cross"):
        attach(rows, lookup, ["key"], "cross")
    with pytest.raises(ValueError, match="no column in common"):
        natural_outer_join(rows, lookup.drop("key"))


def test_compare_versions_uses_null_safe_equality(spark):
    schema = "user_id bigint, value int"
    old = table(spark, schema, [(1, None), (2, None), (3, 5), (4, 6)])
    new = table(spark, schema, [(1, None), (2, 0), (3, None), (5, None)])
    assert_rows_equal(
        compare_versions(old, new),
        [
            (1, None, "unchanged"),
            (2, 0, "updated"),
            (3, None, "updated"),
            (4, 6, "deleted"),
            (5, None, "inserted"),
        ],
    )
