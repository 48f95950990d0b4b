"""Tests of range-partitioned windows and the distribution and sampling operators built on them."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead

from coursewatch.operators.distributions import exact_quantiles, histogram
from coursewatch.operators.ordering import SLICE_COLUMN, Ordering
from coursewatch.operators.sampling import (
    is_in_stable_holdout,
    assign_stratified_folds,
    train_test_split,
)
from tests.support import MULTI_PARTITION_CONF, assert_rows_equal, settings, table


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(spark, MULTI_PARTITION_CONF):
        yield


@pytest.mark.parametrize("by", [[], ["team"]])
def test_range_partitioned_windows_match_native_windows(spark, by):
    rng = random.Random(3)
    teams = rng.choices("abcdef", [1, 60, 1, 1, 30, 7], k=400)
    rows = [(team, n, rng.randint(-5, 99)) for n, team in enumerate(teams)]
    rows = table(spark, "team string, turn int, amount bigint", rows)

    ordering = Ordering([desc("turn")], by)
    partitioned_df = ordering.slice(rows)
    assert (
        partitioned_df.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 400 / 3
    )
    result_df = ordering.running_sums(partitioned_df, so_far=col("amount"))
    result_df = ordering.previous_max(result_df, "amount", "record")
    result_df = ordering.next_value(result_df, col("amount"), "upcoming")

    window = Window.partitionBy(*by).orderBy(desc("turn"))
    expected_df = rows.select(
        "*",
        F.sum("amount").over(window).alias("so_far"),
        F.sum("amount").over(Window.partitionBy(*by)).alias("so_far_total"),
        F.max("amount")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("record"),
        lead("amount").over(window).alias("upcoming"),
    )
    assert_rows_equal(result_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("size", [1, 2, 21, 500])
def test_exact_quantiles_interpolate_linearly(spark, size):
    rng = random.Random(size)
    values = [rng.choice([7, rng.randint(-50, 10**9)]) for _ in range(size)]
    percentiles = [0, 1, 50, 90, 95, 100]
    result_df = exact_quantiles(
        table(spark, "x bigint", zip([*values, None])), "x", percentiles
    )
    assert_rows_equal(
        result_df, [(p, size, float(np.percentile(values, p))) for p in percentiles]
    )


@pytest.mark.parametrize("values", [range(11), [4, 4, 4], [-7, 0, 0, 2, 93]])
def test_histogram_includes_upper_edge_only_in_last_bin(spark, values):
    counts, edges = np.histogram(values, 10)
    result_df = histogram(table(spark, "x bigint", zip([*values, None])), "x")
    assert_rows_equal(result_df, zip(range(10), edges[:-1], edges[1:], counts))


def _sort_by_seeded_hash(users):
    return sorted(
        users, key=lambda user: hashlib.md5(f"42:{user[0]}".encode()).hexdigest()
    )


def _users(count):
    return [(n * 7919 - 50, int(n % 4 == 0)) for n in range(count)]


@pytest.mark.parametrize("count", [1, 15, 16, 203])
def test_holdout_is_first_20_percent_in_hash_order(spark, count):
    users_df = table(spark, "user_id bigint, label int", _users(count)).repartition(3)
    holdout = _sort_by_seeded_hash(_users(count))[: math.ceil(count / 5)]
    assert_rows_equal(
        train_test_split(users_df), [(*user, user in holdout) for user in _users(count)]
    )


def test_folds_are_assigned_round_robin_per_label(spark):
    label_counts, expected = Counter(), []
    for user_id, label in _sort_by_seeded_hash(_users(203)):
        expected.append((user_id, label, label_counts[label] % 10))
        label_counts[label] += 1
    assert_rows_equal(
        assign_stratified_folds(table(spark, "user_id bigint, label int", _users(203))),
        expected,
    )


def test_stable_holdout_approximates_target_fraction(spark):
    assert (
        900
        < spark.range(5000).toDF("user_id").filter(is_in_stable_holdout()).count()
        < 1100
    )
