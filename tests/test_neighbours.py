"""Tests of the nearest-neighbour join against a brute-force search."""

import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import spark_partition_id

from coursewatch.models import neighbours
from coursewatch.models.base import predict_label
from coursewatch.models.knn import (
    KnnLearner,
    KnnSearch,
    approx_nearest_users,
    compute_knn_scores_by_k,
)
from coursewatch.models.neighbours import nearest_neighbours
from coursewatch.models.tiling import (
    build_tiling,
    assign_tiles,
    find_tiles_within_radius,
)
from coursewatch.operators.features import FEATURES, TRAINING_SCHEMA
from tests.samples import make_noisy_users
from tests.support import assert_rows_equal, get_physical_plan, table

SCHEMA_WITH_FOLD = f"{TRAINING_SCHEMA}, fold int"


def squared_distance(left, right):
    return sum((a - b) ** 2 for a, b in zip(left[1:7], right[1:7]))


def sort_by_distance(query, users):
    return sorted(
        users, key=lambda user: (round(squared_distance(query, user), 9), user[0])
    )


@settings(deadline=None, database=None)
@given(
    arrays(float, (60, 3), elements=st.integers(0, 9).map(lambda n: n / 2)),
    st.floats(0, 9),
)
def test_candidate_tiles_cover_all_points_within_radius(points, squared_radius):
    tiling = build_tiling(points[:40], 3)
    tile_ids = assign_tiles(tiling, points)
    assert len(tile_ids) == len(points)
    query_tile_pairs = set(
        zip(
            *find_tiles_within_radius(
                tiling, points, np.full(len(points), squared_radius)
            )
        )
    )
    in_radius = ((points[:, None] - points) ** 2).sum(axis=2) < squared_radius
    assert all(
        (query, tile_ids[neighbour]) in query_tile_pairs
        for query, neighbour in zip(*np.nonzero(in_radius))
    )


@pytest.mark.parametrize(
    ("k", "tile", "other_folds"), [(1, 20, False), (5, 3, False), (9, 40, True)]
)
def test_neighbours_are_exact_across_tiles_and_shards(
    spark, monkeypatch, k, tile, other_folds
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 30)
    users = [(*user, n % 3) for n, user in enumerate(make_noisy_users(500))]
    queries = [(*user, n % 3) for n, user in enumerate(make_noisy_users(150, seed=2))]
    result_df = nearest_neighbours(
        table(spark, SCHEMA_WITH_FOLD, queries),
        table(spark, SCHEMA_WITH_FOLD, users),
        k,
        other_folds=other_folds,
        candidates_per_tile=tile,
    )
    expected = []
    for query in queries:
        candidates = [user for user in users if not other_folds or user[8] != query[8]]
        for rank, user in enumerate(sort_by_distance(query, candidates)[:k], start=1):
            distance = squared_distance(query, user) ** 0.5
            expected.append((query[0], rank, user[0], user[7], distance))
    columns = ["user_id", "place", "neighbour_id", "neighbour_label", "distance"]
    assert_rows_equal(result_df.select(*columns), expected)


@pytest.mark.parametrize(("k", "vote"), [(2, (0.5, 0)), (3, (2 / 3, 1)), (9, (0.5, 0))])
def test_distance_ties_pick_lowest_id_and_vote_ties_predict_negative(spark, k, vote):
    points = [(4, 0, 0, 1), (3, 0, 1, 1), (2, 1, 0, 0), (1, 3, 4, 0)]
    train_df = table(
        spark,
        TRAINING_SCHEMA,
        [(user_id, x, y, 0, 0, 0.0, 0, label) for user_id, x, y, label in points],
    )
    scored_df = predict_label(
        KnnLearner(k).fit(train_df), train_df.filter("user_id = 4")
    )
    assert_rows_equal(scored_df.select("score", "prediction"), [vote])


def test_knn_scoring_sorts_neighbours_once_without_feature_columns(spark):
    users_df = table(spark, TRAINING_SCHEMA, make_noisy_users(50))
    plan = get_physical_plan(compute_knn_scores_by_k(users_df, users_df, range(1, 6)))
    sort_inputs = re.findall(r"^\(\d+\) Sort\b.*\nInput (.*)", plan, re.MULTILINE)
    neighbour_sorts = [
        columns for columns in sort_inputs if "neighbour_label#" in columns
    ]
    assert len(neighbour_sorts) == 1
    assert not set(re.findall(r"(\w+)#", neighbour_sorts[0])) & set(FEATURES)


@pytest.mark.parametrize(("query_count", "k"), [(200, 10), (600, 10), (200, 30)])
def test_ranking_partitions_scale_with_neighbour_count(
    spark, monkeypatch, query_count, k
):
    monkeypatch.setattr(neighbours, "NEIGHBOURS_PER_TASK", 600)
    users_df = table(spark, TRAINING_SCHEMA, make_noisy_users(100))
    queries_df = table(spark, TRAINING_SCHEMA, make_noisy_users(query_count, seed=2))
    partition_counts_df = (
        nearest_neighbours(queries_df, users_df, k)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == query_count * k
    assert max(partition_sizes) < 2 * 600


@pytest.mark.parametrize(
    ("neighbours_in_order", "scores"),
    [
        ([(1, 0, 1), (1, 0, 1), (2, 0, 0), (2, 0, 0)], [1.0, 1.0, 2 / 3]),
        ([(1, 0, None), (2, 1, 1), (None, 2, 0)], [None, 1.0, 0.5]),
        ([], []),
    ],
    ids=["repeated users", "nulls", "no users"],
)
def test_score_for_each_k_uses_k_nearest_neighbours(spark, neighbours_in_order, scores):
    train_rows = [
        (user_id, days, 0, 0, 0, 0.0, 0, label)
        for user_id, days, label in neighbours_in_order
    ]
    queries_df = table(spark, TRAINING_SCHEMA, [(9, 0, 0, 0, 0, 0.0, 0, 1)] * 2)
    scores_df = compute_knn_scores_by_k(
        queries_df, table(spark, TRAINING_SCHEMA, train_rows), range(1, 4)
    )
    assert_rows_equal(
        scores_df.filter("users > 0"),
        [(k, score, 1, 2) for k, score in enumerate(scores, 1)],
    )


def test_empty_training_set_yields_null_scores(spark):
    users_df = table(spark, TRAINING_SCHEMA, make_noisy_users(2))
    scored_df = predict_label(KnnLearner().fit(users_df.limit(0)), users_df)
    assert_rows_equal(scored_df.select("score", "prediction"), [(None, None)] * 2)


def test_search_skips_k_larger_than_smallest_training_split(spark):
    users_with_folds = [
        (*user, fold)
        for user, fold in zip(make_noisy_users(9), [0, 0, 0, 0, 0, 1, 1, 2, 2])
    ]
    results = (
        KnnSearch()
        .cross_validate(table(spark, SCHEMA_WITH_FOLD, users_with_folds))
        .collect()
    )
    assert sorted(row.k for row in results) == [1, 2, 3, 4]
    assert sum(row.is_best for row in results) == 1


def test_approximate_search_has_high_recall(spark):
    train_rows = make_noisy_users(20_000)
    queries = make_noisy_users(400, seed=2)
    result_df = approx_nearest_users(
        *(table(spark, TRAINING_SCHEMA, users) for users in (queries, train_rows))
    )
    neighbours_by_user = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours_by_user[row.user_id].append(row)

    train_by_id = {user[0]: user for user in train_rows}
    points = np.array([user[1:7] for user in train_rows])
    hits = 0
    for query in queries:
        rows = neighbours_by_user[query[0]]
        assert len({row.neighbour_id for row in rows}) == len(rows) == 5
        distances = [
            squared_distance(query, train_by_id[row.neighbour_id]) ** 0.5
            for row in rows
        ]
        assert [row.distance for row in rows] == pytest.approx(sorted(distances))
        kth_distance = np.sort(np.linalg.norm(points - query[1:7], axis=1))[4]
        hits += sum(distance <= kth_distance + 1e-9 for distance in distances)
    assert hits >= 0.97 * 5 * len(queries)
