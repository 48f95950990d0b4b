"""An exact nearest-neighbour join that uses spatial partitioning to avoid a cross join.

1. Features are small counts, so many users share a feature vector (point). At each point, only the
   users who can win the tie-break are kept as candidates.
2. The feature space is partitioned into tiles of about a thousand candidates.
3. Each query probes its own tile, where the k-th nearest candidate sets its search radius.
4. It then probes the few tiles within that radius, and the overall top k are kept.

Neighbours are ranked by squared Euclidean distance over the unscaled features, rounded to nine
decimal places, with ties broken by lowest ``user_id``.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from coursewatch.functions.measures import ceil_div
from coursewatch.models.tiling import (
    build_tiling,
    assign_tiles,
    find_tiles_within_radius,
)
from coursewatch.operators.features import FEATURES
from coursewatch.operators.sampling import SEED
from coursewatch.storage.scratch import materialize
from coursewatch.storage.shipping import ship_package

CANDIDATES_PER_TILE = 1_000
QUERIES_PER_TASK = 5_000
NEIGHBOURS_PER_TASK = 500_000

# These bound the size of the sample and the broadcast tiling. Beyond MAX_TILES, tiles get larger.
MAX_TILES = 20_000
_SAMPLE_PER_TILE = 24

_ROUNDING = 1e9
_DISTANCES_PER_BLOCK = 100_000


def nearest_neighbours(
    queries: DataFrame,
    users: DataFrame,
    k: int,
    by: Sequence[str] = (),
    other_folds: bool = False,
    reach: float = 1.0,
    candidates_per_tile: int | None = None,
) -> DataFrame:
    """Return each query's ``k`` nearest users, or all users if there are fewer than ``k``.

    Args:
        queries: Distinct rows that have the six features. Group users by their features first.
        users: Rows of ``user_id``, the six features and ``label``.
        k: The number of neighbours.
        by: Low-cardinality grouping columns in both tables. Each group is searched separately.
        other_folds: Whether to exclude users in the same ``fold`` as the query.
        reach: The fraction of a query's radius within which other tiles are searched. Below 1 the
            search is approximate: no neighbour is over ``1 / reach`` times as far as the true
            k-th one.
        candidates_per_tile: Target tile size, which only affects performance. By default a tile
            holds many times ``k`` candidates.

    Returns:
        The query's columns, ``neighbour_id``, ``neighbour_label``, ``distance``, the rank
        ``place``, and the ``mean_label`` of the neighbours up to that rank.
    """
    ship_package(users.sparkSession)
    candidates = materialize(_limit_candidates_per_point(users, k, by, other_folds))
    tile_size = candidates_per_tile or max(CANDIDATES_PER_TILE, 30 * k)
    tiling = _broadcast_tiling(candidates, by, tile_size)

    @pandas_udf("int")
    def get_tile_id(features: pd.DataFrame) -> pd.Series:
        return pd.Series(assign_tiles(tiling.value, _to_feature_array(features)))

    def plan_probes(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        matches = _find_nearest_in_tile(query_pdf, candidate_pdf, k, other_folds)
        kth_nearest = matches[matches["place"] == k]
        radius = np.full(len(query_pdf), np.inf)
        radius[kth_nearest["visitor"]] = kth_nearest["rank_distance"]
        # Pad the radius for rounding error so that tiles with a tied candidate are probed too.
        squared_radius = reach**2 * (radius * (1 + 1e-12) + 1) / _ROUNDING
        indices, tiles = find_tiles_within_radius(
            tiling.value, _to_feature_array(query_pdf), squared_radius
        )
        return query_pdf.assign(radius=radius).iloc[indices].assign(tile=tiles)

    def search_tile(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        matches = _find_nearest_in_tile(query_pdf, candidate_pdf, k, other_folds)
        return matches.join(query_pdf, on="visitor")

    tile = get_tile_id(struct(*FEATURES))
    tiled_candidates = materialize(candidates.withColumn("tile", tile))
    # The generated ids depend on row order, so checkpoint them before they are used.
    queries_with_id = queries.withColumn("_query", monotonically_increasing_id())
    tiled_queries = materialize(
        queries_with_id.withColumns({"radius": lit(math.inf), "tile": tile})
    )
    probes = materialize(
        _cogroup_by_tile(
            tiled_queries,
            tiled_queries.count(),
            tiled_candidates,
            by,
            plan_probes,
            tiled_queries.schema,
        )
    )
    probe_count = probes.count()
    match_schema = "neighbour_id bigint, neighbour_label int, distance double, rank_distance double"
    schema = StructType([*queries_with_id.schema, *StructType.fromDDL(match_schema)])
    matches = _cogroup_by_tile(
        probes, probe_count, tiled_candidates, by, search_tile, schema
    )
    return _rank_neighbours(matches, k, most_rows=probe_count * k)


def _rank_neighbours(matches: DataFrame, k: int, most_rows: int) -> DataFrame:
    """Keep each query's top ``k`` matches, computing ``place`` and ``mean_label`` in one sort.

    The window is partitioned by query id, so Spark can prune unselected columns before sorting.
    """
    # Spark sizes partitions by compressed bytes, which underestimates the memory the sort needs.
    num_partitions = 1 + most_rows // NEIGHBOURS_PER_TASK
    rank_window = Window.partitionBy("_query").orderBy("rank_distance", "neighbour_id")
    cumulative_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        matches.repartition(num_partitions, "_query")
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn("mean_label", avg("neighbour_label").over(cumulative_window))
        .where(col("place") <= k)
        .drop("_query", "rank_distance")
    )


def _limit_candidates_per_point(
    users: DataFrame, k: int, by: Sequence[str], other_folds: bool
) -> DataFrame:
    """Keep the users with the lowest ids at each point; the rest can never be in the nearest k.

    Spark applies these limits before the shuffle, so a common point does not cause task skew.
    """

    def keep_lowest_ids(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("user_id"))
        return (
            rows.withColumn("turn", row_number).where(col("turn") <= limit).drop("turn")
        )

    point_keys = [*by, *FEATURES]
    if not other_folds:
        return keep_lowest_ids(
            users.select(*point_keys, "user_id", "label"), point_keys, k
        )
    # With at most k users per fold, the first 2k include the first k outside any single fold.
    per_fold = keep_lowest_ids(
        users.select(*point_keys, "fold", "user_id", "label"), [*point_keys, "fold"], k
    )
    return keep_lowest_ids(per_fold, point_keys, 2 * k)


def _broadcast_tiling(
    candidates: DataFrame, by: Sequence[str], candidates_per_tile: int
) -> Broadcast:
    """Build and broadcast one tiling for all ``by`` groups, sized for the largest group."""
    counts = [row["count"] for row in candidates.groupBy(*by).count().collect()]
    num_tiles = min(MAX_TILES, math.ceil(max(counts, default=0) / candidates_per_tile))
    fraction = min(1.0, num_tiles * _SAMPLE_PER_TILE / max(1, sum(counts)))
    sample = candidates.select(*FEATURES).sample(fraction, SEED).toArrow().to_pandas()
    tiling = build_tiling(
        _to_feature_array(sample), min(_SAMPLE_PER_TILE, candidates_per_tile)
    )
    return candidates.sparkSession.sparkContext.broadcast(tiling)


def _cogroup_by_tile(
    queries: DataFrame,
    query_count: int,
    candidates: DataFrame,
    by: Sequence[str],
    func: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each tile's queries and candidates, sharding tiles with many queries.

    ``queries`` is read more than once, so pass a materialized DataFrame.
    """
    keys = [*by, "tile"]
    # Small enough to broadcast: one row per group and tile, at most about MAX_TILES per group.
    shard_counts = broadcast(
        queries.groupBy(*keys).agg(
            ceil_div(count("*"), QUERIES_PER_TASK).alias("shards")
        )
    )
    # Spark sizes partitions by bytes, which gives too few for this compute-heavy stage.
    num_partitions = min(MAX_TILES, 1 + query_count // QUERIES_PER_TASK)
    output_cols = schema.fieldNames()

    def group_by_shard(rows: DataFrame, shard: Column) -> GroupedData:
        sharded = (
            rows.join(shard_counts, keys).withColumn("shard", shard).drop("shards")
        )
        # Both sides share lineage with the queries; re-alias to avoid ambiguous column references.
        aliased = sharded.toDF(*sharded.columns)
        return aliased.repartition(num_partitions, *keys, "shard").groupBy(
            *keys, "shard"
        )

    def process_shard(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return func(query_pdf, candidate_pdf)[output_cols]

    salted_queries = group_by_shard(
        queries, pmod(xxhash64(*queries.columns), col("shards"))
    )
    replicated_candidates = group_by_shard(
        candidates, explode(sequence(lit(0), col("shards") - 1))
    )
    return salted_queries.cogroup(replicated_candidates).applyInPandas(
        process_shard, schema
    )


def _find_nearest_in_tile(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int, other_folds: bool
) -> pd.DataFrame:
    """Return up to ``k`` nearest candidates within each query's ``radius``.

    The ``visitor`` column holds the query's row position in ``queries``.
    """
    candidates = candidates.sort_values("user_id")
    candidate_points = _to_feature_array(candidates)
    query_points = _to_feature_array(queries)
    num_blocks = math.ceil(
        max(1, len(queries) * len(candidates)) / _DISTANCES_PER_BLOCK
    )
    block_matches = []
    for block in np.array_split(np.arange(len(queries)), min(num_blocks, len(queries))):
        sq_dist = sum(
            (query_points[block, n, None] - candidate_points[:, n]) ** 2
            for n in range(len(FEATURES))
        )
        rank_dist = np.floor(sq_dist * _ROUNDING + 0.5)
        if other_folds:
            same_fold = (
                queries["fold"].to_numpy()[block, None] == candidates["fold"].to_numpy()
            )
            rank_dist[same_fold] = np.inf
        max_dist = queries["radius"].to_numpy()[block]
        if len(candidates) > k:
            max_dist = np.minimum(max_dist, np.partition(rank_dist, k - 1)[:, k - 1])
        row, column = np.nonzero(
            (rank_dist <= max_dist[:, None]) & np.isfinite(rank_dist)
        )
        block_matches.append(
            (block[row], column, rank_dist[row, column], sq_dist[row, column])
        )

    query_idx, candidate_idx, rank_dist, sq_dist = map(
        np.concatenate, zip(*block_matches)
    )
    matches = pd.DataFrame(
        {
            "visitor": query_idx,
            "neighbour_id": candidates["user_id"].to_numpy()[candidate_idx],
            "neighbour_label": candidates["label"].to_numpy()[candidate_idx],
            "distance": np.sqrt(sq_dist),
            "rank_distance": rank_dist,
        }
    ).iloc[np.lexsort((candidate_idx, rank_dist, query_idx))]
    matches = matches.assign(place=matches.groupby("visitor").cumcount() + 1)
    return matches[matches["place"] <= k]


def _to_feature_array(rows: pd.DataFrame) -> np.ndarray:
    return rows[list(FEATURES)].to_numpy(float)
