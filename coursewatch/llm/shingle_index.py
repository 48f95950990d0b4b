"""An index of a corpus's distinct shingle sets, pruned for a prefix-filtered similarity join.

Shingle frequencies across distinct sets are counted exactly in one shuffle of packed hashes. A
shingle that occurs in only one set cannot contribute to any overlap, so it is dropped at that
stage. In most corpora, most sets are then left with too few shingles to reach the similarity
threshold with any other set, and are pruned.

Shingles and sets are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, xxhash64

from coursewatch.llm.documents import ROW_KEY_TYPE, row_key, text
from coursewatch.llm.tasks import Columns, chunk_batches, map_groups, map_partitions
from coursewatch.llm.text import (
    SortedHashes,
    Words,
    is_first,
    lengths_to_offsets,
    pack_binary,
    expand_ranges,
    find_runs,
    stable_argsort,
)
from coursewatch.storage.scratch import materialize_to_parquet

# A shingle is a hot key if it occurs in at least HOT_SETS_PER_CHUNK sets of one chunk and is among
# the MAX_HOT_SHINGLES most frequent. The cap limits the broadcast size. Neither affects the result.
HOT_SETS_PER_CHUNK = 4
MAX_HOT_SHINGLES = 200_000
SHINGLES_PER_BUCKET = 1_000_000

# Offset added to the frequencies of hot shingles so that they sort after all others.
_HOT_FREQUENCY = 1 << 30


@dataclass(frozen=True)
class ShingleIndex:
    """The two materialised tables that make up the index.

    Attributes:
        members: One row per corpus row, with ``row_key``, ``set_id`` and the set's ``size``.
        sets: One row per distinct set that could match another, with ``set_id``, ``size``,
            ``shared`` (its shared shingles, rarest first), ``prefix`` (the leading shared shingles,
            which overlap the prefix of every matching set), ``reach`` (the number of shared
            shingles) and ``group_id`` (equal for sets with the same prefix and size).
    """

    members: DataFrame
    sets: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, width: int, threshold_percent: int
    ) -> "ShingleIndex":
        shingle_stats = materialize_to_parquet(
            _scan_shingles(docs.select(row_key(), text()), width)
        )
        members = shingle_stats.filter(col("set_id").isNotNull()).select(
            "row_key", "set_id", "size"
        )
        hot_shingles = (
            shingle_stats.filter(col("shingle").isNotNull())
            .groupBy("shingle")
            .agg(F.sum("sightings").alias("sightings"))
            .orderBy(desc("sightings"), "shingle")
            .limit(MAX_HOT_SHINGLES)
        )
        buckets = (
            1 + (members.agg(F.sum("size")).first()[0] or 0) // SHINGLES_PER_BUCKET
        )
        counter = docs.sparkSession.sparkContext.broadcast(
            _ShingleCounter(hot_shingles.toArrow(), buckets)
        )
        bucketed = map_partitions(
            docs.select(text()),
            lambda batches: counter.value.scatter(batches, width),
            "bucket long, shingles binary, set_ids binary",
        )
        shared = map_groups(
            bucketed,
            ["bucket"],
            lambda bucket: counter.value.shared_shingles(bucket),
            "bucket long, shingles binary, set_ids binary, frequencies binary",
        )
        sizes = members.select(
            pmod("set_id", buckets).alias("bucket"), "set_id", "size"
        )
        sets = map_groups(
            shared.unionByName(sizes.distinct(), allowMissingColumns=True),
            ["bucket"],
            lambda bucket: _assemble_shingle_sets(bucket, threshold_percent),
            "set_id long, size long, reach long, shared array<long>, prefix array<long>",
        )
        grouped = sets.withColumn("group_id", xxhash64("size", "prefix"))
        return cls(members, materialize_to_parquet(grouped))


def _build_shingle_sets(
    chunk: pa.RecordBatch, width: int
) -> tuple[list[int], list[np.ndarray]]:
    sets = Words.of(pc.ascii_lower(chunk["text"])).shingle_sets(width)
    return [int(shingles.view(np.int64).sum()) for shingles in sets], sets


def _scan_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Emit two row types in one pass: each document's set id and size, and hot shingles per chunk."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches):
            set_ids, sets = _build_shingle_sets(chunk, width)
            nulls = [None] * len(sets)
            yield chunk["row_key"], set_ids, [
                len(shingles) for shingles in sets
            ], nulls, nulls

            shingles = np.sort(np.concatenate(list(dict(zip(set_ids, sets)).values())))
            starts, counts = find_runs(shingles)
            is_hot = counts >= HOT_SETS_PER_CHUNK
            nulls = [None] * int(is_hot.sum())
            yield nulls, nulls, nulls, shingles[starts[is_hot]].view(np.int64), counts[
                is_hot
            ]

    schema = (
        f"row_key {ROW_KEY_TYPE}, set_id long, size long, shingle long, sightings long"
    )
    return map_partitions(rows, scan_partition, schema)


class _ShingleCounter:
    """Counts the sets that contain each shingle, using evenly sized buckets.

    Shingles are hash-partitioned into buckets. To avoid skew, hot shingles are salted by set id and
    use the approximate frequency from the initial scan. This is safe because prefix filtering only
    requires that all sets use the same shingle order.
    """

    def __init__(self, hot_shingles: pa.Table, buckets: int) -> None:
        shingles = hot_shingles["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shingles)
        counts = hot_shingles["sightings"].to_numpy()[order]
        self._hot = SortedHashes(shingles[order])
        self._hot_frequencies = _HOT_FREQUENCY + np.minimum(counts, _HOT_FREQUENCY - 1)
        self._buckets = buckets

    def scatter(
        self, batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[Columns]:
        """Assign (shingle, set id) pairs to buckets, deduplicating sets within each task."""
        seen_ids = set()
        for chunk in chunk_batches(batches):
            new_sets = {
                set_id: hashes
                for set_id, hashes in zip(*_build_shingle_sets(chunk, width))
                if set_id not in seen_ids
            }
            if not new_sets:
                continue
            seen_ids.update(new_sets)
            shingles = np.concatenate(list(new_sets.values()))
            set_ids = np.repeat(
                list(new_sets), [len(hashes) for hashes in new_sets.values()]
            )
            buckets = shingles.view(np.int64) % self._buckets
            hot_indices, _ = self._hot.find(shingles)
            buckets[hot_indices] = set_ids[hot_indices] % self._buckets
            yield _pack_by_bucket(buckets, shingles, set_ids)

    def shared_shingles(self, bucket: pa.Table) -> Columns:
        """Return shingles that occur in multiple sets, with frequencies, rebucketed by set id."""
        shingles, set_ids = _unpack_bucket_column(
            bucket, "shingles", np.uint64
        ), _unpack_bucket_column(bucket, "set_ids")
        sorted_shingles = np.sort(shingles)
        duplicates = sorted_shingles[~is_first(sorted_shingles)]
        is_candidate = np.zeros(len(shingles), bool)
        for candidates in (SortedHashes(duplicates[is_first(duplicates)]), self._hot):
            is_candidate[candidates.find(shingles)[0]] = True
        shingles, set_ids = shingles[is_candidate], set_ids[is_candidate]

        order = np.lexsort([set_ids, shingles])
        order = order[is_first(shingles[order]) | is_first(set_ids[order])]
        shingles, set_ids = shingles[order], set_ids[order]
        _, counts = find_runs(shingles)
        frequencies = np.repeat(counts, counts).astype(np.int32)
        hot_indices, lookup_indices = self._hot.find(shingles)
        frequencies[hot_indices] = self._hot_frequencies[lookup_indices]

        shared = [
            column[frequencies > 1] for column in (shingles, set_ids, frequencies)
        ]
        return _pack_by_bucket(shared[1] % self._buckets, *shared)


def _assemble_shingle_sets(bucket: pa.Table, threshold_percent: int) -> Columns:
    """Build each set's shared shingles and prefix, pruning sets that cannot reach the threshold.

    Shingles unique to a set sort first, so they count towards its prefix without being stored.
    """
    sets = bucket.select(["set_id", "size"]).drop_null().sort_by("set_id")
    set_ids, sizes = (column.to_numpy() for column in sets.columns)
    set_indices = set_ids.searchsorted(_unpack_bucket_column(bucket, "set_ids"))
    shared_counts = np.bincount(set_indices, minlength=len(sizes))
    prefix_lengths = shared_counts - (sizes * threshold_percent + 99) // 100 + 1

    can_match = (sizes > 0) & (prefix_lengths > 0)
    selected = np.flatnonzero(can_match[set_indices])
    shingles = _unpack_bucket_column(bucket, "shingles")
    frequencies = _unpack_bucket_column(bucket, "frequencies", np.int32)
    shingles = shingles[
        selected[
            np.lexsort(
                [shingles[selected], frequencies[selected], set_indices[selected]]
            )
        ]
    ]
    offsets = lengths_to_offsets(shared_counts[can_match])
    prefix_lengths = prefix_lengths[can_match]
    prefixes = shingles[expand_ranges(offsets[:-1], prefix_lengths)]
    return (
        *(column[can_match] for column in (set_ids, sizes, shared_counts)),
        pa.ListArray.from_arrays(offsets, shingles),
        pa.ListArray.from_arrays(lengths_to_offsets(prefix_lengths), prefixes),
    )


def _pack_by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> Columns:
    """Return one row per bucket, with each column's values for that bucket packed as binary."""
    order = stable_argsort(buckets)
    starts, _ = find_runs(buckets[order])
    offsets = np.append(starts, len(order))
    return buckets[order[starts]], *(
        pack_binary(column[order], offsets) for column in columns
    )


def _unpack_bucket_column(
    bucket: pa.Table, name: str, dtype: np.dtype = np.int64
) -> np.ndarray:
    return np.frombuffer(b"".join(bucket[name].drop_null().to_pylist()), dtype)
