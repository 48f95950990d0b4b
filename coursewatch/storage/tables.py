"""Incremental Parquet tables with idempotent batch writes.

Every write has a batch ID, and each ID is committed only once. A job or stream that fails
partway through can therefore retry the same batch without creating duplicates.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from coursewatch.storage.folders import Folder, read_parquet, write_partitioned

# Sized for about ten million users. Increase it to keep each bucket at roughly one file.
NUM_USER_BUCKETS = 8

_BATCH_PREFIX = "batch="


def format_batch_name(batch_id: int) -> str:
    return f"{_BATCH_PREFIX}{batch_id}"


def list_committed_batches(folder: Folder) -> list[int]:
    """Return the IDs of the committed batches in a folder, in ascending order."""
    names = (name for name in folder.names() if name.startswith(_BATCH_PREFIX))
    return sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in names)


def user_bucket(buckets: int) -> Column:
    return pmod(xxhash64("user_id"), buckets).alias("bucket")


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, readable as standard Parquet partitioned by ``batch``.

    If ``buckets`` is set, each batch is subpartitioned by a hash of ``user_id``, and reads can be
    pruned to specific ``bucket_ids``.
    """

    folder: Folder
    schema: str
    buckets: int | None = None

    def batches(self, max_id: int | None = None) -> list[int]:
        return [
            n
            for n in list_committed_batches(self.folder)
            if max_id is None or n <= max_id
        ]

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored rows."""
        typed_df = df.to(StructType.fromDDL(self.schema))
        write = typed_df.write.parquet
        if self.buckets:
            bucketed = typed_df.select("*", user_bucket(self.buckets)).hint(
                "rebalance", "bucket"
            )
            write = partial(write_partitioned, bucketed, "bucket")
        self.folder.publish(format_batch_name(batch_id), write)
        return self.read_batches([batch_id])

    def read(self, max_id: int | None = None) -> DataFrame:
        return self.read_batches(self.batches(max_id))

    def read_batches(
        self, batch_ids: Sequence[int], bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        folders = [self.folder / format_batch_name(batch_id) for batch_id in batch_ids]
        if self.buckets:
            bucket_dirs = {
                f"bucket={n}"
                for n in (range(self.buckets) if bucket_ids is None else bucket_ids)
            }
            folders = [
                parent / name
                for parent in folders
                for name in parent.names()
                if name in bucket_dirs
            ]
        return read_parquet(self.folder.spark, self.schema, folders)


class _MergeOnReadTable(ABC):
    """Base class for tables where each batch writes only its delta, to ``changes/``.

    Every few batches the deltas are compacted into a full snapshot in ``snapshots/``, which bounds
    the cost of a read.
    """

    def __init__(
        self, changes: AppendTable, snapshots: AppendTable, compact_every: int
    ) -> None:
        self.compact_every = compact_every
        self._changes = changes
        self._snapshots = snapshots

    @abstractmethod
    def read(
        self, version: int | None = None, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as of batch ``version``."""

    def version(self) -> int:
        """Return the latest batch ID, or -1 if no batch has been committed."""
        return max(self._changes.batches() + self._snapshots.batches(), default=-1)

    def compact(self) -> DataFrame:
        """Write the current rows as a snapshot, and return them."""
        version = self.version()
        return (
            self._snapshots.append(version, self.read())
            if version >= 0
            else self.read()
        )

    def buckets_of(self, users: DataFrame) -> set[int] | None:
        """Return the bucket IDs for the given users, or None if the table is not bucketed."""
        if not self._changes.buckets:
            return None
        return {
            n
            for (n,) in users.select(user_bucket(self._changes.buckets))
            .distinct()
            .collect()
        }

    def _add(self, batch_id: int, changes: DataFrame) -> DataFrame:
        committed_df = self._changes.append(batch_id, changes)
        if len(self._layers()[1]) >= self.compact_every:
            self.compact()
        return committed_df

    def _layers(self, version: int | None = None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the deltas after it."""
        snapshot_ids = self._snapshots.batches(version)[-1:]
        return snapshot_ids, [
            n for n in self._changes.batches(version) if n > max(snapshot_ids or [-1])
        ]

    def _all_layers(
        self, version: int | None, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        snapshot_ids, delta_ids = self._layers(version)
        base_df = self._snapshots.read_batches(snapshot_ids, bucket_ids)
        return base_df.unionByName(
            self._changes.read_batches(delta_ids, bucket_ids).select(base_df.columns)
        )


class AppendLogTable(_MergeOnReadTable):
    """An append-only table with periodic compaction."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        compact_every: int = 8,
        buckets: int | None = None,
    ) -> None:
        tables = (
            AppendTable(folder / name, schema, buckets)
            for name in ("changes", "snapshots")
        )
        super().__init__(*tables, compact_every)

    def append(self, batch_id: int, df: DataFrame) -> None:
        self._add(batch_id, df)

    def read(
        self, version: int | None = None, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        return self._all_layers(version, bucket_ids)


class UpsertTable(_MergeOnReadTable):
    """A table with one current row per key. Keys must not be null."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 8,
        buckets: int | None = None,
    ) -> None:
        changes = AppendTable(
            folder / "changes", f"{schema}, is_deleted boolean", buckets
        )
        super().__init__(
            changes, AppendTable(folder / "snapshots", schema, buckets), compact_every
        )
        self.keys = list(keys)

    def merge(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> DataFrame:
        """Atomically insert or replace ``upserts`` and delete the keys in ``deletes``.

        Keys must be unique across both inputs. Returns the upserted rows as stored.
        """
        changes = upserts.withColumn("is_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, lit(True).alias("is_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return _drop_deleted_rows(self._add(batch_id, changes))

    def read(
        self, version: int | None = None, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        snapshot_ids, delta_ids = self._layers(version)
        if snapshot_ids:
            base_df = self._snapshots.read_batches(snapshot_ids, bucket_ids)
        else:
            base_df = _drop_deleted_rows(
                self._changes.read_batches(delta_ids[:1], bucket_ids)
            )
            delta_ids = delta_ids[1:]
        if not delta_ids:
            return base_df
        changed_keys = self._changes.read_batches(delta_ids, bucket_ids).select(
            *self.keys
        )
        unchanged_df = base_df.join(changed_keys, self.keys, "left_anti")
        return _drop_deleted_rows(
            self._latest_changes(delta_ids, bucket_ids)
        ).unionByName(unchanged_df)

    def concerned(self, version: int, users: DataFrame, is_due: Column) -> DataFrame:
        """Return rows that belong to ``users`` or match ``is_due``, reading only their buckets.

        ``users`` must be distinct. ``is_due`` should compare a plain column with a literal, so that
        predicate pushdown can use Parquet statistics to skip files with no matching rows.
        """
        users = users.select("user_id")
        due_candidates = self._all_layers(version).filter(is_due).select("user_id")
        df = self.read(version, self.buckets_of(users.unionByName(due_candidates)))
        flagged_df = df.join(
            users.withColumn("_is_named", lit(True)), "user_id", "left"
        )
        return flagged_df.filter(col("_is_named") | is_due).drop("_is_named")

    def _latest_changes(
        self, batch_ids: Sequence[int], bucket_ids: Collection[int] | None
    ) -> DataFrame:
        deltas = [
            self._changes.read_batches([batch_id], bucket_ids) for batch_id in batch_ids
        ]
        if len(deltas) == 1:
            return deltas[0]
        tagged_deltas = (
            df.withColumn("_batch", lit(n)) for n, df in zip(batch_ids, deltas)
        )
        newest_first = Window.partitionBy(*self.keys).orderBy(desc("_batch"))
        return (
            reduce(DataFrame.unionByName, tagged_deltas)
            .withColumn("_age", row_number().over(newest_first))
            .filter(col("_age") == 1)
            .drop("_batch", "_age")
        )


def _drop_deleted_rows(changes: DataFrame) -> DataFrame:
    return changes.filter(~col("is_deleted")).drop("is_deleted")
