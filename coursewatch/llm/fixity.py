"""Fixity checks for WARC file replicas using Merkle trees.

Each file has its own tree. The leaves are the SHA-256 digests of the stored records, read at the
offsets in the index so that one corrupt record cannot mask the next. A parent node hashes the
byte ranges and digests of its children, in order. Each replica is hashed once, wherever it is
stored. A comparison then starts at the roots and descends only into mismatched subtrees.
"""

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    floor,
    lit,
    lower,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from coursewatch.llm.files import open_file
from coursewatch.llm.tasks import Columns, map_groups
from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import materialize_to_parquet

FANOUT = 16
# Each task hashes the records that start within a byte range of this size, regardless of file size.
STRIPE_BYTES = 64 << 20

_READ_BYTES = 1 << 20
_NODE = ["file", "number"]


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees for one replica's files, stored as one table per level from leaves to roots.

    Each node has ``file``, ``number`` (its index in the level), ``offset``, ``length`` and ``digest``.
    """

    levels: list[DataFrame]

    @classmethod
    def build(
        cls, index_df: DataFrame, files_path: str, output: Folder
    ) -> "MerkleTrees":
        """Build the trees for the replica at ``files_path``, reusing levels already in ``output``."""
        files_path = Folder(output.spark, files_path).full_path()
        levels = [output.table("level-0", lambda: _hash_records(index_df, files_path))]
        max_node_number = levels[0].agg(F.max("number")).first()[0] or 0
        while max_node_number:
            levels.append(
                output.table(
                    f"level-{len(levels)}", lambda: _build_parent_nodes(levels[-1])
                )
            )
            max_node_number //= FANOUT
        return cls(levels)

    def roots(self) -> DataFrame:
        """Return one row per file with the root digest, which covers all of its bytes."""
        return self.levels[-1].select(
            "file", "length", lower(F.hex("digest")).alias("root")
        )

    def differences(self, other: "MerkleTrees") -> DataFrame:
        """Return the leaves that differ from ``other``, as ``primary`` and ``replica`` structs."""
        if len(self.levels) != len(other.levels):
            raise ValueError("the trees were not built from the same index")
        mismatches_df = None
        for primary_df, replica_df in zip(
            reversed(self.levels), reversed(other.levels)
        ):
            primary_df = _select_child_nodes(primary_df, mismatches_df, "primary")
            replica_df = _select_child_nodes(replica_df, mismatches_df, "replica")
            is_mismatch = ~col("primary.digest").eqNullSafe(col("replica.digest"))
            mismatches_df = materialize_to_parquet(
                primary_df.join(replica_df, _NODE, "full").filter(is_mismatch)
            )
        return mismatches_df


def audit_replicas(
    index_df: DataFrame, primary_path: str, replica_path: str, output: Folder
) -> DataFrame:
    """Return the index rows whose records differ between two replicas, with each copy's state.

    ``primary_state`` and ``replica_state`` are ``intact`` if the bytes match the indexed digest,
    and otherwise ``altered``, ``truncated`` or ``missing`` (the whole file is absent). Trailing
    bytes after a file's last record produce an extra row with length 0 and state ``extended``.
    Identical replicas or an empty index produce no rows. The trees are persisted in ``output``,
    so an interrupted audit can resume.
    """
    primary_trees = MerkleTrees.build(index_df, primary_path, output / "primary")
    replica_trees = MerkleTrees.build(index_df, replica_path, output / "replica")
    state_cols = {f"{side}_state": _state(col(side)) for side in ("primary", "replica")}
    metadata_cols = [
        c
        for c in index_df.columns
        if c not in (*_NODE, "offset", "length", "digest", *state_cols)
    ]
    entries_df = index_df.select(
        *_NODE, struct("digest", *metadata_cols).alias("entry")
    )
    return (
        primary_trees.differences(replica_trees)
        .join(entries_df, _NODE, "left")
        .withColumns(state_cols)
        .select(
            *(f"entry.{c}" for c in metadata_cols),
            *_NODE,
            "primary.offset",
            "primary.length",
            *state_cols,
        )
    )


def _hash_records(index_df: DataFrame, files_path: str) -> DataFrame:
    """Build one leaf per record, plus a sentinel leaf per file to detect trailing bytes."""
    sentinels_df = index_df.groupBy("file").agg(
        (F.max("number") + 1).alias("number"),
        F.max(col("offset") + col("length")).alias("offset"),
        lit(0).cast("long").alias("length"),
    )
    ranges_df = index_df.select(*sentinels_df.columns).unionByName(sentinels_df)
    striped_df = ranges_df.withColumn("stripe", floor(col("offset") / STRIPE_BYTES))

    def hash_stripe(stripe: pa.Table) -> Columns:
        stripe = (
            stripe.group_by([*_NODE, "offset", "length"])
            .aggregate([])
            .sort_by("offset")
        )
        byte_ranges = zip(stripe["offset"].to_pylist(), stripe["length"].to_pylist())
        try:
            source = open_file(files_path, stripe["file"][0].as_py())
        except FileNotFoundError:
            return (
                *stripe.columns,
                [None] * len(stripe),
                [hashlib.sha256().digest()] * len(stripe),
            )
        with source:
            leaves = [
                _hash_range(source, offset, max(length, 1))
                for offset, length in byte_ranges
            ]
        return *stripe.columns, *zip(*leaves)

    # Index rows are tiny compared with the bytes they reference, so Spark cannot size the partitions.
    total_bytes = index_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // STRIPE_BYTES,
        index_df.sparkSession.sparkContext.defaultParallelism,
    )
    schema = "file string, number long, offset long, length long, bytes_found long, digest binary"
    group_keys = ["file", "stripe"]
    return map_groups(
        striped_df.repartition(num_partitions, *group_keys),
        group_keys,
        hash_stripe,
        schema,
    )


def _hash_range(source: pa.NativeFile, offset: int, length: int) -> tuple[int, bytes]:
    end = min(offset + length, source.size())
    hasher = hashlib.sha256()
    for start in range(offset, end, _READ_BYTES):
        hasher.update(source.read_at(min(_READ_BYTES, end - start), start))
    return max(end - offset, 0), hasher.digest()


def _build_parent_nodes(nodes_df: DataFrame) -> DataFrame:
    child = struct(
        "number", concat_ws(":", "offset", "length", F.hex("digest")).alias("entry")
    )
    serialized_children = array_join(sort_array(collect_list(child))["entry"], ",")
    return nodes_df.groupBy("file", _parent_number().alias("number")).agg(
        F.min("offset").alias("offset"),
        F.sum("length").alias("length"),
        unhex(sha2(serialized_children, 256)).alias("digest"),
    )


def _parent_number() -> Column:
    return floor(col("number") / FANOUT)


def _select_child_nodes(
    level_df: DataFrame, mismatches_df: DataFrame | None, name: str
) -> DataFrame:
    """Select the nodes in a level whose parents are in ``mismatches_df``, or all if it is None.

    Spark broadcasts a small set of mismatches and skips the scan when the set is empty.
    """
    nodes_df = level_df.select(*_NODE, struct(*level_df.columns).alias(name))
    if mismatches_df is None:
        return nodes_df
    parents_df = mismatches_df.select("file", col("number").alias("parent"))
    children_df = nodes_df.withColumn("parent", _parent_number()).join(
        parents_df, ["file", "parent"], "left_semi"
    )
    return children_df.drop("parent")


def _state(leaf: Column) -> Column:
    return (
        when(leaf.bytes_found.isNull(), "missing")
        .when(leaf.bytes_found < leaf["length"], "truncated")
        .when(leaf.bytes_found > leaf["length"], "extended")
        .when(leaf.digest != col("entry.digest"), "altered")
        .otherwise("intact")
    )
