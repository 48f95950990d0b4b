"""Helpers for running NumPy and Arrow code over DataFrame partitions in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursewatch.llm.text import TermMatrix, is_first, lengths_to_offsets, pack_binary
from coursewatch.storage.shipping import ship_package

# Small enough for a chunk's arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 19
# With these sizes, two-level aggregation keeps each group within 64 MB for up to a million tasks.
TASKS_PER_SUBTOTAL = 1 << 10
_TALLY_BLOCK = 1 << 13

# An output batch, as one array or list per column of the declared schema.
Columns = Sequence


def chunk_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``text_bytes`` bytes of ``text``."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        chunk_starts = np.flatnonzero(is_first(byte_offsets // text_bytes))
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch[start:end]


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches, producing any number of output batches."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: (
            pa.record_batch(list(result), schema=arrow_schema)
            for result in func(batches)
        ),
        schema,
    )


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of texts, producing one output batch per chunk."""
    return map_partitions(
        rows, lambda batches: map(func, chunk_batches(batches)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(list(func(group)), schema=arrow_schema)

    return rows.groupBy(*keys).applyInArrow(apply, schema)


def aggregate_counters(
    rows: DataFrame, update: Callable[[pa.Array, np.ndarray], None], size: int
) -> np.ndarray:
    """Sum ``size`` counters over all texts; ``update`` adds a chunk to a task's counters in place.

    Executors tree-aggregate the counters block by block, first into subtotals over a bounded number
    of tasks. No task has to read a block from every other task, and only totals reach the driver.
    """
    schema = "block int, counters binary"
    n_blocks = -(-size // _TALLY_BLOCK)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(n_blocks * _TALLY_BLOCK, np.int64)
        for chunk in chunk_batches(batches):
            update(chunk["text"], counters[:size])
        if counters.any():
            yield range(n_blocks), pack_binary(
                counters, np.arange(n_blocks + 1) * _TALLY_BLOCK
            )

    def merge_counters(group: pa.Table) -> Columns:
        summed = sum(
            np.frombuffer(partial.as_buffer(), np.int64)
            for partial in group["counters"]
        )
        return group["block"][:1], [summed.tobytes()]

    subtotal_id = floor(spark_partition_id() / TASKS_PER_SUBTOTAL)
    partials_df = map_partitions(
        rows.select("text"), count_partition, schema
    ).withColumn("subtotal", subtotal_id)
    subtotals_df = map_groups(
        partials_df, ["block", "subtotal"], merge_counters, schema
    )
    totals = np.zeros((n_blocks, _TALLY_BLOCK), np.int64)
    for block, counters in map_groups(
        subtotals_df, ["block"], merge_counters, schema
    ).collect():
        totals[block] = np.frombuffer(counters, np.int64)
    return totals.ravel()[:size]


def inverse_document_frequencies(
    rows: DataFrame, count_terms: Callable[[pa.Array], TermMatrix], n_terms: int
) -> np.ndarray:
    """Compute the smoothed IDF of each term over all texts. Values are always at least 1."""

    def update_counters(texts: pa.Array, counters: np.ndarray) -> None:
        np.add.at(counters, count_terms(texts).terms, 1)
        counters[-1] += len(texts)

    counters = aggregate_counters(rows, update_counters, n_terms + 1)
    return 1 + np.log((1 + counters[-1]) / (1 + counters[:-1]))
