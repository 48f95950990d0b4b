"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item fully contained in a long document has a very low Jaccard similarity with it, so no
single signature length suits all pairs. As in LSH Ensemble (Zhu et al., 2016), documents and items
are partitioned by shingle count, and the signature length for each pair of partitions is derived
from their size bounds. Signatures are one-permutation MinHashes (Li et al., 2012): the hash range
is split into bins and each bin keeps its minimum, so the cost is independent of signature length.
A document and an item that collide in any bin form a candidate pair, which is verified exactly.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from coursewatch.llm.documents import ROW_KEY_TYPE, row_key, text, without_rows
from coursewatch.llm.tasks import Columns, chunk_batches, map_partitions
from coursewatch.llm.text import (
    IS_ALPHANUMERIC_BYTE,
    SortedHashes,
    Words,
    is_first,
    top_bits,
)
from coursewatch.storage.scratch import materialize_to_parquet

_MATCH_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, item_id long, n_shared long, item_shingles long"
)
# Fixed per-item overhead, so that blocks of very short items are also bounded in size.
_BYTES_PER_ITEM = 64


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds documents that contain at least ``percent`` of a benchmark item's shingles.

    Case and ASCII punctuation are ignored. An item shorter than one shingle matches only a document
    that consists of exactly the same words, and an item without words matches nothing.

    Attributes:
        width: Number of words per shingle.
        miss_rate: False negative probability for a pair right at the threshold.
        block_bytes: Approximate text size of the blocks in which the benchmark is indexed and
            broadcast. Each block requires one scan of the documents, which are never shuffled.
    """

    width: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "need width >= 1, 0 < percent <= 100 and 0 < miss_rate < 1"
            )

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per (document, item) match; ``benchmark`` has ``item_id`` and ``text``.

        The columns are ``doc_id``, ``item_id``, ``n_shared``, ``item_shingles``, their ratio
        ``containment``, and the document's ``row_key``. Null and empty texts never match, long
        texts are not truncated, and null IDs are preserved. Duplicate documents are each reported,
        while items are deduplicated. The result is empty if either input is empty.
        """
        items = benchmark.select(col("item_id").cast("long"), text()).distinct()
        total_bytes = (
            items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 0
        )
        num_blocks = 1 + total_bytes // self.block_bytes
        block_id = pmod(xxhash64("item_id", "text"), num_blocks)
        match_dfs = (
            self._search(docs, items.filter(block_id == i).toArrow())
            for i in range(num_blocks)
        )
        return reduce(DataFrame.unionByName, match_dfs).select(
            "row_key.doc_id",
            "item_id",
            "n_shared",
            "item_shingles",
            (col("n_shared") / col("item_shingles")).alias("containment"),
            "row_key",
        )

    def decontaminate(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Remove documents that contain a benchmark item, preserving all columns."""
        return without_rows(docs, self.leaks(docs, benchmark))

    def signature_bits(self, doc_partition: int, item_partition: int) -> int:
        """Return log2 of the bin count needed for the partitions' largest document and smallest item.

        Partition ``p`` holds sets of ``2 ** (p - 1)`` to ``2 ** p - 1`` shingles. A pair is missed
        if every shared shingle falls in a bin that also holds a smaller hash from either set.
        """
        max_union = 2**doc_partition + 2**item_partition
        min_shared = math.ceil(2 ** (item_partition - 1) * self.percent / 100)
        for bits in count(item_partition + 1):
            load_factor = max_union / 2**bits
            if (
                1 + math.expm1(-load_factor) / load_factor
            ) ** min_shared <= self.miss_rate or bits == 63:
                return bits

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        return Words.of(pc.utf8_lower(texts), IS_ALPHANUMERIC_BYTE).shingle_sets(
            self.width
        )

    def _search(self, docs: DataFrame, items: pa.Table) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(_ItemIndex(items, self))

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in chunk_batches(batches):
                if matches := list(
                    index.value.matches(self.shingle_sets(chunk["text"]))
                ):
                    row_indices, *columns = map(list, zip(*matches))
                    yield chunk["row_key"].take(row_indices), *columns

        match_df = materialize_to_parquet(
            map_partitions(
                docs.select(row_key(), text()), search_partition, _MATCH_SCHEMA
            )
        )
        index.unpersist()
        return match_df


class _Partition:
    """A size partition, stored as the concatenation of its sets' sorted shingle hashes."""

    def __init__(self, shingle_sets: Sequence[np.ndarray], set_ids: list[int]) -> None:
        self._hashes = np.concatenate([shingle_sets[set_id] for set_id in set_ids])
        self._owners = np.repeat(
            set_ids, [len(shingle_sets[set_id]) for set_id in set_ids]
        )

    @classmethod
    def by_size(cls, shingle_sets: Sequence[np.ndarray]) -> dict[int, "_Partition"]:
        ids_by_partition = defaultdict(list)
        for set_id, shingles in enumerate(shingle_sets):
            ids_by_partition[len(shingles).bit_length()].append(set_id)
        return {
            p: cls(shingle_sets, ids_by_partition[p]) for p in ids_by_partition if p
        }

    def signatures(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum hash in each non-empty bin of each set, and the matching set IDs."""
        is_minimum = is_first(top_bits(self._hashes, bits)) | is_first(self._owners)
        return self._hashes[is_minimum], self._owners[is_minimum]


class _ItemIndex:
    """Index over a block of benchmark items, with one MinHash lookup table per size partition.

    A bin's minimum is also the minimum of one of its halves. An item's longest signature therefore
    contains all its shorter ones, so a single table works for documents of any size.
    """

    _LARGEST_DOCUMENT_PARTITION = 31

    def __init__(self, items: pa.Table, search: ContainmentSearch) -> None:
        self._search = search
        self._item_ids = items["item_id"].to_pylist()
        text_chunks = (chunk["text"] for chunk in chunk_batches(items.to_batches()))
        self._sets = [
            shingles for texts in text_chunks for shingles in search.shingle_sets(texts)
        ]
        self._tables = {}
        for partition_id, partition in _Partition.by_size(self._sets).items():
            bits = search.signature_bits(self._LARGEST_DOCUMENT_PARTITION, partition_id)
            min_hashes, item_indices = partition.signatures(bits)
            order = np.argsort(min_hashes)
            self._tables[partition_id] = (
                SortedHashes(min_hashes[order]),
                item_indices[order],
            )

    def matches(
        self, doc_sets: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (document index, item ID, shared shingles, item shingles) per verified match."""
        for doc_index, item_index in self._candidates(doc_sets):
            doc_set = doc_sets[doc_index]
            item_set = self._sets[item_index]
            n_shared = int(
                np.sum(
                    doc_set.take(doc_set.searchsorted(item_set), mode="clip")
                    == item_set
                )
            )
            if 100 * n_shared >= self._search.percent * len(item_set):
                yield doc_index, self._item_ids[item_index], n_shared, len(item_set)

    def _candidates(self, doc_sets: Sequence[np.ndarray]) -> Iterator[tuple[int, int]]:
        for doc_partition_id, partition in _Partition.by_size(doc_sets).items():
            for item_partition_id, (table, item_indices) in self._tables.items():
                if 100 * 2**doc_partition_id < self._search.percent * 2 ** (
                    item_partition_id - 1
                ):
                    continue
                min_hashes, doc_indices = partition.signatures(
                    self._search.signature_bits(doc_partition_id, item_partition_id)
                )
                probes, hits = table.find(min_hashes)
                pairs = np.unique(
                    doc_indices[probes] * len(self._sets) + item_indices[hits]
                )
                yield from (divmod(pair, len(self._sets)) for pair in pairs.tolist())
