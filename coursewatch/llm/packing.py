"""Pack related documents into training sequences using lexical retrieval.

Documents are partitioned into bounded-size shards by the MinHash of their vocabulary, so similar
documents tend to be co-located. Each shard has its own BM25 index. The first document in a context
window is the seed, and its unused neighbours fill the window in order of relevance. A neighbour
that overflows the window is split and seeds the next one. Only a shard's last window is padded.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, substr, xxhash64

from coursewatch.llm.bm25 import (
    FREQUENCY_SLOTS,
    Bm25Index,
    CorpusStatistics,
    count_terms,
    hash_words,
)
from coursewatch.llm.documents import texts
from coursewatch.llm.tasks import (
    Columns,
    chunk_batches,
    map_groups,
    map_partitions,
    aggregate_counters,
)
from coursewatch.llm.text import (
    TermMatrix,
    lengths_to_offsets,
    pack_binary,
    to_utf8_buffer,
)
from coursewatch.llm.tokenizer import ENCODING_CHUNK_BYTES, DocumentEncoder

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, input_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)

_N_ROUTING_BUCKETS = 1 << 16
# Added to every row's size so that shards of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class RetrievalPacker:
    """Packs documents into sequences of at most ``window`` tokens.

    Attributes:
        tokenizer_path: Path to a tokenizer file in the ``tokenizers`` library's format.
        end_id: End-of-document token id, also used for padding.
        shard_bytes: Approximate bytes of text per BM25 index, which determines task memory usage.
        query_terms: Number of terms from the seed document used in its query.
    """

    tokenizer_path: str
    end_id: int
    window: int = 1024
    shard_bytes: int = 8 << 20
    query_terms: int = 32

    def pack(self, docs_df: DataFrame) -> DataFrame:
        """Return one ``SEQUENCE_SCHEMA`` row per sequence, with each token in exactly one piece.

        ``input_ids`` holds little-endian unsigned 32-bit integers. It is padded to ``window``
        unless its length is a power of two, which kernels accept without padding. A piece's
        ``start`` is relative to its document and its ``offset`` is relative to the sequence.

        A null or empty text is encoded as just ``end_id``, and a long text spans as many windows
        as needed. Duplicate rows and null ids are packed like any other row. Ties are broken by
        the lower ``doc_id``, so the output for distinct rows does not depend on the input
        partitioning. Empty input produces no sequences.
        """
        spark = docs_df.sparkSession
        texts_df = texts(docs_df)
        encoder = DocumentEncoder.from_file(spark, self.tokenizer_path, self.end_id)
        broadcast_stats, broadcast_bucket_bytes = map(
            spark.sparkContext.broadcast, _compute_corpus_statistics(texts_df)
        )

        def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            # Buckets occupy consecutive byte ranges and each row gets a pseudorandom position in
            # its bucket, so a bucket skewed by duplicates is split evenly across shards.
            bucket_bytes = broadcast_bucket_bytes.value
            bucket_offsets = lengths_to_offsets(broadcast_bucket_bytes.value)
            hash_counts = Counter()
            for chunk in chunk_batches(batches):
                buckets = _assign_routing_buckets(*hash_words(chunk["text"]))
                positions = (
                    bucket_offsets[buckets]
                    + _salt_duplicate_rows(chunk["draw"], hash_counts)
                    % bucket_bytes[buckets]
                )
                yield positions // self.shard_bytes, chunk["doc_id"], chunk["text"]

        def pack_shard(shard: pa.Table) -> Columns:
            return self._pack_shard(shard, encoder, broadcast_stats.value)

        hashed_df = texts_df.withColumn("draw", xxhash64("doc_id", "text"))
        sharded_df = map_partitions(
            hashed_df, assign_shards, "shard long, doc_id long, text string"
        )
        return map_groups(sharded_df, ["shard"], pack_shard, SEQUENCE_SCHEMA)

    def _pack_shard(
        self, shard: pa.Table, encoder: DocumentEncoder, statistics: CorpusStatistics
    ) -> Columns:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encoded_docs = []
        for chunk in chunk_batches(shard.to_batches(), ENCODING_CHUNK_BYTES):
            token_ids, offsets = encoder.encode(chunk["text"])
            encoded_docs += np.split(token_ids, offsets[1:-1])
        term_counts = (
            count_terms(*hash_words(chunk["text"]))
            for chunk in chunk_batches(shard.to_batches())
        )
        doc_lengths = [len(token_ids) for token_ids in encoded_docs]
        order = self._fill_order(
            Bm25Index(TermMatrix.stack(term_counts), statistics), doc_lengths
        )
        doc_ids = shard["doc_id"].combine_chunks().take(order)
        return self._cut(
            shard["shard"][0].as_py(), doc_ids, [encoded_docs[row] for row in order]
        )

    def _fill_order(self, index: Bm25Index, doc_lengths: list[int]) -> list[int]:
        """Return the row indices of a shard's documents in packing order."""
        is_unused = np.ones(len(doc_lengths), bool)
        fallback_rows = (row for row in range(len(doc_lengths)) if is_unused[row])
        order, remaining_tokens = [], 0
        while len(order) < len(doc_lengths):
            neighbours = (
                index.neighbours(order[-1], is_unused, self.query_terms).tolist()
                if remaining_tokens
                else []
            )
            for row in neighbours or [next(fallback_rows)]:
                order.append(row)
                is_unused[row] = False
                remaining_tokens -= doc_lengths[row]
                if remaining_tokens <= 0:
                    break
            remaining_tokens %= self.window
        return order

    def _cut(
        self, shard_id: int, doc_ids: pa.Array, encoded_docs: list[np.ndarray]
    ) -> Columns:
        doc_offsets = lengths_to_offsets([len(token_ids) for token_ids in encoded_docs])
        total_tokens = int(doc_offsets[-1])
        sequence_offsets = np.append(
            np.arange(0, total_tokens, self.window), total_tokens
        )
        piece_offsets = np.union1d(doc_offsets, sequence_offsets)
        doc_indices = doc_offsets.searchsorted(piece_offsets[:-1], "right") - 1
        pieces = pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "length": np.diff(piece_offsets),
                "doc_tokens": np.diff(doc_offsets)[doc_indices],
                "offset": piece_offsets[:-1] % self.window,
            }
        )
        pad_length = (
            0
            if (total_tokens % self.window).bit_count() <= 1
            else -total_tokens % self.window
        )
        token_ids = np.concatenate(
            [*encoded_docs, np.full(pad_length, self.end_id, "<u4")]
        )
        return (
            (shard_id << 32) + np.arange(len(sequence_offsets) - 1),
            np.diff(sequence_offsets),
            pack_binary(token_ids, np.append(sequence_offsets[:-1], len(token_ids))),
            pa.ListArray.from_arrays(
                piece_offsets.searchsorted(sequence_offsets), pieces.to_struct_array()
            ),
        )


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Return one row per piece, with its token ``ids`` sliced from the sequence and their CRC-32."""
    token_ids = substr("input_ids", col("offset") * 4 + 1, col("length") * 4)
    return sequences_df.select("sequence_id", "input_ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        token_ids.alias("ids"),
    )


def _compute_corpus_statistics(
    texts_df: DataFrame,
) -> tuple[CorpusStatistics, np.ndarray]:
    """Compute BM25 statistics and bytes per routing bucket in one pass. Both are fixed-size."""
    split_indices = [2, 2 + _N_ROUTING_BUCKETS]

    def update_counters(chunk: pa.Array, counters: np.ndarray) -> None:
        totals, bucket_bytes, doc_frequencies = np.split(counters, split_indices)
        hashes, offsets = hash_words(chunk)
        totals += [len(chunk), len(hashes)]
        np.add.at(
            bucket_bytes,
            _assign_routing_buckets(hashes, offsets),
            np.diff(to_utf8_buffer(chunk)[1]) + _ROW_OVERHEAD_BYTES,
        )
        np.add.at(
            doc_frequencies, count_terms(hashes, offsets).terms % FREQUENCY_SLOTS, 1
        )

    totals, bucket_bytes, doc_frequencies = np.split(
        aggregate_counters(
            texts_df, update_counters, split_indices[-1] + FREQUENCY_SLOTS
        ),
        split_indices,
    )
    return CorpusStatistics(*totals.tolist(), doc_frequencies), bucket_bytes


def _assign_routing_buckets(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Assign each text to a bucket by the MinHash of its words.

    The probability that two texts share a bucket is at least the Jaccard similarity of their words.
    """
    buckets = np.zeros(len(offsets) - 1, np.int64)
    has_words = np.diff(offsets) > 0
    buckets[has_words] = (
        np.minimum.reduceat(hashes, offsets[:-1][has_words]) % _N_ROUTING_BUCKETS
    )
    return buckets


def _salt_duplicate_rows(row_hashes: pa.Array, hash_counts: Counter) -> np.ndarray:
    """Salt duplicate row hashes within a partition to spread them out, regardless of row order."""
    partition_id = TaskContext.get().partitionId()
    salted_hashes = []
    for row_hash in row_hashes.to_pylist():
        salted_hashes.append(
            hash((row_hash, partition_id, hash_counts[row_hash]))
            if hash_counts[row_hash]
            else row_hash
        )
        hash_counts[row_hash] += 1
    return np.array(salted_hashes)
