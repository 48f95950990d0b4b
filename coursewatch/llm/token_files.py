"""Tokenized documents stored as Arrow IPC stream files of fixed-length sequences.

Token ids are concatenated in ``doc_id`` order and packed into rows. Each record batch has

- ``input_ids``: a fixed-size list of unsigned ids, 16 bits wide if the vocabulary allows it;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``documents``: the id, offset and length of each document that starts in the row.

Files are uncompressed and fixed-size lists have no offsets, so a trainer can memory-map a file and
read any row without copying. Only files listed in the Parquet manifest are part of the dataset.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from coursewatch.llm.documents import texts
from coursewatch.llm.files import (
    repartition_by_file,
    open_file,
    write_content_addressed_file,
)
from coursewatch.llm.tasks import Columns, chunk_batches, map_partitions
from coursewatch.llm.text import lengths_to_offsets, pack_binary
from coursewatch.llm.tokenizer import ENCODING_CHUNK_BYTES, DocumentEncoder
from coursewatch.operators.ordering import Ordering
from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import materialize_to_parquet

_DOCUMENTS_PER_BATCH = 512


@dataclass(frozen=True)
class TokenFileLayout:
    """File layout settings. A file rolls over after the document that reaches ``file_tokens``."""

    sequence_length: int = 2048
    batch_sequences: int = 1024
    file_tokens: int = 1 << 24
    pad_id: int = 0


class SequenceFile:
    """A random-access reader for one token file, usable from a data loader without Spark."""

    def __init__(self, folder: str, name: str) -> None:
        with open_file(folder, name) as source:
            self.table = pa.ipc.open_stream(source).read_all()
        self.sequence_length = self.table.schema.field("input_ids").type.list_size

    def __len__(self) -> int:
        return self.table.num_rows

    def __getitem__(self, row: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        ids, mask = (
            self.table[name][row].values for name in ("input_ids", "attention_mask")
        )
        return ids.to_numpy(zero_copy_only=True), mask

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of documents as ``doc_id`` values, offsets in the file and token ids."""
        doc_metadata = self.table["documents"].combine_chunks()
        doc_ids, offsets, lengths = doc_metadata.flatten().flatten()
        rows = pc.list_parent_indices(doc_metadata).to_numpy()
        starts = rows * self.sequence_length + offsets.to_numpy()
        bounds = np.append(starts, starts[-1] + lengths[-1].as_py())
        ids = pc.list_flatten(self.table["input_ids"])
        for batch_start in range(0, len(starts), _DOCUMENTS_PER_BATCH):
            batch_bounds = bounds[batch_start : batch_start + _DOCUMENTS_PER_BATCH + 1]
            yield doc_ids.slice(batch_start, len(batch_bounds) - 1), batch_bounds, ids[
                batch_bounds[0] : batch_bounds[-1]
            ].to_numpy()


@dataclass(frozen=True)
class TokenFiles:
    """A folder with stream files under ``sequences/`` and their manifest under ``manifest/``."""

    folder: Folder

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        layout: TokenFileLayout = TokenFileLayout(),
    ) -> "TokenFiles":
        """Tokenize each text in full, append ``end_id`` and write the files, unless they exist.

        A null or empty text is encoded as just ``end_id``, and a long one spans as many sequences
        as needed. Null ``doc_id`` values sort first. Rows with a duplicate ``doc_id`` are all
        written, ordered by a hash of their text. Empty input produces an empty manifest.
        """
        encoder = DocumentEncoder.from_file(docs.sparkSession, tokenizer_path, end_id)
        self.folder.table(
            "manifest", lambda: _write_files(docs, encoder, self._files(), layout)
        )
        return self

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per ``file``.

        The other columns are ``first_token``, ``n_tokens``, ``first_sequence`` and ``n_sequences``.
        """
        return self.folder.spark.read.parquet((self.folder / "manifest").path)

    def documents(self) -> DataFrame:
        """Read the files back as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``start`` is the document's global token offset, excluding padding. ``ids`` holds
        little-endian unsigned 32-bit integers, including the end id.
        """
        folder = self._files()

        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                for doc_ids, bounds, ids in SequenceFile(
                    folder, entry["file"]
                ).documents():
                    packed_ids = pack_binary(ids.astype("<u4"), bounds - bounds[0])
                    yield doc_ids, entry["first_token"] + bounds[:-1], np.diff(
                        bounds
                    ), packed_ids

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_partitions(
            repartition_by_file(self.manifest()), read_partition, schema
        )

    def sequence(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and mask, given its zero-based index across all files."""
        row = (lit(index) - col("first_sequence")).alias("row")
        entry_df = (
            self.manifest()
            .filter(row.between(0, col("n_sequences") - 1))
            .select("file", row)
        )
        for name, position in entry_df.take(1):
            return SequenceFile(self._files(), name)[position]
        raise IndexError(f"there is no sequence {index}")

    def _files(self) -> str:
        return (self.folder / "sequences").full_path()


def _write_files(
    docs: DataFrame, encoder: DocumentEncoder, path: str, layout: TokenFileLayout
) -> DataFrame:
    """Write the token files and return their manifest.

    Each task writes one ``doc_id`` range. Only the file sizes are aggregated across tasks.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        for file_index, (doc_ids, ids) in enumerate(
            _group_documents_into_files(batches, encoder, layout)
        ):
            table = _build_sequence_table(doc_ids, ids, layout)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as writer:
                writer.write_table(table, layout.batch_sequences)
            name = write_content_addressed_file(
                path,
                f"part-{partition_id:06}-{file_index:04}",
                ".arrows",
                sink.getvalue(),
            )
            yield [partition_id], [file_index], [name], [sum(map(len, ids))], [
                table.num_rows
            ]

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        texts(docs).repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )
    schema = "part int, number int, file string, n_tokens long, n_sequences long"
    file_order = Ordering(["part", "number"])
    files_df = file_order.slice(
        materialize_to_parquet(map_partitions(sorted_df, write_partition, schema))
    )
    cumulative_df = file_order.running_sums(
        files_df, tokens=col("n_tokens"), sequences=col("n_sequences")
    )
    return cumulative_df.select(
        "file",
        (col("tokens") - col("n_tokens")).alias("first_token"),
        "n_tokens",
        (col("sequences") - col("n_sequences")).alias("first_sequence"),
        "n_sequences",
    )


def _group_documents_into_files(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, layout: TokenFileLayout
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Tokenize documents and yield the ``doc_id`` values and token ids for each output file."""
    doc_ids, encoded_docs, n_tokens = [], [], 0
    for chunk in chunk_batches(batches, ENCODING_CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        for doc_id, doc_tokens in zip(
            chunk["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            doc_ids.append(doc_id)
            encoded_docs.append(doc_tokens)
            n_tokens += len(doc_tokens)
            if n_tokens >= layout.file_tokens:
                yield doc_ids, encoded_docs
                doc_ids, encoded_docs, n_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, encoded_docs


def _build_sequence_table(
    doc_ids: list[int | None], encoded_docs: list[np.ndarray], layout: TokenFileLayout
) -> pa.Table:
    seq_len = layout.sequence_length
    offsets = lengths_to_offsets([len(ids) for ids in encoded_docs])
    ids = np.concatenate(
        [
            *encoded_docs,
            np.full(-offsets[-1] % seq_len, layout.pad_id, encoded_docs[0].dtype),
        ]
    )
    mask = np.ones(len(ids), bool)
    mask[offsets[-1] :] = False
    documents = pa.StructArray.from_arrays(
        [pa.array(doc_ids, pa.int64()), offsets[:-1] % seq_len, np.diff(offsets)],
        ["doc_id", "offset", "n_tokens"],
    )
    list_offsets = offsets[:-1].searchsorted(np.arange(0, len(ids) + 1, seq_len))
    return pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, seq_len),
            "documents": pa.ListArray.from_arrays(list_offsets, documents),
        }
    )
