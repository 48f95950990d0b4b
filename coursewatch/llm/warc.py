"""Write web pages to WARC 1.1 files with one gzip member per record, and index the records."""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring_index

from coursewatch.llm.files import (
    repartition_by_file,
    open_file,
    write_content_addressed_file,
)
from coursewatch.llm.tasks import Columns, map_partitions
from coursewatch.llm.text import lengths_to_offsets
from coursewatch.storage.folders import Folder

# Records are numbered from 0 in each file. The digest is the SHA-256 of the compressed record.
INDEX_SCHEMA = (
    "file string, number long, offset long, length long, digest binary, url string"
)

_GZIP_WBITS = 31
_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 16
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class WarcArchive:
    """A folder with WARC files under ``warc/`` and their index under ``index/``."""

    folder: Folder

    @property
    def files_path(self) -> str:
        return (self.folder / "warc").path

    def write(
        self, pages: DataFrame, captured_at: datetime, file_bytes: int = 64 << 20
    ) -> DataFrame:
        """Write each row's ``html`` as a resource record, unless the archive exists. No shuffle.

        Returns the index, with each record's ``page_id``. A null ``html`` is stored as an empty
        payload and a null ``url`` as ``about:blank``. Duplicate rows each get their own record, and
        records never span files. Empty input produces an empty index.
        """
        path = (self.folder / "warc").full_path()
        date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            partition_id = TaskContext.get().partitionId()
            for file_index, entries in enumerate(
                _group_records_into_files(batches, partition_id, date, file_bytes)
            ):
                page_ids, urls, records = zip(*entries)
                name = write_content_addressed_file(
                    path,
                    f"part-{partition_id:06}-{file_index:04}",
                    ".warc.gz",
                    b"".join(records),
                )
                lengths = [len(record) for record in records]
                digests = [hashlib.sha256(record).digest() for record in records]
                location_columns = (
                    range(len(records)),
                    lengths_to_offsets(lengths)[:-1],
                    lengths,
                )
                yield [name] * len(records), *location_columns, digests, urls, page_ids

        content = coalesce("html", lit("")).cast("binary").alias("content")
        content_df = pages.select(col("page_id").cast("long"), "url", content)
        schema = f"{INDEX_SCHEMA}, page_id long"
        return self.folder.table(
            "index", lambda: map_partitions(content_df, write_partition, schema)
        )


def index_files(folder: Folder) -> DataFrame:
    """Index a folder of ``*.warc.gz`` files from any crawler, returning ``INDEX_SCHEMA`` rows.

    Each file is streamed by one task. A file that cannot be decompressed raises an error, so run
    this on an uncorrupted replica.
    """
    path = folder.full_path()
    files_df = (
        folder.spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with open_file(path, name) as source:
                rows = []
                for record_number, record in enumerate(_scan(source)):
                    rows.append((name, record_number, *record))
                    if len(rows) == _ROWS_PER_BATCH:
                        yield list(zip(*rows))
                        rows = []
                if rows:
                    yield list(zip(*rows))

    file_names_df = files_df.select(substring_index("path", "/", -1).alias("file"))
    return map_partitions(
        repartition_by_file(file_names_df), index_partition, INDEX_SCHEMA
    )


def _group_records_into_files(
    batches: Iterable[pa.RecordBatch], partition_id: int, date: str, file_bytes: int
) -> Iterator[list[tuple[int | None, str | None, bytes]]]:
    """Yield a list of (page id, URL, compressed record) tuples for each output file."""
    entries, size = [], 0
    rows = (row for batch in batches for row in zip(*batch.columns))
    for position, (page_id, url, content) in enumerate(rows):
        record = _record(
            f"{partition_id}/{position}", url.as_py(), date, content.as_py()
        )
        entries.append((page_id.as_py(), url.as_py(), record))
        size += len(record)
        if size >= file_bytes:
            yield entries
            entries, size = [], 0
    if entries:
        yield entries


def _record(place: str, url: str | None, date: str, content: bytes) -> bytes:
    target_uri = quote(url or "about:blank", safe=string.punctuation)
    digest = hashlib.sha256(content).hexdigest()
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{target_uri} {date} {digest} {place}")
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <{record_id.urn}>\r\n"
        f"WARC-Date: {date}\r\n"
        f"WARC-Target-URI: {target_uri}\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(content)}\r\n\r\n"
    )
    return zlib.compress(header.encode() + content + b"\r\n\r\n", wbits=_GZIP_WBITS)


def _scan(source: pa.NativeFile) -> Iterator[tuple[int, int, bytes, str | None]]:
    """Yield the offset, length, digest and target URI of each gzip member."""
    offset, buffer = 0, source.read(_READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        digest = hashlib.sha256()
        length = 0
        head = b""
        while not decompressor.eof:
            if not buffer:
                raise EOFError(f"the record at offset {offset} is cut off")
            head = (head + decompressor.decompress(buffer))[:_MAX_HEADER_BYTES]
            consumed = len(buffer) - len(decompressor.unused_data)
            digest.update(buffer[:consumed])
            length += consumed
            buffer = decompressor.unused_data or source.read(_READ_BYTES)
        yield offset, length, digest.digest(), _parse_target_uri(head)
        offset += length


def _parse_target_uri(head: bytes) -> str | None:
    for line in head.partition(b"\r\n\r\n")[0].decode(errors="replace").split("\r\n"):
        name, _, value = line.partition(":")
        if name.lower() == "warc-target-uri":
            return value.strip(" <>")
    return None
