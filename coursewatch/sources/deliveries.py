"""Sources for incoming CSV files, stored either in a directory or as rows of a table.

Files are UTF-8 with an optional byte order mark and LF or CRLF line endings. A trailing CR at the
end of a file is treated as a truncated line ending. Empty lines are skipped, the first non-empty
line is the header, and multiline fields are not supported.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    concat,
    explode_outer,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sequence,
    split,
    substr,
    timestamp_micros,
    unix_micros,
    url_decode,
    when,
)

from coursewatch.operators.joins import attach, filter_by_keys
from coursewatch.sources.csv_lines import ACCEPTED, parse_header_layout, validate_lines
from coursewatch.sources.logs import LogSpec
from coursewatch.storage.scratch import materialize

FILE_SCHEMA = "file_name string, modified_at timestamp, content string"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


class Delivery(Protocol):
    """A set of uniquely named CSV files that belong to one log."""

    log: LogSpec

    def files(self) -> DataFrame:
        """List each file's ``file_name`` and ``modified_at`` without reading its content."""

    def lines(self, only: DataFrame | None = None) -> DataFrame:
        """Return the validated data lines of all files, or of the files listed in ``only``."""


def read_csv_log(source: Delivery) -> DataFrame:
    """Return the source's accepted lines with the schema of the stored log."""
    return source.lines().filter(col("verdict") == ACCEPTED).select(*source.log.columns)


@dataclass(frozen=True)
class TableCsvSource:
    """CSV files stored one per row in a table with ``FILE_SCHEMA``.

    The first ``chunk_lines`` lines of each file are parsed without a shuffle. The remaining chunks
    are repartitioned so that one very large file does not cause a straggler task. If the table has
    fewer partitions than the default parallelism, all chunks are repartitioned.
    """

    log: LogSpec
    table: DataFrame
    chunk_lines: int = 10_000

    def files(self) -> DataFrame:
        return self.table.select("file_name", "modified_at")

    def lines(self, only: DataFrame | None = None) -> DataFrame:
        files = _filter_by_files(self.table, only)
        if (
            self.table.rdd.getNumPartitions()
            < files.sparkSession.sparkContext.defaultParallelism
        ):
            chunks = self._chunks(files).repartition("file_name", "number")
        else:
            # Each line is at least two bytes. Prefer the size from file metadata to avoid a read.
            size = (
                col("file_size")
                if "file_size" in files.columns
                else octet_length("content")
            )
            large_files = files.filter(size > 2 * self.chunk_lines)
            remaining_chunks = self._chunks(large_files).filter("number > 0")
            first_chunks = self._chunks(files).filter("number = 0")
            chunks = first_chunks.unionByName(
                remaining_chunks.repartition("file_name", "number")
            )
        lines = (
            chunks.select(
                "file_name", parse_header_layout(col("header"), self.log), "chunk"
            )
            .select("file_name", "layout", explode_outer("chunk").alias("line"))
            .filter(col("line").isNotNull())
        )
        return validate_lines(lines, self.log)

    def _chunks(self, files: DataFrame) -> DataFrame:
        content = col("content")
        text = when(content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2)))
        text = replace(
            concat(text.otherwise(content), lit("\n")), lit("\r\n"), lit("\n")
        )
        chunk_starts = sequence(
            lit(2), greatest(array_size("lines"), lit(2)), lit(self.chunk_lines)
        )
        return (
            files.select(
                "file_name", array_remove(split(text, "\n"), "").alias("lines")
            )
            .select("*", posexplode(chunk_starts).alias("number", "start"))
            .select(
                "file_name",
                "number",
                get("lines", 0).alias("header"),
                F.slice("lines", col("start"), self.chunk_lines).alias("chunk"),
            )
        )


@dataclass(frozen=True)
class FolderCsvSource:
    """CSV files read from a directory or a list of paths. Spark does not list zero-byte files.

    Files of up to ``whole_file_bytes`` are read whole. Larger files are read in parallel input
    splits, and each file's header is joined to its lines.
    """

    spark: SparkSession
    log: LogSpec
    path: str | list[str]
    whole_file_bytes: int = 32 << 20

    def files(self) -> DataFrame:
        return _with_file_metadata(
            self.spark.read.format("binaryFile").load(self.path)
        ).select("file_name", "modified_at")

    def lines(self, only: DataFrame | None = None) -> DataFrame:
        # Predicates on file metadata prune files at listing time, before any data is read.
        is_in_time_range = lit(True)
        if only is not None:
            min_modified_at = only.agg(unix_micros(F.min("modified_at"))).first()[0]
            is_in_time_range = col("modified_at") >= timestamp_micros(
                lit(min_modified_at)
            )
        is_small = col("file_size") <= self.whole_file_bytes

        whole_files = _with_file_metadata(
            self.spark.read.text(self.path, wholetext=True)
        )
        small_files = whole_files.filter(is_in_time_range & is_small).withColumnRenamed(
            "value", "content"
        )
        raw_lines = _with_file_metadata(self.spark.read.text(self.path, lineSep="\n"))
        large_file_lines = self._large_file_lines(
            raw_lines.filter(is_in_time_range & ~is_small), only
        )
        return (
            TableCsvSource(self.log, small_files)
            .lines(only)
            .unionByName(large_file_lines)
        )

    def _large_file_lines(
        self, raw_lines: DataFrame, only: DataFrame | None
    ) -> DataFrame:
        lines = raw_lines.select(
            "file_name",
            "block_start",
            regexp_replace("value", r"\r\z", "").alias("line"),
        ).filter(col("line") != "")
        # Number only the rows in each file's first block, so no window spans multiple splits.
        file_window = Window.partitionBy("file_name").orderBy("position")
        first_blocks = (
            lines.filter(col("block_start") == 0)
            .withColumn("position", monotonically_increasing_id())
            .withColumn("number", row_number().over(file_window))
        )
        headers = first_blocks.filter(col("number") == 1).select(
            "file_name", parse_header_layout(col("line"), self.log)
        )
        data_lines = (
            first_blocks.filter(col("number") > 1)
            .select(*lines.columns)
            .unionByName(lines.filter(col("block_start") > 0))
        )
        layouts = materialize(_filter_by_files(headers, only))
        return validate_lines(attach(data_lines, layouts, ["file_name"]), self.log)


def watch_folder(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``file_path`` of each new file in a directory without reading its content."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    listing = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(path)
    return listing.select("_metadata.file_path")


def _with_file_metadata(df: DataFrame) -> DataFrame:
    # Spark URI-encodes the file name. Escape plus signs so they are not decoded as spaces.
    escaped_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return df.withColumns(
        {
            "file_name": url_decode(escaped_name),
            "modified_at": col("_metadata.file_modification_time"),
            "file_size": col("_metadata.file_size"),
            "block_start": col("_metadata.file_block_start"),
        }
    )


def _filter_by_files(df: DataFrame, files: DataFrame | None) -> DataFrame:
    return df if files is None else filter_by_keys(df, files.select("file_name"))
