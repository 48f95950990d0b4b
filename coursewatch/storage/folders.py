"""Output directories with atomically published entries.

Each entry is written to a hidden staging path and renamed on completion. Like streaming
checkpoints, this requires a file system with atomic renames. Published entries are immutable,
which makes every job resumable: a rerun on the same directory writes only the missing entries.
"""

import logging
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from coursewatch.session import run_concurrently
from coursewatch.storage.scratch import new_scratch_path, resolve_hadoop_path

logger = logging.getLogger(__name__)

# A task with more distinct partition values than this falls back to sorting its remaining rows.
_MIN_CONCURRENT_WRITERS = 16
_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_ORIGINAL_WRITER_LIMITS: dict[str, str | None] = {}
_ACTIVE_WRITES: Counter[str] = Counter()
_ACTIVE_WRITES_LOCK = threading.Lock()


@dataclass(frozen=True)
class Folder:
    """A directory on any file system accessible to Spark. Supports one writer at a time."""

    spark: SparkSession
    path: str

    @classmethod
    def for_run(cls, spark: SparkSession, path: str | None) -> "Folder":
        """Return the given output directory, or a new one in the cluster's shared scratch space."""
        return cls(spark, path or new_scratch_path(spark, "run"))

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def full_path(self) -> str:
        """Return the path qualified with Spark's default file system and working directory."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Return the entry's path, first creating it atomically with ``write_fn`` if missing."""
        entry = self / name
        if not entry.exists():
            staging = self / f"_draft-{uuid.uuid4().hex}"
            write_fn(staging.path)
            file_system, staging_path = staging._hadoop()
            if entry.exists() or not file_system.rename(
                staging_path, entry._hadoop()[1]
            ):
                raise OSError(
                    f"could not publish {entry.path}; is another run writing there?"
                )
            logger.info("Published %s", entry.path)
        return entry.path

    def table(self, name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        """Read the named Parquet table, building and writing it first if it is missing."""
        return self.spark.read.parquet(
            self.publish(name, lambda path: builder().write.parquet(path))
        )

    def tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Read several independent tables, building any missing ones concurrently."""
        dfs = run_concurrently(
            self.spark, lambda name: self.table(name, builders[name]), builders
        )
        return dict(zip(builders, dfs))

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file from the driver and return its fully qualified path."""
        file_system, path = (self / name)._hadoop()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content)
        return file_system.makeQualified(path).toUri().toString()

    def _hadoop(self):
        return resolve_hadoop_path(self.spark, self.path)


def read_parquet(
    spark: SparkSession, schema: str, folders: Sequence[Folder]
) -> DataFrame:
    """Read Parquet directories with an explicit schema, or return an empty DataFrame if none."""
    if folders:
        return spark.read.schema(schema).parquet(*(folder.path for folder in folders))
    fields = StructType.fromDDL(schema)
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )


def write_partitioned(rows: DataFrame, column: str, path: str) -> None:
    """Write Parquet partitioned by a low-cardinality column in a single pass.

    Each task keeps one file open per partition value. By default, Spark would first sort each
    task's output by the column, which needs many times more memory than the compressed input.
    """
    with _increase_writer_limit(rows.sparkSession):
        rows.write.partitionBy(column).parquet(path)


@contextmanager
def _increase_writer_limit(spark: SparkSession) -> Iterator[None]:
    """Raise the session's concurrent writer limit if needed; restore it after the last write."""
    session_id = spark._jsparkSession.sessionUUID()
    with _ACTIVE_WRITES_LOCK:
        if session_id not in _ACTIVE_WRITES:
            original_limit = _ORIGINAL_WRITER_LIMITS[session_id] = spark.conf.get(
                _CONCURRENT_WRITERS_KEY, None
            )
            spark.conf.set(
                _CONCURRENT_WRITERS_KEY,
                max(int(original_limit or 0), _MIN_CONCURRENT_WRITERS),
            )
        _ACTIVE_WRITES[session_id] += 1
    try:
        yield
    finally:
        with _ACTIVE_WRITES_LOCK:
            _ACTIVE_WRITES[session_id] -= 1
            if not _ACTIVE_WRITES[session_id]:
                del _ACTIVE_WRITES[session_id]
                original_limit = _ORIGINAL_WRITER_LIMITS.pop(session_id)
                if original_limit is None:
                    spark.conf.unset(_CONCURRENT_WRITERS_KEY)
                else:
                    spark.conf.set(_CONCURRENT_WRITERS_KEY, original_limit)
