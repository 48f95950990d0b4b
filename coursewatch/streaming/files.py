"""Streaming ingestion of CSV files."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from coursewatch.jobs.landing import LandingZone
from coursewatch.rules import CourseRules
from coursewatch.sources.deliveries import (
    FILE_SCHEMA,
    Delivery,
    FolderCsvSource,
    TableCsvSource,
)
from coursewatch.sources.logs import LOGS, LogSpec, to_common_schema
from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import materialize
from coursewatch.streaming.job import StreamJob


class FileLoadStream(StreamJob):
    """Ingests streams of event files and submission files into the :attr:`landing` zone.

    Each source is either a watched folder or a Parquet table of files. The stream carries only
    paths, and the contents are read and parsed in place. The landing zone deduplicates by file
    name, so a redelivered file is not loaded twice.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.landing = LandingZone(folder / "landing")

    def prepare(self, event_files: DataFrame, submission_files: DataFrame) -> DataFrame:
        def select_paths(log: LogSpec, files: DataFrame) -> DataFrame:
            is_table = "content" in files.columns
            path = col("_metadata.file_path" if is_table else "file_path")
            return to_common_schema(
                log, files.select(path.alias("path"), lit(is_table).alias("is_table"))
            )

        events, submissions = map(select_paths, LOGS, (event_files, submission_files))
        return events.unionByName(submissions)

    def update(self, batch_df: DataFrame, batch_id: int, rules: CourseRules) -> None:
        # The source's file limit per micro-batch bounds the size of the collected path lists.
        path_groups = (
            batch_df.groupBy("log_name", "is_table").agg(collect_set("path")).collect()
        )
        logs_by_name = {log.name: log for log in LOGS}
        if path_groups:
            self.landing.load(
                [self._open(logs_by_name[name], *args) for name, *args in path_groups]
            )

    def _open(self, log: LogSpec, is_table: bool, uris: list[str]) -> Delivery:
        # Spark reports paths as URIs but reads them as glob patterns, so decode and escape them.
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
        spark = self.folder.spark
        if not is_table:
            return FolderCsvSource(spark, log, paths)
        return TableCsvSource(
            log,
            _deduplicate_by_file_name(spark.read.schema(FILE_SCHEMA).parquet(*paths)),
        )


def _deduplicate_by_file_name(files: DataFrame) -> DataFrame:
    """Keep one row per file name, shuffling the contents of duplicated files only."""
    duplicate_names = materialize(
        files.groupBy("file_name").count().filter("count > 1")
    )
    if duplicate_names.isEmpty():
        return files
    deduped_df = files.join(duplicate_names, "file_name", "left_semi").dropDuplicates(
        ["file_name"]
    )
    return files.join(duplicate_names, "file_name", "left_anti").unionByName(
        materialize(deduped_df)
    )
