"""Exactly-once ingestion of CSV files into typed tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from coursewatch.functions.measures import floor_div
from coursewatch.operators.attendance import add_date_columns
from coursewatch.operators.ordering import Ordering
from coursewatch.session import run_concurrently
from coursewatch.sources.csv_lines import ACCEPTED
from coursewatch.sources.deliveries import Delivery
from coursewatch.sources.logs import EVENTS, SUBMISSIONS, LogSpec, to_common_schema
from coursewatch.storage.folders import Folder, read_parquet, write_partitioned
from coursewatch.storage.scratch import materialize
from coursewatch.storage.tables import format_batch_name, list_committed_batches

_LEDGER_SCHEMA = "log_name string, file_name string, modified_at timestamp"
_QUARANTINE_SCHEMA = "file_name string, verdict string, line string"


@dataclass(frozen=True)
class LandingZone:
    """Storage for the rows of all ingested files, in batches numbered from 1.

    Each batch is committed atomically, so its rows and its file manifest are always consistent::

        batch=1/files/                      manifest of the files in the batch
        batch=1/events/shelf=accepted/      typed rows with their UTC timestamp and date
        batch=1/events/shelf=quarantine/    rejected lines with their source file and reason
        batch=1/submissions/...
    """

    folder: Folder

    def load(self, deliveries: Sequence[Delivery], batches: int = 1) -> "LandingZone":
        """Load new files, oldest first, split evenly into ``batches`` batches.

        Files already loaded are skipped by name. Accepts at most one source per log.
        """
        source_files = reduce(
            DataFrame.unionByName,
            (to_common_schema(d.log, d.files()) for d in deliveries),
        )
        pending = source_files.join(
            self.files(), ["log_name", "file_name"], "left_anti"
        )
        pending = materialize(_assign_file_batches(pending, batches))
        part_ids = sorted(
            row.part for row in pending.select("part").distinct().collect()
        )
        for batch_id, part_id in enumerate(
            part_ids, start=max(self.batches(), default=0) + 1
        ):
            files = pending.filter(col("part") == part_id).drop("part")
            self.folder.publish(
                format_batch_name(batch_id), partial(_write_batch, deliveries, files)
            )
        return self

    def batches(self) -> list[int]:
        return list_committed_batches(self.folder)

    def files(self) -> DataFrame:
        """Return the manifest of loaded files."""
        return self._read("files", _LEDGER_SCHEMA)

    def accepted(self, log: LogSpec, batches: Sequence[int] | None = None) -> DataFrame:
        """Return a log's typed rows, optionally limited to the given batches."""
        schema = f"file_name string, {log.schema}, date timestamp_ntz, day date"
        return self._read(f"{log.name}/shelf=accepted", schema, batches)

    def logs(self, batches: Sequence[int] | None = None) -> tuple[DataFrame, DataFrame]:
        """Return the accepted events and submissions, with the schemas of the stored logs."""
        return (
            self.accepted(EVENTS, batches).select(*EVENTS.columns),
            self.accepted(SUBMISSIONS, batches).select(*SUBMISSIONS.columns),
        )

    def quarantine(self, log: LogSpec) -> DataFrame:
        """Return a log's rejected lines as raw text."""
        return self._read(f"{log.name}/shelf=quarantine", _QUARANTINE_SCHEMA)

    def _read(
        self, subpath: str, schema: str, batches: Sequence[int] | None = None
    ) -> DataFrame:
        batch_ids = self.batches() if batches is None else batches
        folders = (
            self.folder / format_batch_name(batch_id) / subpath
            for batch_id in batch_ids
        )
        return read_parquet(
            self.folder.spark, schema, [f for f in folders if f.exists()]
        )


def snapshot_input_files(output: Folder, *deliveries: Delivery) -> LandingZone:
    """Snapshot a run's input so that a resumed run ignores files that arrived in the meantime."""
    landing = LandingZone(output / "landing")
    return landing if landing.batches() else landing.load(deliveries)


def _assign_file_batches(files: DataFrame, num_batches: int) -> DataFrame:
    """Add a ``part`` column that splits the files evenly into batches in arrival order."""
    if num_batches == 1:
        return files.withColumn("part", lit(0))
    arrival_order = Ordering(["modified_at", "log_name", "file_name"])
    part_id = floor_div((col("turn") - 1) * num_batches, col("turn_total")).alias(
        "part"
    )
    return arrival_order.numbered(arrival_order.slice(files), "turn").select(
        *files.columns, part_id
    )


def _write_batch(deliveries: Sequence[Delivery], files: DataFrame, path: str) -> None:
    writers = {"files": files.write.parquet}
    for source in deliveries:
        lines = source.lines(only=files.filter(col("log_name") == source.log.name))
        writers[source.log.name] = partial(
            write_partitioned, _tag_output_partition(lines), "shelf"
        )
    run_concurrently(
        files.sparkSession, lambda name: writers[name](f"{path}/{name}"), writers
    )


def _tag_output_partition(lines: DataFrame) -> DataFrame:
    """Add the ``shelf`` partition column so accepted and rejected lines are written in one pass.

    Only rejected lines keep their raw text.
    """
    is_accepted = col("verdict") == ACCEPTED
    return add_date_columns(lines).withColumns(
        {
            "shelf": when(is_accepted, "accepted").otherwise("quarantine"),
            "line": when(~is_accepted, col("line")),
        }
    )
