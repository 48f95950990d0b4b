"""Base class for streaming jobs: output folder, clock and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.storage.folders import Folder

# State is never evicted, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in a dedicated folder.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Table writes
    are idempotent per batch ID, which gives exactly-once semantics.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @abstractmethod
    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`update`."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int, rules: CourseRules) -> None:
        """Apply one micro-batch to the tables, as of ``rules.now``."""

    def start(
        self,
        *sources: DataFrame,
        rules: CourseRules = DEFAULT_RULES,
        clock: Callable[[], float] | None = None,
        every: str | None = "1 hour",
    ) -> StreamingQuery:
        """Start or resume the stream.

        Args:
            sources: The streaming inputs to :meth:`prepare`.
            rules: ``now`` may advance between restarts, but the thresholds must not change.
            clock: Supplies ``now`` for each micro-batch, for example ``time.time``. Expired
                deadlines are handled in the next micro-batch.
            every: The trigger interval, or None to process all available data and stop.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.update(
                batch_df, batch_id, replace(rules, now=int(clock())) if clock else rules
            )

        writer = (
            self.prepare(*sources)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(process_batch)
        )
        with _apply_state_store_defaults(self.folder.spark):
            return writer.start()

    def catch_up(self, *sources: DataFrame, rules: CourseRules = DEFAULT_RULES) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*sources, rules=rules, every=None).awaitTermination()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for unset state store configs, which a query copies on start."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
