"""Daily active user counts from the event stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp

from coursewatch.functions.time import epoch_to_date
from coursewatch.rules import CourseRules
from coursewatch.sources.logs import filter_valid_rows
from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import materialize
from coursewatch.storage.tables import UpsertTable
from coursewatch.streaming.job import StreamJob


class AttendanceStream(StreamJob):
    """Maintains the exact count of distinct users per day in :attr:`attendance`."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.attendance = UpsertTable(
            folder / "attendance", "day date, active_users bigint", ["day"]
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        """Deduplicate by user and day, emitting each pair in the first micro-batch that has it.

        ``dropDuplicates`` would shuffle all rows of a skewed user to one task, whereas an aggregate
        combines them map-side. The current timestamp is constant within a micro-batch, so a pair
        is new if and only if its minimum and maximum ``seen_at`` are equal.
        """
        return (
            filter_valid_rows(events)
            .withColumn("seen_at", current_timestamp())
            .groupBy("user_id", epoch_to_date().alias("day"))
            .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
            .filter("is_new")
        )

    def update(self, batch_df: DataFrame, batch_id: int, rules: CourseRules) -> None:
        new_counts = materialize(
            batch_df.groupBy("day").agg(count("*").alias("active_users"))
        )
        existing_counts = self.attendance.read(batch_id - 1).join(
            new_counts, "day", "left_semi"
        )
        by_day = existing_counts.unionByName(new_counts).groupBy("day")
        self.attendance.merge(
            batch_id, by_day.agg(F.sum("active_users").alias("active_users"))
        )
