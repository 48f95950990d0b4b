"""Per-user summary built from the event and submission streams."""

from pyspark.sql import DataFrame

from coursewatch.operators.summary import (
    SUMMARY_SCHEMA,
    compute_summary_changes,
    user_tallies,
)
from coursewatch.rules import CourseRules
from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import materialize
from coursewatch.storage.tables import UpsertTable
from coursewatch.streaming.job import StreamJob


class SummaryStream(StreamJob):
    """Maintains each user's lifetime summary and outcome flags in :attr:`summary`.

    Running totals are kept in Spark's streaming aggregation state. A micro-batch upserts only the
    users it contains and those who have since exceeded the idle threshold.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.summary = UpsertTable(folder / "user_summary", SUMMARY_SCHEMA, ["user_id"])

    def prepare(self, events: DataFrame, submissions: DataFrame) -> DataFrame:
        return user_tallies(events, submissions)

    def update(self, batch_df: DataFrame, batch_id: int, rules: CourseRules) -> None:
        changes = compute_summary_changes(
            self.summary.read(batch_id - 1), materialize(batch_df), rules
        )
        self.summary.merge(batch_id, changes)
