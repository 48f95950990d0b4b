"""Schemas and row validation for the event and submission logs.

Neither log has a primary key. All columns are nullable, rows arrive out of order, and duplicate
rows are counted rather than deduplicated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when


@dataclass(frozen=True)
class LogSpec:
    """Specification of a log of user activity on course steps, timestamped in epoch seconds.

    Attributes:
        name: The log name used in reports and directory paths.
        kind: The name of the action or status column.
        known_kinds: The values of that column that jobs count, matched exactly.
    """

    name: str
    kind: str
    known_kinds: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return ("user_id", "step_id", "timestamp", self.kind)

    @property
    def schema(self) -> str:
        return f"user_id bigint, step_id bigint, timestamp bigint, {self.kind} string"


EVENTS = LogSpec("events", "action", ("discovered", "viewed", "passed"))
SUBMISSIONS = LogSpec("submissions", "submission_status", ("correct", "wrong"))
LOGS = (EVENTS, SUBMISSIONS)

COMBINED_SCHEMA = f"{EVENTS.schema}, is_event boolean, {SUBMISSIONS.kind} string"


def has_required_fields() -> Column:
    """Return a predicate that is true when both ``user_id`` and ``timestamp`` are non-null."""
    return col("user_id").isNotNull() & col("timestamp").isNotNull()


def filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.filter(has_required_fields())


def to_common_schema(log: LogSpec, df: DataFrame) -> DataFrame:
    """Add ``log_name`` and rename the action or status to ``kind`` so the logs can be unioned."""
    return df.select(lit(log.name).alias("log_name"), "*").withColumnRenamed(
        log.kind, "kind"
    )


def combine_logs(
    events: DataFrame, submissions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union the valid rows of both logs, tagged with ``is_event`` and including ``extra_cols``.

    One aggregation over this table replaces a chain of outer joins between per-log results.
    """
    tagged_events = events.select(
        *EVENTS.columns, *extra_cols, lit(True).alias("is_event")
    )
    tagged_submissions = submissions.select(
        *SUBMISSIONS.columns, *extra_cols, lit(False).alias("is_event")
    )
    return filter_valid_rows(
        tagged_events.unionByName(tagged_submissions, allowMissingColumns=True)
    )


def event_time() -> Column:
    """Return the timestamp for event rows in the combined logs, and null for submissions.

    Submissions do not start or extend a user's active period.
    """
    return when(col("is_event"), col("timestamp"))
