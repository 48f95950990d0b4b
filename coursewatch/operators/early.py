"""Filter logs to each user's early window, the first days of their course.

The window is measured from the user's first event of any kind, and its end is inclusive. It has
no lower bound, so a submission timestamped before the first event also counts as early.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from coursewatch.functions.time import epoch_to_date, user_time_key
from coursewatch.operators.attendance import add_date_columns
from coursewatch.operators.joins import attach
from coursewatch.operators.users import get_course_starts, first_seen
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources.logs import filter_valid_rows
from coursewatch.storage.scratch import materialize


def window_end(rules: CourseRules) -> Column:
    """Return the inclusive end of the early window that starts at ``min_timestamp``."""
    return col("min_timestamp") + rules.window_seconds


def is_in_early_window(rules: CourseRules) -> Column:
    """Check whether a log row is in its user's early window; null for a user with no events."""
    return col("timestamp") <= window_end(rules)


def get_event_key_sizes(course_starts: DataFrame) -> DataFrame:
    """Return the event log's row count per join key, using the precomputed ``event_rows``."""
    return course_starts.select("user_id", col("event_rows").alias("count"))


def attach_first_seen(
    log: DataFrame, course_starts: DataFrame, key_sizes: DataFrame | None = None
) -> DataFrame:
    """Add ``min_timestamp`` and ``seconds_since_start`` from materialized ``course_starts``.

    Both are null for users missing from ``course_starts``.
    """
    start_times = course_starts.select("user_id", "min_timestamp")
    return attach(
        filter_valid_rows(log), start_times, ["user_id"], "left", key_sizes
    ).withColumn("seconds_since_start", col("timestamp") - col("min_timestamp"))


def annotate_events(events: DataFrame, rules: CourseRules = DEFAULT_RULES) -> DataFrame:
    """Add UTC date columns and user-time keys for each event and its user's window end."""
    return add_date_columns(_add_first_seen_from_events(events)).select(
        *events.columns,
        "date",
        "day",
        user_time_key(col("timestamp")).alias("user_time"),
        user_time_key(window_end(rules)).alias("window_end_key"),
    )


def early_events(events: DataFrame, rules: CourseRules = DEFAULT_RULES) -> DataFrame:
    """Return the events in each user's early window, with a ``day`` column."""
    early_rows = _add_first_seen_from_events(events).filter(is_in_early_window(rules))
    return early_rows.select(*events.columns, epoch_to_date().alias("day"))


def early_submissions(
    events: DataFrame, submissions: DataFrame, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return the submissions in each user's window, with ``day`` and ``seconds_since_start``."""
    early_rows = attach_first_seen(submissions, materialize(first_seen(events))).filter(
        is_in_early_window(rules)
    )
    return early_rows.select(
        *submissions.columns, epoch_to_date().alias("day"), "seconds_since_start"
    )


def _add_first_seen_from_events(events: DataFrame) -> DataFrame:
    course_starts = materialize(get_course_starts(events))
    return attach_first_seen(events, course_starts, get_event_key_sizes(course_starts))
