"""The user summary: one row per user, aggregated over the full history of both logs.

A *user aggregate* is the intermediate state before outcome flags are added. It stores the event
dates rather than their count, so aggregates from different batches of a log can be merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    flatten,
    lit,
    size,
    when,
)

from coursewatch.functions.measures import count_kind
from coursewatch.functions.time import epoch_to_date
from coursewatch.operators.joins import natural_outer_join
from coursewatch.operators.users import (
    flag_gone_users,
    flag_outcomes,
    is_inactive,
    count_user_submissions,
)
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources.logs import (
    EVENTS,
    LOGS,
    SUBMISSIONS,
    combine_logs,
    event_time,
    filter_valid_rows,
)

SUMMARY_SCHEMA = (
    "user_id bigint, min_timestamp bigint, last_timestamp bigint, is_gone_user boolean, "
    "correct bigint, wrong bigint, discovered bigint, viewed bigint, passed bigint, "
    "active_days bigint, passed_course boolean"
)
USER_AGGREGATE_SCHEMA = (
    "user_id bigint, min_timestamp bigint, last_timestamp bigint, discovered bigint, "
    "viewed bigint, passed bigint, correct bigint, wrong bigint, event_days array<date>"
)


def user_summary(
    events: DataFrame, submissions: DataFrame, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per user in either log, matching ``SUMMARY_SCHEMA``.

    A user with only submissions has a ``last_timestamp`` of 0, both flags false, and null in
    the other event-derived columns.
    """
    active_days = count_distinct(_event_day()).alias("active_days")
    return _finalise_summary(
        _aggregate_user_totals(combine_logs(events, submissions), active_days), rules
    )


def join_events_with_attempts(events: DataFrame, submissions: DataFrame) -> DataFrame:
    """Outer join valid events with each user's lifetime ``correct``, ``wrong`` and ``steps_tried``.

    The totals are null for a user without submissions. A user without events gets a single row.
    """
    submission_totals = count_user_submissions(submissions).select(
        "user_id", "correct", "wrong", "steps_tried"
    )
    return natural_outer_join(
        filter_valid_rows(events).select(*EVENTS.columns),
        submission_totals,
        many_to_one=True,
    )


def user_tallies(events: DataFrame, submissions: DataFrame) -> DataFrame:
    """Aggregate batch or streaming logs per user, matching ``USER_AGGREGATE_SCHEMA``."""
    combined = combine_logs(events, submissions)
    if combined.isStreaming:
        return _aggregate_user_totals(
            combined, collect_set(_event_day()).alias("event_days")
        )
    # Spark sorts a task's rows to collect lists, so pre-aggregate the full log by day first.
    daily_aggregates = combined.groupBy("user_id", _event_day().alias("day")).agg(
        *_summary_aggregations()
    )
    return _merge_partial_aggregates(daily_aggregates, collect_list("day"))


def merge_user_aggregates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the user aggregates from two batches of the logs."""
    event_days = array_distinct(flatten(collect_list("event_days")))
    return _merge_partial_aggregates(left.unionByName(right), event_days)


def summarise_user_aggregates(
    aggregates: DataFrame, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Convert user aggregates to the rows that :func:`user_summary` returns for the same logs."""
    return _finalise_summary(
        aggregates.withColumn("active_days", size("event_days").cast("bigint")), rules
    )


def compute_summary_changes(
    summary: DataFrame, changed_aggregates: DataFrame, rules: CourseRules
) -> DataFrame:
    """Return the rows to upsert into an existing summary.

    These cover users whose aggregates have changed and users who have since become inactive.
    """
    is_newly_inactive = (
        col("min_timestamp").isNotNull() & ~col("is_gone_user") & is_inactive(rules)
    )
    newly_inactive_users = summary.filter(is_newly_inactive).join(
        changed_aggregates, "user_id", "left_anti"
    )
    return flag_gone_users(newly_inactive_users, rules).unionByName(
        summarise_user_aggregates(changed_aggregates, rules)
    )


def _event_day() -> Column:
    return when(col("is_event"), epoch_to_date())


def _summary_aggregations() -> tuple[Column, ...]:
    return (
        F.min(event_time()).alias("min_timestamp"),
        F.max(event_time()).alias("last_timestamp"),
        *(count_kind(log.kind, kind) for log in LOGS for kind in log.known_kinds),
    )


def _aggregate_user_totals(combined: DataFrame, days_agg: Column) -> DataFrame:
    return combined.groupBy("user_id").agg(*_summary_aggregations(), days_agg)


def _merge_partial_aggregates(
    partial_aggregates: DataFrame, event_days: Column
) -> DataFrame:
    return partial_aggregates.groupBy("user_id").agg(
        F.min("min_timestamp").alias("min_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
        *(F.sum(kind).alias(kind) for log in LOGS for kind in log.known_kinds),
        event_days.alias("event_days"),
    )


def _finalise_summary(totals: DataFrame, rules: CourseRules) -> DataFrame:
    has_events = col("min_timestamp").isNotNull()
    event_columns = (*EVENTS.known_kinds, "active_days")
    return flag_outcomes(totals, rules).select(
        "user_id",
        "min_timestamp",
        coalesce("last_timestamp", lit(0)).alias("last_timestamp"),
        "is_gone_user",
        *SUBMISSIONS.known_kinds,
        *(when(has_events, col(name)).alias(name) for name in event_columns),
        "passed_course",
    )
