"""Data quality checks for input and derived tables. They report metrics and never fail a job."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    nullifzero,
    struct,
    when,
)

from coursewatch.functions.measures import total
from coursewatch.functions.time import epoch_to_date
from coursewatch.operators.early import (
    attach_first_seen,
    get_event_key_sizes,
    is_in_early_window,
)
from coursewatch.operators.joins import attach
from coursewatch.operators.ordering import Ordering
from coursewatch.operators.tables import head_rows, tail_rows
from coursewatch.operators.users import active_days, get_course_starts, drop_censored
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources.csv_lines import ACCEPTED, INCOMPLETE, MALFORMED
from coursewatch.sources.deliveries import Delivery
from coursewatch.sources.logs import (
    EVENTS,
    SUBMISSIONS,
    LogSpec,
    has_required_fields,
    to_common_schema,
    filter_valid_rows,
)
from coursewatch.storage.scratch import materialize, materialize_to_parquet

_VERDICTS = (ACCEPTED, MALFORMED, INCOMPLETE)


def log_head_tail(log: LogSpec, df: DataFrame, count: int = 5) -> DataFrame:
    """Return a log's earliest and latest rows, breaking ties by user, step and kind, nulls first."""
    sort_columns = ("timestamp", "user_id", "step_id", log.kind)
    head = head_rows(filter_valid_rows(df), sort_columns, count).withColumn(
        "side", lit("head")
    )
    tail = tail_rows(filter_valid_rows(df), sort_columns, count).withColumn(
        "side", lit("tail")
    )
    return to_common_schema(
        log, head.unionByName(tail).select("side", "place", *log.columns)
    )


def audit_log_quality(log: LogSpec, df: DataFrame) -> DataFrame:
    """Return one row with a log's shape and its null, unknown-kind, duplicate and invalid counts.

    Detecting duplicates requires a shuffle. One visit to a step often logs several kinds in the
    same second, so rows that differ only in a known kind are pre-aggregated into one row of counts.
    """

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("copies")))

    kind = col(log.kind)
    first_kind, *other_known_kinds = log.known_kinds
    # Known kinds map to null, so the first one's name can serve as a sentinel for a missing kind.
    invalid_kind = when(kind.isNull(), first_kind).when(
        ~kind.isin(*log.known_kinds), kind
    )
    kind_counts = [F.count(when(kind == name, 1)) for name in other_known_kinds]
    # A group's remaining rows are identical: all have its invalid kind or the first known kind.
    remaining_count = F.count("*") - sum(kind_counts)
    groups = df.groupBy(invalid_kind.alias("odd_kind"), *df.drop(log.kind).columns).agg(
        F.count("*").alias("copies"),
        sum((count > 0).cast("int") for count in (*kind_counts, remaining_count)).alias(
            "distinct_rows"
        ),
    )
    report = groups.agg(
        total("copies").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        count_rows_where(isnull("user_id")).alias("null_user"),
        count_rows_where(isnull("step_id")).alias("null_step"),
        count_rows_where(isnull("timestamp")).alias("null_timestamp"),
        count_rows_where(col("odd_kind") == first_kind).alias("null_kind"),
        count_rows_where(col("odd_kind") != first_kind).alias("other_kind"),
        total(col("copies") - col("distinct_rows")).alias("repeated_rows"),
        count_rows_where(~has_required_fields()).alias("unusable_rows"),
    )
    return to_common_schema(log, report)


def user_coverage(summary: DataFrame) -> DataFrame:
    """Return one row reporting whether every user in the summary has at least one event."""
    event_user_count = F.count("min_timestamp")
    return summary.agg(
        F.count("*").alias("summary_users"),
        event_user_count.alias("event_users"),
        (F.count("*") - event_user_count).alias("submission_only_users"),
        (F.count("*") == event_user_count).alias("is_complete"),
    )


def count_non_nulls(users: DataFrame, by: str = "passed_course") -> DataFrame:
    """Count the non-null values of each remaining column per ``by`` group, as ``n_<column>``."""
    counts = (F.count(name).alias(f"n_{name}") for name in users.columns if name != by)
    return users.groupBy(by).agg(*counts)


def completion_rate(users: DataFrame) -> DataFrame:
    """Return the count and ``share`` of users for each observed value of ``passed_course``."""
    return (
        users.groupBy("passed_course")
        .agg(F.count("*").alias("users"))
        .agg(
            collect_list(struct("passed_course", "users")).alias("sides"),
            F.sum("users").alias("all_users"),
        )
        .select(inline("sides"), "all_users")
        .select(
            "passed_course", "users", (col("users") / col("all_users")).alias("share")
        )
    )


def outcome_counts(users: DataFrame) -> DataFrame:
    """The users with a known outcome, counted by their two flags."""
    flags = ("passed_course", "is_gone_user")
    return drop_censored(users).groupBy(*flags).agg(F.count("*").alias("users"))


def max_active_days(log_df: DataFrame) -> DataFrame:
    """Return one row with the maximum number of distinct UTC dates per user in the log."""
    return active_days(log_df).agg(F.max("active_days").alias("max_active_days"))


def early_window_check(
    events: DataFrame, submissions: DataFrame, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Report each log's row count, user count and maximum active days within the early window.

    A three-day window of events can span four dates. Submissions can span more, because those
    dated before the user's first event also count as early.
    """
    course_starts = materialize(get_course_starts(events))

    def build_report(
        log: LogSpec, df: DataFrame, key_sizes: DataFrame | None = None
    ) -> DataFrame:
        user_stats = (
            attach_first_seen(df, course_starts, key_sizes)
            .groupBy("user_id")
            .agg(
                F.count("*").alias("usable_rows"),
                count_if(is_in_early_window(rules)).alias("early_rows"),
                count_distinct(when(is_in_early_window(rules), epoch_to_date())).alias(
                    "days"
                ),
            )
        )
        report = user_stats.agg(
            total("usable_rows").alias("usable_rows"),
            total("early_rows").alias("early_rows"),
            count_if(col("days") > 0).alias("early_users"),
            F.max(nullifzero("days")).alias("max_active_days"),
        )
        return to_common_schema(log, report)

    event_report = build_report(EVENTS, events, get_event_key_sizes(course_starts))
    return event_report.unionByName(build_report(SUBMISSIONS, submissions))


def audit_file_loads(sources: Sequence[Delivery]) -> DataFrame:
    """Return load statistics for every input file, including empty files.

    Reports line counts per ``verdict``, the time range of accepted lines, and ``late_rows``:
    accepted lines older than the high-water mark of the same log's strictly earlier arrivals.
    """
    file_key = ["log_name", "file_name"]
    arrival_key = ["log_name", "modified_at"]
    accepted_time = when(col("verdict") == ACCEPTED, col("timestamp")).alias(
        "timestamp"
    )
    file_listing = reduce(
        DataFrame.unionByName,
        (to_common_schema(src.log, src.files()) for src in sources),
    )
    lines = reduce(
        DataFrame.unionByName,
        (to_common_schema(src.log, src.lines()) for src in sources),
    )
    lines = materialize_to_parquet(lines.select(*file_key, "verdict", accepted_time))

    line_stats = lines.groupBy(*file_key).agg(
        *(count_if(col("verdict") == verdict).alias(verdict) for verdict in _VERDICTS),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )
    files = materialize(file_listing.join(line_stats, file_key, "left"))

    arrival_order = Ordering(["modified_at"], by=["log_name"])
    arrivals = files.groupBy(*arrival_key).agg(F.max("max_timestamp").alias("newest"))
    watermarks = arrival_order.previous_max(
        arrival_order.slice(arrivals), "newest", "high_mark"
    )
    watermarks = materialize(watermarks.select(*arrival_key, "high_mark"))
    files = materialize(attach(files, watermarks, arrival_key))

    key_sizes = files.select(*file_key, col(ACCEPTED).alias("count"))
    late_counts = (
        attach(
            lines.dropna(),
            files.select(*file_key, "high_mark"),
            file_key,
            key_sizes=key_sizes,
        )
        .groupBy(*file_key)
        .agg(count_if(col("timestamp") < col("high_mark")).alias("late_rows"))
    )
    return (
        files.join(late_counts, file_key, "left")
        .select(*file_key, *_VERDICTS, "min_timestamp", "max_timestamp", "late_rows")
        .fillna(0, subset=[*_VERDICTS, "late_rows"])
    )
