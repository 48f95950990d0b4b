"""Per-user aggregations over a full log, and the outcome flags derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from coursewatch.functions.measures import correct_ratio, count_kind, encode_label
from coursewatch.functions.time import epoch_to_date
from coursewatch.operators.distributions import histogram
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources.logs import EVENTS, SUBMISSIONS, filter_valid_rows


def _aggregate_by_user(log: DataFrame, *aggregations: Column) -> DataFrame:
    return filter_valid_rows(log).groupBy("user_id").agg(*aggregations)


def _min_timestamp() -> Column:
    return F.min("timestamp").alias("min_timestamp")


def _max_timestamp() -> Column:
    return F.max("timestamp").alias("last_timestamp")


def _count_active_days() -> Column:
    return count_distinct(epoch_to_date()).alias("active_days")


def _count_distinct_steps() -> Column:
    return count_distinct("step_id").alias("steps_tried")


def event_rows() -> Column:
    """Count a user's events, so that later joins with the log can detect skewed keys."""
    return count("*").alias("event_rows")


def first_seen(events: DataFrame) -> DataFrame:
    """Return each user's earliest event time as ``min_timestamp``."""
    return _aggregate_by_user(events, _min_timestamp())


def get_course_starts(events: DataFrame) -> DataFrame:
    """Return each user's ``min_timestamp`` and ``event_rows`` for early-window filtering."""
    return _aggregate_by_user(events, _min_timestamp(), event_rows())


def get_last_seen(events: DataFrame) -> DataFrame:
    """Return each user's latest event time as ``last_timestamp``."""
    return _aggregate_by_user(events, _max_timestamp())


def active_days(log: DataFrame) -> DataFrame:
    """Count the distinct UTC dates per user in an event or submission log."""
    return _aggregate_by_user(log, _count_active_days())


def steps_tried(submissions: DataFrame) -> DataFrame:
    """Count the distinct steps each user attempted, regardless of submission status."""
    return _aggregate_by_user(submissions, _count_distinct_steps())


def summarise_user_activity(events: DataFrame) -> DataFrame:
    """Return each user's first and last event times and number of active days."""
    return _aggregate_by_user(
        events, _min_timestamp(), _max_timestamp(), _count_active_days()
    )


def action_counts(
    events: DataFrame, actions: Sequence[str] = EVENTS.known_kinds
) -> DataFrame:
    """Count each user's events with a ``step_id``, per listed action and as ``other_actions``."""
    is_other = ~col("action").isin(*actions)
    return _aggregate_by_user(
        events,
        *(count_kind("action", action) for action in actions),
        count(when(is_other, col("step_id"))).alias("other_actions"),
    )


def action_histogram(
    events: DataFrame, action: str = "discovered", bins: int = 10
) -> DataFrame:
    """Return a histogram of per-user counts of one action, including users with a zero count."""
    counts = _aggregate_by_user(events, count_kind("action", action).alias("actions"))
    return histogram(counts, "actions", bins).withColumnRenamed("count", "users")


def count_user_submissions(submissions: DataFrame) -> DataFrame:
    """Return each user's correct and wrong counts, success ratio, steps tried and active days."""
    status_counts = (
        count_kind(SUBMISSIONS.kind, status) for status in SUBMISSIONS.known_kinds
    )
    return _aggregate_by_user(
        submissions, *status_counts, _count_distinct_steps(), _count_active_days()
    ).select(
        "user_id", "correct", "wrong", correct_ratio(), "steps_tried", "active_days"
    )


def is_inactive(rules: CourseRules, now: Column | None = None) -> Column:
    """Return whether a user has exceeded the idle threshold at ``now`` (default ``rules.now``)."""
    idle_seconds = (lit(rules.now) if now is None else now) - col("last_timestamp")
    return coalesce(idle_seconds > rules.idle_seconds, lit(False))


def flag_gone_users(
    users: DataFrame, rules: CourseRules = DEFAULT_RULES, now: Column | None = None
) -> DataFrame:
    """Add the ``is_gone_user`` inactivity flag, which is false for users with no events."""
    return users.withColumn("is_gone_user", is_inactive(rules, now))


def flag_completed(users: DataFrame, rules: CourseRules = DEFAULT_RULES) -> DataFrame:
    """Add ``passed_course`` from the count of ``passed`` events, including repeats of a step."""
    is_completed = col("passed") > rules.pass_threshold
    return users.withColumn("passed_course", coalesce(is_completed, lit(False)))


def flag_outcomes(
    users: DataFrame, rules: CourseRules = DEFAULT_RULES, now: Column | None = None
) -> DataFrame:
    """Add ``is_gone_user`` and ``passed_course``. Requires ``last_timestamp`` and ``passed``."""
    return flag_completed(flag_gone_users(users, rules, now), rules)


def has_dropped_out() -> Column:
    """Return whether the outcome flags mark a user as inactive without having completed."""
    return col("is_gone_user") & ~col("passed_course")


def is_undecided() -> Column:
    """Return whether the outcome flags mark a user as censored: active and not yet completed."""
    return ~col("is_gone_user") & ~col("passed_course")


def drop_censored(users: DataFrame) -> DataFrame:
    """Keep only users with a known outcome. Requires the outcome flags."""
    return users.filter(~is_undecided())


def compute_user_outcomes(
    events: DataFrame, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return the :func:`get_course_starts` columns, ``last_timestamp``, ``passed`` and flags."""
    passed_count = count_kind("action", "passed")
    users = _aggregate_by_user(
        events, _min_timestamp(), event_rows(), _max_timestamp(), passed_count
    )
    return flag_outcomes(users, rules)


def label_users(outcomes: DataFrame) -> DataFrame:
    """The flagged users with a known outcome, with a ``label`` of 1 if they completed."""
    return drop_censored(outcomes).select("*", encode_label())
