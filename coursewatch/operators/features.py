"""Compute six features from each user's early window and build training sets from them.

===============  ===========================================================
days             distinct UTC dates with a submission of any step or status
steps_tried      distinct steps with a submission of any status
correct, wrong   submissions on a step with that status
correct_ratio    correct / (correct + wrong), or 0 without such submissions
viewed           ``viewed`` events on a step
===============  ===========================================================

The event log is scanned twice. The first pass aggregates it to one row per user. The second reads
only view events and joins just their user ID and timestamp to those rows.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from coursewatch.functions.measures import correct_ratio, count_kind
from coursewatch.functions.time import epoch_to_date
from coursewatch.operators.early import (
    attach_first_seen,
    get_event_key_sizes,
    is_in_early_window,
)
from coursewatch.operators.users import (
    get_course_starts,
    event_rows,
    flag_outcomes,
    is_undecided,
    label_users,
    compute_user_outcomes,
)
from coursewatch.rules import SECONDS_PER_DAY, DEFAULT_RULES, CourseRules
from coursewatch.sources.logs import combine_logs, filter_valid_rows
from coursewatch.storage.scratch import materialize

FEATURES = ("days", "steps_tried", "correct", "wrong", "correct_ratio", "viewed")
FEATURE_SCHEMA = (
    "days bigint, steps_tried bigint, correct bigint, wrong bigint, correct_ratio double, "
    "viewed bigint"
)
TRAINING_SCHEMA = f"user_id bigint, {FEATURE_SCHEMA}, label int"


def unpivot_features(users: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per user and ``feature``, with its ``value`` and the ``keep`` columns."""
    double_features = users.withColumns(
        {name: col(name).cast("double") for name in FEATURES}
    )
    return double_features.unpivot(list(keep), list(FEATURES), "feature", "value")


def filter_feature_rows(combined_logs: DataFrame) -> DataFrame:
    """Filter the combined logs to the rows used for features: submissions and step views."""
    return combined_logs.filter(~col("is_event") | _is_view())


def _is_view() -> Column:
    return (col("action") == "viewed") & col("step_id").isNotNull()


def aggregate_features(
    users: DataFrame, early_rows: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Aggregate early-window feature rows by ``keys`` and left join the features to ``users``."""
    view_counts = (
        early_rows.filter("is_event").groupBy(*keys).agg(count("*").alias("viewed"))
    )
    submission_counts = (
        early_rows.filter(~col("is_event"))
        .groupBy(*keys)
        .agg(
            count_distinct(epoch_to_date()).alias("days"),
            count_distinct("step_id").alias("steps_tried"),
            count_kind("submission_status", "correct"),
            count_kind("submission_status", "wrong"),
        )
    )
    return (
        users.join(submission_counts, list(keys), "left")
        .join(view_counts, list(keys), "left")
        .withColumn("correct_ratio", correct_ratio())
        .fillna(0, subset=list(FEATURES))
    )


def with_features(
    users: DataFrame,
    events: DataFrame,
    submissions: DataFrame,
    rules: CourseRules = DEFAULT_RULES,
) -> DataFrame:
    """Add the features to ``users``, which must have the columns of :func:`get_course_starts`."""
    users = materialize(users)
    return aggregate_features(users, _early_rows(events, submissions, users, rules))


def _early_rows(
    events: DataFrame,
    submissions: DataFrame,
    course_starts: DataFrame,
    rules: CourseRules,
) -> DataFrame:
    views = attach_first_seen(
        events.filter(_is_view()), course_starts, get_event_key_sizes(course_starts)
    )
    attempts = attach_first_seen(submissions, course_starts)
    return combine_logs(
        views.filter(is_in_early_window(rules)),
        attempts.filter(is_in_early_window(rules)),
        "min_timestamp",
    )


def build_early_features(
    events: DataFrame, submissions: DataFrame, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Build features for every user with an event, whether or not their outcome is known."""
    users = with_features(get_course_starts(events), events, submissions, rules)
    return users.select("user_id", *FEATURES)


def build_undecided_user_features(
    events: DataFrame, submissions: DataFrame, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Build features for users with no outcome yet, whose early window may still be incomplete."""
    undecided_users = compute_user_outcomes(events, rules).filter(is_undecided())
    return with_features(undecided_users, events, submissions, rules).select(
        "user_id", *FEATURES
    )


def training_set(
    events: DataFrame, submissions: DataFrame, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """The features and ``label`` of every user with a known outcome.

    The label is 1 for a user who completed, even if they have left since, and 0 for one who left
    without completing.
    """
    users = label_users(compute_user_outcomes(events, rules))
    return with_features(users, events, submissions, rules).select(
        "user_id", *FEATURES, "label"
    )


def build_training_set_as_of(
    events: DataFrame,
    submissions: DataFrame,
    cutoffs: Sequence[int],
    rules: CourseRules = DEFAULT_RULES,
) -> DataFrame:
    """Build a point-in-time training set for each cutoff (``as_of``), without future data leakage.

    All cutoffs share the same two passes over the logs.
    """

    def explode_by_cutoff(df: DataFrame) -> DataFrame:
        as_of = explode(lit(sorted(set(cutoffs))).cast("array<bigint>"))
        return df.withColumn("as_of", as_of).filter(col("timestamp") <= col("as_of"))

    is_within_max_cutoff = col("timestamp") <= max(cutoffs)
    events = events.filter(is_within_max_cutoff)
    submissions = submissions.filter(is_within_max_cutoff)
    user_totals = (
        explode_by_cutoff(filter_valid_rows(events))
        .groupBy("as_of", "user_id")
        .agg(
            F.min("timestamp").alias("min_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            count_kind("action", "passed"),
            event_rows(),
        )
    )
    users = materialize(
        label_users(flag_outcomes(user_totals, rules, now=col("as_of")))
    )
    course_starts = users.groupBy("user_id", "min_timestamp").agg(
        F.max("event_rows").alias("event_rows")
    )
    early_rows = explode_by_cutoff(
        _early_rows(events, submissions, materialize(course_starts), rules)
    )
    keys = ["as_of", "user_id"]
    return aggregate_features(users, early_rows, keys).select(*keys, *FEATURES, "label")


def build_training_set_by_window(
    events: DataFrame,
    submissions: DataFrame,
    window_days: Sequence[int],
    rules: CourseRules = DEFAULT_RULES,
) -> DataFrame:
    """Build a training set for each early window length (``window_days``)."""
    users = materialize(label_users(compute_user_outcomes(events, rules)))
    max_window_rules = replace(rules, window_seconds=max(window_days) * SECONDS_PER_DAY)
    window_lengths = explode(lit(sorted(set(window_days))))
    early_rows = (
        _early_rows(events, submissions, users, max_window_rules)
        .withColumn("window_days", window_lengths)
        .filter(
            col("timestamp") - col("min_timestamp")
            <= col("window_days") * SECONDS_PER_DAY
        )
    )
    keys = ["window_days", "user_id"]
    users_by_window = users.withColumn("window_days", window_lengths)
    return aggregate_features(users_by_window, early_rows, keys).select(
        *keys, *FEATURES, "label"
    )
