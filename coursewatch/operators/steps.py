"""Step funnel, submission success and course completion metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from coursewatch.functions.measures import correct_ratio, count_kind
from coursewatch.functions.time import epoch_to_date
from coursewatch.operators.users import flag_outcomes, has_dropped_out
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources.logs import (
    EVENTS,
    LOGS,
    combine_logs,
    event_time,
    filter_valid_rows,
)
from coursewatch.storage.scratch import materialize_to_parquet


def step_funnel(
    events: DataFrame, submissions: DataFrame, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """For each step, count the users who reach, try and pass it, its attempts and ``dropouts``.

    A dropout is attributed to the step of the user's latest event with a non-null ``step_id``.
    Timestamp ties are broken by the highest ``step_id``.
    """
    user_steps = materialize_to_parquet(
        combine_logs(events, submissions)
        .groupBy("user_id", "step_id")
        .agg(
            F.max(event_time()).alias("last_timestamp"),
            bool_or(~col("is_event")).alias("was_tried"),
            *(count_kind(log.kind, kind) for log in LOGS for kind in log.known_kinds),
        )
    )
    has_step = col("step_id").isNotNull()
    step_stats = (
        user_steps.filter(has_step)
        .groupBy("step_id")
        .agg(
            *(
                count_if(col(kind) > 0).alias(f"{kind}_users")
                for kind in EVENTS.known_kinds
            ),
            count_if("was_tried").alias("tried_users"),
            F.sum("correct").alias("correct"),
            F.sum("wrong").alias("wrong"),
        )
        .withColumn("correct_ratio", correct_ratio())
    )
    step_visit = when(
        has_step & col("last_timestamp").isNotNull(),
        struct("last_timestamp", "step_id"),
    )
    users = user_steps.groupBy("user_id").agg(
        F.max(step_visit)["step_id"].alias("step_id"),
        F.max("last_timestamp").alias("last_timestamp"),
        F.sum("passed").alias("passed"),
    )
    dropouts = (
        flag_outcomes(users, rules)
        .groupBy("step_id")
        .agg(count_if(has_dropped_out()).alias("dropouts"))
    )
    return step_stats.join(dropouts, "step_id", "left").fillna(0, subset=["dropouts"])


def daily_success(submissions: DataFrame) -> DataFrame:
    """Return ``correct`` and ``wrong`` counts and the success ratio per day with submissions."""
    return (
        filter_valid_rows(submissions)
        .groupBy(epoch_to_date().alias("day"))
        .agg(
            count_kind("submission_status", "correct"),
            count_kind("submission_status", "wrong"),
        )
        .withColumn("correct_ratio", correct_ratio())
    )


def compare_completion_rules(
    events: DataFrame, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Cross-tabulate the current completion rule against a stricter one, returning all four cells.

    ``by_events`` requires more pass events than the threshold, including repeats. ``by_steps``
    requires at least that many distinct steps passed.
    """
    passed_step = when(col("action") == "passed", col("step_id"))
    users = (
        filter_valid_rows(events)
        .groupBy("user_id")
        .agg(
            (count(passed_step) > rules.pass_threshold).alias("by_events"),
            (count_distinct(passed_step) >= rules.pass_threshold).alias("by_steps"),
        )
    )
    cells = []
    for by_events in (False, True):
        for by_steps in (False, True):
            matches = (col("by_events") == by_events) & (col("by_steps") == by_steps)
            cells.append(
                struct(
                    lit(by_events).alias("by_events"),
                    lit(by_steps).alias("by_steps"),
                    count_if(matches).alias("users"),
                )
            )
    return users.agg(array(*cells).alias("cells")).select(inline("cells"))
