"""Combine a later course run with the stored logs and recompute all outcomes as of its end."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from coursewatch.jobs.landing import snapshot_input_files
from coursewatch.operators.clock import set_now_to_timestamp
from coursewatch.operators.features import FEATURES, with_features
from coursewatch.operators.users import flag_outcomes, compute_user_outcomes
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources.deliveries import Delivery
from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import materialize


def run_incremental_update(
    events: DataFrame,
    submissions: DataFrame,
    event_files: Delivery,
    submission_files: Delivery,
    output: Folder,
    rules: CourseRules = DEFAULT_RULES,
) -> DataFrame:
    """Write each user's ``outcomes`` before and after the files, and the new ``training_set``.

    Each state is judged at its own latest event, so users without new rows can drop out too. A log
    that runs past ``rules.now`` gets a warning, since other jobs would still judge at that moment.
    """

    def build_outcomes() -> DataFrame:
        new_events, new_submissions = snapshot_input_files(
            output, event_files, submission_files
        ).logs()
        previous = _add_outcome_columns(compute_user_outcomes(events, rules), rules)
        merged = (
            previous.unionByName(
                compute_user_outcomes(new_events, rules), allowMissingColumns=True
            )
            .groupBy("user_id")
            .agg(
                F.min("min_timestamp").alias("min_timestamp"),
                F.max("last_timestamp").alias("last_timestamp"),
                *(F.sum(name).alias(name) for name in ("passed", "event_rows")),
                F.max("outcome").alias("previous_outcome"),
            )
        )
        logs = events.unionByName(new_events), submissions.unionByName(new_submissions)
        users = with_features(_add_outcome_columns(merged, rules), *logs, rules)
        return users.select(
            "user_id", "clock", "previous_outcome", "outcome", *FEATURES
        )

    users = output.table("outcomes", build_outcomes)
    label = (col("outcome") == "completed").cast("int").alias("label")
    decided_users = users.filter(col("outcome") != "undecided")
    output.table(
        "training_set", lambda: decided_users.select("user_id", *FEATURES, label)
    )
    return users


def _add_outcome_columns(totals: DataFrame, rules: CourseRules) -> DataFrame:
    totals = materialize(totals)
    rules = set_now_to_timestamp(totals.agg(F.max("last_timestamp")).first()[0], rules)
    columns = {"clock": lit(rules.now).cast("bigint"), "outcome": _outcome_column()}
    return flag_outcomes(totals, rules).withColumns(columns)


def _outcome_column() -> Column:
    is_completed = col("passed_course")
    is_inactive = col("is_gone_user")
    return (
        when(is_completed, "completed")
        .when(is_inactive, "dropped")
        .otherwise("undecided")
    )
