"""Incrementally refresh the user summary and the training table as new files arrive.

Version 0 of a table is built from the stored logs. Each later version is the ID of the last landed
batch it includes, which is the only checkpoint needed to retry or resume a run.
``rules.now`` may advance between runs: users inactive by then are updated with the next batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from coursewatch.jobs.landing import LandingZone
from coursewatch.jobs.user_state import UserState
from coursewatch.operators.features import TRAINING_SCHEMA
from coursewatch.operators.joins import compare_versions
from coursewatch.operators.summary import (
    SUMMARY_SCHEMA,
    USER_AGGREGATE_SCHEMA,
    merge_user_aggregates,
    compute_summary_changes,
    user_tallies,
)
from coursewatch.operators.users import flag_outcomes, label_users
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources.logs import combine_logs
from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import materialize
from coursewatch.storage.tables import NUM_USER_BUCKETS, UpsertTable


def upsert_user_summary(
    events: DataFrame,
    submissions: DataFrame,
    landing: LandingZone,
    output: Folder,
    rules: CourseRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge each new landed batch into the summary without rescanning the stored logs.

    Returns the full summary, with a ``merge_result`` that compares each user with version 0.
    """
    aggregates = UpsertTable(
        output / "user_tallies", USER_AGGREGATE_SCHEMA, ["user_id"]
    )
    summary = UpsertTable(output / "user_summary", SUMMARY_SCHEMA, ["user_id"])

    def merge_batch(batch_id: int, updates: DataFrame) -> None:
        upserted = aggregates.merge(batch_id, updates)
        summary.merge(
            batch_id,
            compute_summary_changes(summary.read(batch_id - 1), upserted, rules),
        )

    if summary.version() < 0:
        merge_batch(0, user_tallies(events, submissions))
    for batch_id in _list_batches_after(landing, summary.version()):
        incoming = materialize(user_tallies(*landing.logs([batch_id])))
        existing = aggregates.read(batch_id - 1).join(incoming, "user_id", "left_semi")
        merge_batch(batch_id, merge_user_aggregates(existing, incoming))
    return compare_versions(summary.read(0), summary.compact())


def get_training_table(
    output: Folder, num_buckets: int = NUM_USER_BUCKETS
) -> UpsertTable:
    """The table that :func:`refresh_training_set` keeps in its output folder."""
    return UpsertTable(
        output / "training_set", TRAINING_SCHEMA, ["user_id"], buckets=num_buckets
    )


def refresh_training_set(
    events: DataFrame,
    submissions: DataFrame,
    landing: LandingZone,
    output: Folder,
    rules: CourseRules = DEFAULT_RULES,
    num_buckets: int = NUM_USER_BUCKETS,
) -> DataFrame:
    """Insert, update and delete the users affected by newly landed batches.

    The stored logs are read only to build version 0. After that, users with new rows and newly
    inactive users are recomputed from a :class:`UserState`, since a late-arriving row can shift the
    whole early window. Returns the users who differ from version 0, with their ``merge_result``.
    """
    state = UserState(output, num_buckets)
    table = get_training_table(output, num_buckets)
    merge_result = col("merge_result")

    def merge_batch(batch_id: int, batch_df: DataFrame) -> None:
        affected = state.advance(batch_df, batch_id, rules)
        labelled = state.with_features(
            label_users(flag_outcomes(affected, rules)), batch_id, rules
        )
        existing = table.concerned(batch_id - 1, affected, is_due=lit(False))
        changes = materialize(
            compare_versions(existing, labelled.select(existing.columns))
        )
        table.merge(
            batch_id,
            upserts=changes.filter(merge_result.isin("inserted", "updated")),
            deletes=changes.filter(merge_result == "deleted"),
        )

    if table.version() < 0:
        merge_batch(0, combine_logs(events, submissions))
    for batch_id in _list_batches_after(landing, table.version()):
        merge_batch(batch_id, combine_logs(*landing.logs([batch_id])))

    current = table.read()
    differences = compare_versions(table.read(0), current).filter(
        merge_result != "unchanged"
    )
    return differences.select("user_id", merge_result, *current.drop("user_id").columns)


def _list_batches_after(landing: LandingZone, version: int) -> list[int]:
    return [batch_id for batch_id in landing.batches() if batch_id > version]
