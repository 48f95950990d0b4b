"""Incremental per-user state for computing outcomes and early features without rescanning logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit, when

from coursewatch.functions.measures import count_kind
from coursewatch.operators.early import is_in_early_window, window_end
from coursewatch.operators.features import aggregate_features, filter_feature_rows
from coursewatch.operators.joins import attach
from coursewatch.rules import CourseRules
from coursewatch.sources.logs import COMBINED_SCHEMA, event_time
from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import materialize
from coursewatch.storage.tables import NUM_USER_BUCKETS, AppendLogTable, UpsertTable

_TOTALS_SCHEMA = (
    "user_id bigint, min_timestamp bigint, last_timestamp bigint, passed bigint, due_at bigint, "
    "window_changed boolean, count bigint"
)


class UserState:
    """Stores each user's :attr:`totals` and the log rows that may contribute to their features.

    A late-arriving event can only shift the early window earlier, so rows past the window's end are
    dropped on ingestion. Submissions from users with no events are retained until an event arrives.
    ``due_at`` is the next time the user's state changes even without new data. ``count`` is the
    user's running log row count, used to detect skewed keys when joining with the retained rows.
    Both tables are hashed into ``buckets`` by user, and a batch reads only the affected buckets.
    """

    def __init__(self, folder: Folder, buckets: int = NUM_USER_BUCKETS) -> None:
        self.totals = UpsertTable(
            folder / "user_totals", _TOTALS_SCHEMA, ["user_id"], buckets=buckets
        )
        self._early_rows = AppendLogTable(
            folder / "early_rows", COMBINED_SCHEMA, buckets=buckets
        )

    def advance(
        self,
        rows: DataFrame,
        batch_id: int,
        rules: CourseRules,
        batch_totals: DataFrame | None = None,
    ) -> DataFrame:
        """Idempotently apply a batch of the combined logs and return the affected users' totals.

        Affected users have a new row or have reached ``due_at``. ``window_changed`` flags those
        whose window has just closed or received a row. Pass the result of
        :func:`compute_batch_totals` as ``batch_totals`` to avoid an extra scan of ``rows``.
        """
        batch_totals = (
            compute_batch_totals(rows) if batch_totals is None else batch_totals
        )
        deadlines = window_end(rules), col("last_timestamp") + rules.idle_seconds + 1
        has_early_row = col("timestamp").isNotNull() & _may_be_in_early_window(rules)
        updated_totals = self.totals.merge(
            batch_id,
            self.totals.concerned(
                batch_id - 1, batch_totals, is_due=col("due_at") <= rules.now
            )
            .unionByName(batch_totals, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                *(F.min(name).alias(name) for name in ("min_timestamp", "timestamp")),
                F.max("last_timestamp").alias("last_timestamp"),
                *(F.sum(name).alias(name) for name in ("passed", "count")),
                (count_if(col("due_at") <= window_end(rules)) > 0).alias("was_open"),
            )
            .withColumn("window_changed", has_early_row | col("was_open"))
            .withColumn(
                "due_at", least(*(when(ts > rules.now, ts) for ts in deadlines))
            ),
        )
        new_rows = attach(
            filter_feature_rows(rows),
            _select_window_starts(updated_totals),
            ["user_id"],
            key_sizes=batch_totals,
        )
        self._early_rows.append(
            batch_id, new_rows.filter(_may_be_in_early_window(rules))
        )
        return updated_totals

    def with_features(
        self, users: DataFrame, batch_id: int, rules: CourseRules
    ) -> DataFrame:
        """Add features as of ``batch_id`` to the users :meth:`advance` returned for that batch."""
        stored_rows = self._early_rows.read(
            batch_id, self._early_rows.buckets_of(users)
        )
        early_rows = attach(
            stored_rows, _select_window_starts(users), ["user_id"], key_sizes=users
        ).filter(is_in_early_window(rules))
        return aggregate_features(users, early_rows)


def compute_batch_totals(rows: DataFrame) -> DataFrame:
    """Aggregate one batch of the combined logs by user and materialize the result."""
    return materialize(
        rows.groupBy("user_id").agg(
            F.min(event_time()).alias("min_timestamp"),
            F.max(event_time()).alias("last_timestamp"),
            count_kind("action", "passed"),
            F.min("timestamp").alias("timestamp"),
            count("*").alias("count"),
        )
    )


def _select_window_starts(users: DataFrame) -> DataFrame:
    return users.select("user_id", "min_timestamp")


def _may_be_in_early_window(rules: CourseRules) -> Column:
    """Match rows in the early window, or any row of a user with no events (window unknown)."""
    return coalesce(is_in_early_window(rules), lit(True))
