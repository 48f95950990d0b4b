"""Streaming alerts for users who exceed the inactivity threshold."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from coursewatch.operators.gaps import compute_period_bounds
from coursewatch.rules import CourseRules
from coursewatch.sources.logs import filter_valid_rows
from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import materialize
from coursewatch.storage.tables import NUM_USER_BUCKETS, UpsertTable
from coursewatch.streaming.job import StreamJob

_ALERT_SCHEMA = (
    "user_id bigint, last_timestamp bigint, gone_after bigint, returned_at bigint"
)
_TIMELINE_SCHEMA = (
    "user_id bigint, times array<bigint>, judged_at bigint, due_at bigint"
)


class AbsenceAlertStream(StreamJob):
    """Maintains one row in :attr:`alerts` for each activity gap that exceeds the idle threshold.

    An alert is open until ``returned_at`` is set. Late data can close, shift or retract an alert.
    To support this, each user has a *timeline*: their first and last event time in each period as
    long as the threshold. This limits state to two timestamps a month, whatever the event volume.
    Timelines are bucketed by user, and ``buckets`` must not change across restarts. A micro-batch
    reads only the buckets of its own users and of users whose ``due_at`` has passed.
    """

    def __init__(self, folder: Folder, buckets: int = NUM_USER_BUCKETS) -> None:
        super().__init__(folder)
        self.alerts = UpsertTable(
            folder / "alerts", _ALERT_SCHEMA, ["user_id", "last_timestamp"]
        )
        self._timelines = UpsertTable(
            folder / "timelines", _TIMELINE_SCHEMA, ["user_id"], buckets=buckets
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_valid_rows(events).select("user_id", "timestamp")

    def update(self, batch_df: DataFrame, batch_id: int, rules: CourseRules) -> None:
        incoming = materialize(_timelines(batch_df, rules))
        is_due = col("due_at") < rules.now
        existing = materialize(
            self._timelines.concerned(batch_id - 1, incoming, is_due)
        )
        event_times = existing.unionByName(incoming).select(
            "user_id", explode("times").alias("timestamp")
        )
        timelines = self._timelines.merge(batch_id, _timelines(event_times, rules))

        old_alerts = _build_alerts(existing, rules)
        new_alerts = _build_alerts(timelines, rules)
        retracted = old_alerts.join(new_alerts, self.alerts.keys, "left_anti")
        self.alerts.merge(
            batch_id, upserts=new_alerts.subtract(old_alerts), deletes=retracted
        )


def _timelines(event_times: DataFrame, rules: CourseRules) -> DataFrame:
    bounds = flatten(collect_list(array_distinct(array("first", "last"))))
    deadline = array_max("times") + rules.idle_seconds
    return (
        compute_period_bounds(event_times, rules.idle_seconds)
        .groupBy("user_id")
        .agg(sort_array(bounds).alias("times"), lit(rules.now).alias("judged_at"))
        .withColumn("due_at", when(deadline >= rules.now, deadline))
    )


def _build_alerts(timelines: DataFrame, rules: CourseRules) -> DataFrame:
    gaps = transform(
        "times",
        lambda timestamp, index: struct(
            timestamp.alias("last_timestamp"),
            (timestamp + rules.idle_seconds).alias("gone_after"),
            get("times", index + 1).alias("returned_at"),
        ),
    )
    return (
        timelines.select("user_id", inline(gaps), "judged_at")
        .filter(coalesce("returned_at", "judged_at") > col("gone_after"))
        .drop("judged_at")
    )
