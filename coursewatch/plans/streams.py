"""Streaming jobs that process all available data in a data directory, then stop.

Each returns its output table. An interrupted run resumes when given the same ``output_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from coursewatch.plans.definitions import with_log_ctes
from coursewatch.plans.deliveries import EVENT_FILES_LOAD_SQL, SUBMISSION_FILES_LOAD_SQL
from coursewatch.plans.models import load_or_train_model
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources import dataset
from coursewatch.sources.logs import LOGS, to_common_schema
from coursewatch.storage.folders import Folder
from coursewatch.streaming.alerts import AbsenceAlertStream
from coursewatch.streaming.attendance import AttendanceStream
from coursewatch.streaming.backfill import replay_in_time_order, stream_table
from coursewatch.streaming.features import EarlyFeatureStream, RiskScoreStream
from coursewatch.streaming.files import FileLoadStream
from coursewatch.streaming.refit import ModelRefreshStream
from coursewatch.streaming.summary import SummaryStream


def _create_log_streams(data_dir: str, output_folder: Folder) -> list[DataFrame]:
    table_names = ("course_events", "course_submissions")
    return [stream_table(data_dir, name, output_folder) for name in table_names]


def stream_log_files_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest both logs' files as they arrive and return the union of the two typed tables."""
    job = FileLoadStream(Folder.for_run(spark, output_dir))
    table_names = ("event_files", "submission_files")
    job.catch_up(*(stream_table(data_dir, name, job.folder) for name in table_names))
    events, submissions = (
        to_common_schema(log, job.landing.accepted(log)) for log in LOGS
    )
    return events.unionByName(submissions).drop("date")


LOG_FILES_LOAD_SQL = f"""
    SELECT 'events' AS log_name, * EXCLUDE (date) RENAME (action AS kind)
    FROM ({EVENT_FILES_LOAD_SQL})
    UNION ALL SELECT 'submissions', * EXCLUDE (date) FROM ({SUBMISSION_FILES_LOAD_SQL})"""


def stream_daily_active_users(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the count of distinct users per day."""
    job = AttendanceStream(Folder.for_run(spark, output_dir))
    job.catch_up(stream_table(data_dir, "course_events", job.folder))
    return job.attendance.compact()


def stream_user_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each user's summary and outcome flags."""
    job = SummaryStream(Folder.for_run(spark, output_dir))
    job.catch_up(*_create_log_streams(data_dir, job.folder), rules=rules)
    return job.summary.compact()


def stream_absence_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Raise an alert when a user exceeds the idle threshold, and close it when they return."""
    job = AbsenceAlertStream(Folder.for_run(spark, output_dir))
    job.catch_up(stream_table(data_dir, "course_events", job.folder), rules=rules)
    return job.alerts.compact()


ABSENCE_ALERTS_SQL = with_log_ctes("""
    SELECT user_id, timestamp AS last_timestamp, timestamp + 2592000 AS gone_after,
        lead(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS returned_at
    FROM (SELECT DISTINCT user_id, timestamp FROM event_log)
    QUALIFY coalesce(returned_at, 1526772811) > gone_after""")


def stream_early_features(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each user's features when their window closes, and update them on late data."""
    job = EarlyFeatureStream(Folder.for_run(spark, output_dir))
    job.catch_up(*_create_log_streams(data_dir, job.folder), rules=rules)
    return job.features.compact()


PUBLISHED_FEATURES_SQL = with_log_ctes("""
    SELECT user_id, min_timestamp + 259200 AS window_end, features.* EXCLUDE (user_id)
    FROM features JOIN users USING (user_id) WHERE window_end <= 1526772811""")


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each user with a fixed model when their window closes, and rescore on late data."""
    output_folder = Folder.for_run(spark, output_dir)
    job = RiskScoreStream(
        output_folder, load_or_train_model(data_dir, rules, output_folder)
    )
    job.catch_up(*_create_log_streams(data_dir, output_folder), rules=rules)
    return job.risks.compact()


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Retrain as labels arrive, promote a new model only if it is better, and list the versions."""
    job = ModelRefreshStream(Folder.for_run(spark, output_dir))
    replay_in_time_order(job, dataset.logs(spark, data_dir), rules)
    return job.versions.read()
