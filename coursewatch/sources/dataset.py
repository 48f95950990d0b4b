"""Readers for the Parquet tables in a course's data directory."""

from pyspark.sql import DataFrame, SparkSession

from coursewatch.sources.deliveries import FILE_SCHEMA, TableCsvSource
from coursewatch.sources.logs import EVENTS, SUBMISSIONS

SCORE_SCHEMA = "user_id bigint, model string, label int, score double"

TABLE_SCHEMAS = {
    "course_events": EVENTS.schema,
    "course_submissions": SUBMISSIONS.schema,
    "event_files": FILE_SCHEMA,
    "submission_files": FILE_SCHEMA,
    "later_event_files": FILE_SCHEMA,
    "later_submission_files": FILE_SCHEMA,
    "past_scores": SCORE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored event log, with one row per user action on a step."""
    return _read(spark, data_dir, "course_events")


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored submission log, with one row per attempt at a task."""
    return _read(spark, data_dir, "course_submissions")


def logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return events(spark, data_dir), submissions(spark, data_dir)


def event_files(spark: SparkSession, data_dir: str) -> TableCsvSource:
    """Return the source of incoming event CSV files that are not in the stored log."""
    return TableCsvSource(EVENTS, _read(spark, data_dir, "event_files"))


def submission_files(spark: SparkSession, data_dir: str) -> TableCsvSource:
    """Return the source of incoming submission CSV files that are not in the stored log."""
    return TableCsvSource(SUBMISSIONS, _read(spark, data_dir, "submission_files"))


def get_file_sources(
    spark: SparkSession, data_dir: str
) -> tuple[TableCsvSource, TableCsvSource]:
    return event_files(spark, data_dir), submission_files(spark, data_dir)


def get_later_file_sources(
    spark: SparkSession, data_dir: str
) -> tuple[TableCsvSource, TableCsvSource]:
    """Return the event and submission CSV sources for the next run of the course."""
    return (
        TableCsvSource(EVENTS, _read(spark, data_dir, "later_event_files")),
        TableCsvSource(SUBMISSIONS, _read(spark, data_dir, "later_submission_files")),
    )


def past_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical model scores with the ground-truth labels observed later."""
    return _read(spark, data_dir, "past_scores")
