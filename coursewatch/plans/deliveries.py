"""Plans for ingesting raw CSV files and building or refreshing the downstream tables."""

from pyspark.sql import DataFrame, SparkSession

from coursewatch.jobs import preparation, refresh, roll_forward
from coursewatch.jobs.landing import LandingZone
from coursewatch.operators import quality
from coursewatch.plans.definitions import (
    DATE_COLUMNS,
    INGESTED_LOGS,
    PARSED_EVENT_LINES,
    STORED_AND_INGESTED_LOGS,
    STORED_AND_LATER_LOGS,
    PARSED_SUBMISSION_LINES,
    with_log_ctes,
)
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources import dataset
from coursewatch.sources.logs import EVENTS, LOGS, SUBMISSIONS, to_common_schema
from coursewatch.storage.folders import Folder


def event_files_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest new event files into the typed event table, quarantining invalid lines."""
    landing = LandingZone(Folder.for_run(spark, output_dir))
    return landing.load([dataset.event_files(spark, data_dir)]).accepted(EVENTS)


EVENT_FILES_LOAD_SQL = f"""
    SELECT * EXCLUDE (line, verdict), {DATE_COLUMNS}
    FROM ({PARSED_EVENT_LINES}) WHERE verdict = 'accepted'"""


def submission_files_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest new submission files into the typed submission table, quarantining invalid lines."""
    landing = LandingZone(Folder.for_run(spark, output_dir))
    return landing.load([dataset.submission_files(spark, data_dir)]).accepted(
        SUBMISSIONS
    )


SUBMISSION_FILES_LOAD_SQL = f"""
    SELECT * EXCLUDE (line, verdict), {DATE_COLUMNS}
    FROM ({PARSED_SUBMISSION_LINES}) WHERE verdict = 'accepted'"""


def quarantined_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest new files for both logs and return rejected lines with their file name and reason."""
    landing = LandingZone(Folder.for_run(spark, output_dir))
    landing.load(dataset.get_file_sources(spark, data_dir))
    events, submissions = (
        to_common_schema(log, landing.quarantine(log)) for log in LOGS
    )
    return events.unionByName(submissions)


QUARANTINED_LINES_SQL = " UNION ALL ".join(
    f"""SELECT '{log.name}' AS log_name, file_name, verdict, line
    FROM ({lines_sql}) WHERE verdict <> 'accepted'"""
    for log, lines_sql in zip(LOGS, (PARSED_EVENT_LINES, PARSED_SUBMISSION_LINES))
)


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected and late-arriving lines per file."""
    return quality.audit_file_loads(dataset.get_file_sources(spark, data_dir))


def _file_audit_sql(log_type: str, lines_sql: str) -> str:
    return f"""(
        WITH lines AS (
            SELECT file_name, modified_at, verdict, if(verdict = 'accepted', timestamp, NULL) AS t
            FROM {log_type}_files LEFT JOIN ({lines_sql}) USING (file_name)),
        marks AS (
            SELECT file_name, (SELECT max(t) FROM lines WHERE modified_at < f.modified_at) AS mark
            FROM {log_type}_files f)
        SELECT '{log_type}s' AS log_name, file_name, count(t) AS accepted,
            count(*) FILTER (verdict = 'malformed') AS malformed,
            count(*) FILTER (verdict = 'incomplete') AS incomplete,
            min(t) AS min_timestamp, max(t) AS max_timestamp,
            count(*) FILTER (t < mark) AS late_rows
        FROM lines JOIN marks USING (file_name) GROUP BY file_name)"""


FILE_LOAD_AUDIT_SQL = f"""
    {_file_audit_sql("event", PARSED_EVENT_LINES)}
    UNION ALL {_file_audit_sql("submission", PARSED_SUBMISSION_LINES)}"""


def absence_threshold_study(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute activity and gap statistics from event files to choose an inactivity threshold."""
    files = dataset.event_files(spark, data_dir)
    return preparation.absence_threshold_study(files, Folder.for_run(spark, output_dir))


ABSENCE_THRESHOLD_STUDY_SQL = with_log_ctes(
    """
    SELECT min(date) AS first_date, max(date) AS last_date, count(DISTINCT user_id) AS users,
        (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM visits GROUP BY day))
            AS peak_daily_users,
        (SELECT count(*) FROM gaps) AS gaps,
        (SELECT quantile_cont(gap / 86400, 0.9) FROM gaps) AS gap_q90,
        (SELECT quantile_cont(gap / 86400, 0.95) FROM gaps) AS gap_q95
    FROM event_log""",
    INGESTED_LOGS,
)


def training_set_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest files for both logs and write the training table, summary and data quality checks."""
    output = Folder.for_run(spark, output_dir)
    return preparation.training_set_from_files(
        *dataset.get_file_sources(spark, data_dir), output, rules
    )


TRAINING_SET_FROM_FILES_SQL = with_log_ctes("SELECT * FROM labelled", INGESTED_LOGS)


def user_summary_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert new files into the user summary of the stored logs, in batches by arrival order."""
    output = Folder.for_run(spark, output_dir)
    landing = LandingZone(output / "landing").load(
        dataset.get_file_sources(spark, data_dir), batches
    )
    return refresh.upsert_user_summary(
        *dataset.logs(spark, data_dir), landing, output, rules
    )


USER_SUMMARY_UPSERT_SQL = f"""
    SELECT merged.*, CASE WHEN stored.user_id IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS merge_result
    FROM ({with_log_ctes("SELECT * FROM summary", STORED_AND_INGESTED_LOGS)}) merged
    LEFT JOIN ({with_log_ctes("SELECT * FROM summary")}) stored ON merged.user_id = stored.user_id"""


def training_set_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply new files to the training table of the stored logs and return the changed rows."""
    output = Folder.for_run(spark, output_dir)
    landing = LandingZone(output / "landing").load(
        dataset.get_file_sources(spark, data_dir)
    )
    return refresh.refresh_training_set(
        *dataset.logs(spark, data_dir), landing, output, rules
    )


TRAINING_SET_REFRESH_SQL = f"""
    WITH stale AS ({with_log_ctes("SELECT * FROM labelled")}),
    fresh AS ({with_log_ctes("SELECT * FROM labelled", STORED_AND_INGESTED_LOGS)})
    SELECT user_id,
        if(user_id IN (SELECT user_id FROM stale), 'updated', 'inserted') AS merge_result,
        * EXCLUDE (user_id)
    FROM (FROM fresh EXCEPT FROM stale)
    UNION ALL
    SELECT user_id, 'deleted', * EXCLUDE (user_id) FROM stale ANTI JOIN fresh USING (user_id)"""


def outcome_roll_forward(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Append the next run's files to the logs and recompute outcomes as of the latest event."""
    logs = dataset.logs(spark, data_dir)
    files = dataset.get_later_file_sources(spark, data_dir)
    return roll_forward.run_incremental_update(
        *logs, *files, Folder.for_run(spark, output_dir), rules
    )


_LATEST_OUTCOMES_SQL = """
    SELECT user_id, max(last_timestamp) OVER () AS clock, CASE WHEN passed_course THEN 'completed'
        WHEN clock - last_timestamp > 2592000 THEN 'dropped' ELSE 'undecided' END AS outcome,
        features.* EXCLUDE (user_id)
    FROM users JOIN features USING (user_id)"""

OUTCOME_ROLL_FORWARD_SQL = f"""
    SELECT user_id, later.clock, earlier.outcome AS previous_outcome,
        later.* EXCLUDE (user_id, clock)
    FROM ({with_log_ctes(_LATEST_OUTCOMES_SQL, STORED_AND_LATER_LOGS)}) later
    LEFT JOIN ({with_log_ctes(_LATEST_OUTCOMES_SQL)}) earlier USING (user_id)"""
