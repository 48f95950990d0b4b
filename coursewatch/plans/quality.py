"""Data quality checks for the stored logs and their derived tables."""

from pyspark.sql import DataFrame, SparkSession

from coursewatch.operators import quality
from coursewatch.operators.summary import user_summary
from coursewatch.plans.definitions import with_log_ctes
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources import dataset
from coursewatch.sources.logs import EVENTS, SUBMISSIONS, LogSpec


def log_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows of each log, ordered by timestamp."""
    events, submissions = dataset.logs(spark, data_dir)
    return quality.log_head_tail(EVENTS, events).unionByName(
        quality.log_head_tail(SUBMISSIONS, submissions)
    )


LOG_HEAD_TAIL_SQL = with_log_ctes("""
    WITH logs AS (
        SELECT 'events' AS log_name, user_id, step_id, timestamp, action AS kind FROM event_log
        UNION ALL
        SELECT 'submissions', user_id, step_id, timestamp, submission_status FROM submission_log),
    numbered AS (
        SELECT *, greatest(count(*) OVER (PARTITION BY log_name) - 5, 0) AS before_tail,
            row_number() OVER (PARTITION BY log_name
                ORDER BY timestamp, user_id, step_id NULLS FIRST, kind NULLS FIRST) AS n
        FROM logs)
    SELECT log_name, 'head' AS side, n::INT AS place, user_id, step_id, timestamp, kind
    FROM numbered WHERE n <= 5
    UNION ALL
    SELECT log_name, 'tail', (n - before_tail)::INT, user_id, step_id, timestamp, kind
    FROM numbered WHERE n > before_tail""")


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log's shape and its counts of nulls, duplicates and unexpected values."""
    events, submissions = dataset.logs(spark, data_dir)
    return quality.audit_log_quality(EVENTS, events).unionByName(
        quality.audit_log_quality(SUBMISSIONS, submissions)
    )


def _quality_audit_sql(log: LogSpec) -> str:
    return f"""
        SELECT '{log.name}' AS log_name, count(*) AS row_count, 4 AS column_count,
            count(*) - count(user_id) AS null_user, count(*) - count(step_id) AS null_step,
            count(*) - count(timestamp) AS null_timestamp,
            count(*) - count({log.kind}) AS null_kind,
            count(*) FILTER ({log.kind} NOT IN {log.known_kinds}) AS other_kind,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM course_{log.name}))
                AS repeated_rows,
            count(*) FILTER (user_id IS NULL OR timestamp IS NULL) AS unusable_rows
        FROM course_{log.name}"""


LOG_QUALITY_AUDIT_SQL = (
    f"{_quality_audit_sql(EVENTS)} UNION ALL {_quality_audit_sql(SUBMISSIONS)}"
)


def user_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the summary contains users that are missing from the event log."""
    return quality.user_coverage(user_summary(*dataset.logs(spark, data_dir)))


USER_COVERAGE_SQL = with_log_ctes("""
    SELECT (SELECT count(*) FROM summary) AS summary_users,
        (SELECT count(*) FROM users) AS event_users,
        (SELECT count(*) FROM attempts ANTI JOIN users USING (user_id)) AS submission_only_users,
        (SELECT count(*) FROM summary) = (SELECT count(*) FROM users) AS is_complete""")


def non_null_counts(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Count the non-null values in each summary column, grouped by course completion."""
    return quality.count_non_nulls(user_summary(*dataset.logs(spark, data_dir), rules))


NON_NULL_COUNTS_SQL = with_log_ctes(r"""
    SELECT passed_course, count(COLUMNS(* EXCLUDE (passed_course))) AS "n_\0"
    FROM summary GROUP BY passed_course""")


def early_window_check(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Report each log's row count, user count and maximum active days in the early window."""
    return quality.early_window_check(*dataset.logs(spark, data_dir), rules)


def _window_check_sql(log_type: str) -> str:
    return f"""
        SELECT '{log_type}s' AS log_name, (SELECT count(*) FROM {log_type}_log) AS usable_rows,
            coalesce(sum(n), 0)::BIGINT AS early_rows, count(*) AS early_users,
            max(days) AS max_active_days
        FROM (
            SELECT count(*) AS n, count(DISTINCT day) AS days
            FROM early_{log_type}s GROUP BY user_id)"""


EARLY_WINDOW_CHECK_SQL = with_log_ctes(
    f"{_window_check_sql('event')} UNION ALL {_window_check_sql('submission')}"
)
