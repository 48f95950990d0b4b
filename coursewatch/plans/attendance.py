"""Queries for user activity over time and the gaps between visits."""

from pyspark.sql import DataFrame, SparkSession

from coursewatch.operators import attendance, gaps
from coursewatch.plans.definitions import build_histogram_sql, with_log_ctes
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources import dataset


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range of the event log."""
    return attendance.compute_event_time_range(dataset.events(spark, data_dir))


TIME_SPAN_SQL = with_log_ctes(
    "SELECT min(date) AS first_date, max(date) AS last_date FROM event_log"
)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per day."""
    return attendance.daily_active_users(dataset.events(spark, data_dir))


DAILY_ACTIVE_USERS_SQL = with_log_ctes(
    "SELECT day, count(DISTINCT user_id) AS active_users FROM event_log GROUP BY day"
)


def daily_retained_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 30-day active users, daily active users and new users for each day."""
    return attendance.daily_retained_users(dataset.events(spark, data_dir))


DAILY_RETAINED_USERS_SQL = with_log_ctes("""
    SELECT day + later::INT AS day, count(DISTINCT user_id) AS retained_users,
        count(*) FILTER (later = 0) AS active_users,
        count(*) FILTER (later = 0 AND timestamp = min_timestamp) AS new_users
    FROM (SELECT *, unnest(range(30)) AS later FROM visits JOIN users USING (user_id))
    WHERE day + later::INT <= (SELECT max(day) FROM visits) GROUP BY 1""")


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day, week and month using sketches."""
    return attendance.approx_active_users(dataset.events(spark, data_dir))


def daily_first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first event time on each day."""
    return attendance.daily_first_visits(dataset.events(spark, data_dir))


DAILY_FIRST_VISITS_SQL = with_log_ctes("SELECT * FROM visits")


def visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap in days between each visit and the user's previous visit."""
    return gaps.visit_gaps(dataset.events(spark, data_dir)).drop("gap_seconds")


VISIT_GAPS_SQL = with_log_ctes("SELECT user_id, day, gap / 86400 AS gap_days FROM gaps")


def gap_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's visit times and gaps into two arrays."""
    return gaps.collect_gap_arrays(dataset.events(spark, data_dir))


GAP_ARRAYS_SQL = with_log_ctes("""
    SELECT user_id, list(timestamp ORDER BY day) AS visit_times,
        coalesce(list(gap ORDER BY day) FILTER (gap IS NOT NULL), []) AS gap_seconds
    FROM visits LEFT JOIN gaps USING (user_id, day) GROUP BY user_id""")


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of gaps under 200 days, with ten equal-width bins."""
    return gaps.gap_histogram(gaps.visit_gaps(dataset.events(spark, data_dir)))


GAP_HISTOGRAM_SQL = with_log_ctes(
    build_histogram_sql(
        "SELECT gap AS x FROM gaps WHERE gap < 200 * 86400", "gaps", unit=86400
    )
)


def gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 90th and 95th percentiles of visit gaps."""
    return gaps.gap_quantiles(gaps.visit_gaps(dataset.events(spark, data_dir)))


GAP_QUANTILES_SQL = with_log_ctes("""
    SELECT unnest([90, 95]) AS pct, count(*) AS gaps,
        unnest(quantile_cont(gap / 86400, [0.9, 0.95])) AS gap_days
    FROM gaps""")


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of visit gaps using a sketch."""
    return gaps.approx_gap_quantiles(gaps.visit_gaps(dataset.events(spark, data_dir)))


def longest_absence_quantiles(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return percentiles of users' longest visit gaps, grouped by course completion."""
    return gaps.longest_gap_quantiles(dataset.events(spark, data_dir), rules)


LONGEST_ABSENCE_QUANTILES_SQL = with_log_ctes("""
    SELECT passed_course, unnest([90, 95]) AS pct, count(*) AS users,
        unnest(quantile_cont(longest / 86400, [0.9, 0.95])) AS longest_gap_days
    FROM (SELECT user_id, max(gap) AS longest FROM gaps GROUP BY user_id) JOIN users USING (user_id)
    GROUP BY passed_course""")


def idle_threshold_sweep(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Compare user outcome counts at idle thresholds of 18, 30 and 60 days."""
    return gaps.sweep_idle_thresholds(dataset.events(spark, data_dir), rules)


IDLE_THRESHOLD_SWEEP_SQL = with_log_ctes(
    """
    WITH silences AS (
        SELECT user_id,
            timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS silence
        FROM event_log),
    idle AS (SELECT 1526772811 - last_timestamp AS idle, passed_course FROM users)
    SELECT idle_days,
        (SELECT count(*) FROM idle WHERE idle > seconds) AS gone_users,
        (SELECT count(*) FROM idle WHERE idle > seconds AND NOT passed_course) AS dropped_users,
        (SELECT count(*) FROM idle WHERE idle <= seconds AND NOT passed_course) AS undecided_users,
        (SELECT count(DISTINCT user_id) FROM silences WHERE silence > seconds) AS returned_users
    FROM (SELECT *, idle_days * 86400 AS seconds FROM (VALUES (18), (30), (60)) t(idle_days))"""
)
