"""Plans for aggregating users' lifetime activity and course outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coursewatch.jobs.preparation import build_validated_user_summary
from coursewatch.operators import cohorts, quality, retention, steps, summary, users
from coursewatch.plans.definitions import build_histogram_sql, with_log_ctes
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources import dataset


def user_summary(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate both logs per user, with inactivity and completion flags."""
    return build_validated_user_summary(*dataset.logs(spark, data_dir), rules)


USER_SUMMARY_SQL = with_log_ctes("SELECT * FROM summary")


def action_counts(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Count each user's events by action and flag course completion."""
    return users.flag_completed(
        users.action_counts(dataset.events(spark, data_dir)), rules
    )


ACTION_COUNTS_SQL = with_log_ctes("""
    SELECT user_id, discovered, viewed, passed,
        (SELECT count(step_id) FROM event_log e WHERE e.user_id = users.user_id
            AND action NOT IN ('discovered', 'viewed', 'passed')) AS other_actions,
        passed_course
    FROM users""")


def action_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of discovered steps per user with ten equal-width bins."""
    return users.action_histogram(dataset.events(spark, data_dir))


ACTION_HISTOGRAM_SQL = with_log_ctes(
    build_histogram_sql("SELECT discovered AS x FROM users", "users")
)


def submission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate submission counts per user."""
    return users.count_user_submissions(dataset.submissions(spark, data_dir))


SUBMISSION_COUNTS_SQL = with_log_ctes("SELECT * FROM attempts")


def flag_gone_users(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each user's activity range and idle time, and flag inactive users."""
    user_activity = users.summarise_user_activity(dataset.events(spark, data_dir))
    idle_seconds = rules.now - col("last_timestamp")
    return users.flag_gone_users(
        user_activity.withColumn("idle_seconds", idle_seconds), rules
    )


FLAG_GONE_USERS_SQL = with_log_ctes("""
    SELECT user_id, min_timestamp, last_timestamp, active_days,
        1526772811 - last_timestamp AS idle_seconds, is_gone_user
    FROM users""")


def completion_rate(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Compute completion and non-completion rates across all users in either log."""
    return quality.completion_rate(
        summary.user_summary(*dataset.logs(spark, data_dir), rules)
    )


COMPLETION_RATE_SQL = with_log_ctes("""
    SELECT passed_course, count(*) AS users, count(*) / sum(count(*)) OVER () AS share
    FROM summary GROUP BY passed_course""")


def outcome_counts(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Users with a known outcome, by having completed and by being gone."""
    return quality.outcome_counts(
        users.compute_user_outcomes(dataset.events(spark, data_dir), rules)
    )


OUTCOME_COUNTS_SQL = with_log_ctes("""
    SELECT passed_course, is_gone_user, count(*) AS users FROM users
    WHERE passed_course OR is_gone_user GROUP BY ALL""")


def completion_rule_comparison(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Count how many labels would change if completion were based on distinct passed steps."""
    return steps.compare_completion_rules(dataset.events(spark, data_dir), rules)


COMPLETION_RULE_COMPARISON_SQL = with_log_ctes("""
    SELECT by_events, by_steps, count(user_id) AS users
    FROM (VALUES (false, false), (false, true), (true, false), (true, true)) t(by_events, by_steps)
    LEFT JOIN (
        SELECT user_id, count(step_id) FILTER (action = 'passed') > 170 AS by_events,
            count(DISTINCT step_id) FILTER (action = 'passed') >= 170 AS by_steps
        FROM event_log GROUP BY user_id) USING (by_events, by_steps)
    GROUP BY ALL""")


def cohort_outcomes(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate completions and dropouts by start-month cohort."""
    return cohorts.cohort_outcomes(dataset.events(spark, data_dir), rules)


_COHORT_MONTH = (
    "date_trunc('month', make_timestamp(min_timestamp * 1000000))::DATE AS cohort_month"
)

COHORT_OUTCOMES_SQL = with_log_ctes(f"""
    SELECT {_COHORT_MONTH}, count(*) AS users, count(*) FILTER (passed_course) AS completed,
        count(*) FILTER (is_gone_user AND NOT passed_course) AS dropped,
        count(*) FILTER (NOT is_gone_user AND NOT passed_course) AS undecided,
        completed / count(*) AS completion_rate
    FROM users GROUP BY cohort_month""")


def cohort_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each start-month cohort that is active in each week since starting."""
    return cohorts.cohort_weekly_activity(dataset.events(spark, data_dir))


COHORT_ATTENDANCE_SQL = with_log_ctes(
    f"""
    WITH cohorts AS (
        SELECT user_id, min_timestamp, {_COHORT_MONTH},
            count(*) OVER (PARTITION BY cohort_month) AS cohort_users
        FROM users)
    SELECT cohort_month, ((timestamp - min_timestamp) // 604800)::INT AS week_number,
        count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS share
    FROM event_log JOIN cohorts USING (user_id) GROUP BY cohort_month, week_number, cohort_users"""
)


def step_funnel(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Count the users who reach, attempt, pass and drop out at each step."""
    return steps.step_funnel(*dataset.logs(spark, data_dir), rules)


STEP_FUNNEL_SQL = with_log_ctes("""
    WITH exits AS (
        SELECT step_id FROM event_log JOIN users USING (user_id)
        WHERE is_gone_user AND NOT passed_course AND step_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, step_id DESC) = 1)
    SELECT step_id,
        count(DISTINCT user_id) FILTER (action = 'discovered') AS discovered_users,
        count(DISTINCT user_id) FILTER (action = 'viewed') AS viewed_users,
        count(DISTINCT user_id) FILTER (action = 'passed') AS passed_users,
        count(DISTINCT user_id) FILTER (is_attempt) AS tried_users,
        count(*) FILTER (submission_status = 'correct') AS correct,
        count(*) FILTER (submission_status = 'wrong') AS wrong,
        coalesce(correct / nullif(correct + wrong, 0), 0) AS correct_ratio,
        (SELECT count(*) FROM exits WHERE exits.step_id = logs.step_id) AS dropouts
    FROM (FROM event_log UNION ALL BY NAME SELECT *, true AS is_attempt FROM submission_log) logs
    WHERE step_id IS NOT NULL GROUP BY step_id""")


def retention_curve(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the shares of retained, dropped and completed users by day since first event."""
    return retention.retention_curve(dataset.events(spark, data_dir), rules)


RETENTION_CURVE_SQL = with_log_ctes(
    """
    WITH finishes AS (
        SELECT user_id, list(timestamp ORDER BY timestamp)[171] AS finished FROM event_log
        WHERE action = 'passed' AND step_id IS NOT NULL GROUP BY user_id),
    endings AS (
        SELECT (coalesce(finished, last_timestamp) - min_timestamp) // 86400 AS day_number,
            count(*) FILTER (passed_course) AS completed,
            count(*) FILTER (is_gone_user AND NOT passed_course) AS dropped,
            count(*) - completed - dropped AS undecided
        FROM users LEFT JOIN finishes USING (user_id) GROUP BY 1),
    at_risk AS (
        SELECT day_number,
            sum(completed + dropped + undecided) OVER (ORDER BY day_number DESC)::BIGINT
                AS remaining,
            * EXCLUDE (day_number)
        FROM endings),
    retained AS (
        SELECT *, product(1 - (completed + dropped) / remaining) OVER (ORDER BY day_number)
            AS retained_share
        FROM at_risk)
    SELECT * EXCLUDE (earlier),
        sum(earlier * dropped / remaining) OVER (ORDER BY day_number) AS dropped_share,
        sum(earlier * completed / remaining) OVER (ORDER BY day_number) AS completed_share
    FROM (
        SELECT *, lag(retained_share, 1, 1) OVER (ORDER BY day_number) AS earlier FROM retained)"""
)


def events_with_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join events with per-user submission counts, keeping users from both logs."""
    return summary.join_events_with_attempts(*dataset.logs(spark, data_dir))


EVENTS_WITH_ATTEMPTS_SQL = with_log_ctes("""
    SELECT user_id, step_id, timestamp, action, correct, wrong, steps_tried
    FROM event_log FULL JOIN attempts USING (user_id)""")
