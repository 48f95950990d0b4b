"""Intermediate results of the larger queries, for tracing a metric back to its source."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coursewatch.functions import time
from coursewatch.models import base, search
from coursewatch.models.knn import KnnLearner, KnnSearch
from coursewatch.operators import (
    early,
    features,
    gaps,
    joins,
    quality,
    steps,
    tables,
    users,
)
from coursewatch.operators.attendance import daily_first_visits, add_date_columns
from coursewatch.operators.sampling import assign_stratified_folds
from coursewatch.plans.definitions import INGESTED_LOGS, with_log_ctes
from coursewatch.plans.models import (
    TUNE_KNN_SQL,
    KNN_SCORE_SUBQUERY,
    load_train_test_split,
)
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources import dataset
from coursewatch.sources.deliveries import read_csv_log
from coursewatch.sources.logs import filter_valid_rows
from coursewatch.storage.scratch import materialize


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that loading the event files would accept, without writing output."""
    return read_csv_log(dataset.event_files(spark, data_dir))


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that loading the submission files would accept, without writing output."""
    return read_csv_log(dataset.submission_files(spark, data_dir))


READ_EVENTS_SQL, READ_SUBMISSIONS_SQL = INGESTED_LOGS


def calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid submissions with their UTC timestamp and date."""
    return add_date_columns(filter_valid_rows(dataset.submissions(spark, data_dir)))


CALENDAR_DAY_SQL = with_log_ctes("SELECT * FROM submission_log")


def correct_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct and wrong submissions per day, to detect changes to tasks or grading."""
    return steps.daily_success(dataset.submissions(spark, data_dir))


CORRECT_RATIO_SQL = with_log_ctes("""
    SELECT day, count(step_id) FILTER (submission_status = 'correct') AS correct,
        count(step_id) FILTER (submission_status = 'wrong') AS wrong,
        coalesce(correct / nullif(correct + wrong, 0), 0) AS correct_ratio
    FROM submission_log GROUP BY day""")


def gaps_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit gaps under 200 days, which are the input to the gap histogram."""
    return gaps.filter_gaps_below(
        gaps.visit_gaps(dataset.events(spark, data_dir))
    ).drop("gap_seconds")


GAPS_BELOW_SQL = with_log_ctes(
    "SELECT user_id, day, gap / 86400 AS gap_days FROM gaps WHERE gap_days < 200"
)


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first event timestamp, which starts their early window."""
    return users.first_seen(dataset.events(spark, data_dir))


FIRST_SEEN_SQL = with_log_ctes("SELECT user_id, min_timestamp FROM users")


def last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last event timestamp, from which inactivity is measured."""
    return users.get_last_seen(dataset.events(spark, data_dir))


LAST_SEEN_SQL = with_log_ctes("SELECT user_id, last_timestamp FROM users")


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last event times as UTC timestamps."""
    return users.summarise_user_activity(dataset.events(spark, data_dir)).select(
        "user_id",
        time.epoch_to_timestamp("min_timestamp").alias("first_date"),
        time.epoch_to_timestamp("last_timestamp").alias("last_date"),
    )


EPOCH_TO_TIMESTAMP_SQL = with_log_ctes(
    "SELECT user_id, min(date) AS first_date, max(date) AS last_date FROM event_log GROUP BY ALL"
)


def user_time_key(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return the composite keys that bound each user's early window in the annotated events."""
    return users.first_seen(dataset.events(spark, data_dir)).select(
        "user_id",
        time.user_time_key(col("min_timestamp")).alias("window_start_key"),
        time.user_time_key(early.window_end(rules)).alias("window_end_key"),
    )


USER_TIME_KEY_SQL = with_log_ctes("""
    SELECT user_id, user_id || '_' || min_timestamp AS window_start_key,
        user_id || '_' || (min_timestamp + 259200) AS window_end_key
    FROM users""")


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct event dates per user."""
    return users.active_days(dataset.events(spark, data_dir))


ACTIVE_DAYS_SQL = with_log_ctes("SELECT user_id, active_days FROM users")


def steps_tried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct steps attempted per user."""
    return users.steps_tried(dataset.submissions(spark, data_dir))


STEPS_TRIED_SQL = with_log_ctes("SELECT user_id, steps_tried FROM attempts")


def elapsed_time(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return the days between each user's first and last events, and the days idle since."""
    first_ts = col("min_timestamp")
    last_ts = col("last_timestamp")
    return users.compute_user_outcomes(dataset.events(spark, data_dir), rules).select(
        "user_id",
        time.elapsed_time(first_ts, last_ts).alias("stay_days"),
        time.elapsed_time(last_ts, lit(rules.now)).alias("idle_days"),
    )


ELAPSED_TIME_SQL = with_log_ctes("""
    SELECT user_id, (last_timestamp - min_timestamp) / 86400 AS stay_days,
        (1526772811 - last_timestamp) / 86400 AS idle_days
    FROM users""")


def outer_join_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join each user's last event timestamp with their submission counts."""
    events, submissions = dataset.logs(spark, data_dir)
    attempts = users.count_user_submissions(submissions)
    attempts = tables.project_columns(
        attempts, rename={"active_days": "submission_days"}
    )
    return joins.outer_join_on_key(users.get_last_seen(events), attempts)


OUTER_JOIN_ON_KEY_SQL = with_log_ctes("""
    SELECT user_id, last_timestamp, correct, wrong, correct_ratio, steps_tried,
        attempts.active_days AS submission_days
    FROM users FULL JOIN attempts USING (user_id)""")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join per-user counts from both logs, filling nulls with zero."""
    events, submissions = dataset.logs(spark, data_dir)
    actions = tables.project_columns(
        users.action_counts(events), drop=["other_actions"]
    )
    attempts = tables.project_columns(
        users.count_user_submissions(submissions), keep=["user_id", "correct", "wrong"]
    )
    return tables.fill_nulls(joins.outer_join_on_key(actions, attempts))


FILL_MISSING_SQL = with_log_ctes("""
    SELECT user_id, coalesce(discovered, 0) AS discovered, coalesce(viewed, 0) AS viewed,
        coalesce(passed, 0) AS passed, correct, wrong
    FROM summary""")


def natural_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join each user's first daily event and submission, to find days missing either."""
    events, submissions = map(daily_first_visits, dataset.logs(spark, data_dir))
    return joins.natural_outer_join(
        tables.project_columns(events, rename={"timestamp": "first_event"}),
        tables.project_columns(submissions, rename={"timestamp": "first_submission"}),
    )


NATURAL_OUTER_JOIN_SQL = with_log_ctes("""
    SELECT user_id, day, timestamp AS first_event, first_submission
    FROM visits FULL JOIN (
        SELECT user_id, day, min(timestamp) AS first_submission FROM submission_log GROUP BY ALL)
    USING (user_id, day)""")


def flag_completed(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return each user's dropout and completion flags with the metrics they are derived from."""
    outcomes = users.compute_user_outcomes(dataset.events(spark, data_dir), rules)
    return outcomes.drop("min_timestamp", "event_rows")


FLAG_COMPLETED_SQL = with_log_ctes(
    "SELECT user_id, last_timestamp, passed, is_gone_user, passed_course FROM users"
)


def drop_censored(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return the outcome flags of users who have either dropped out or completed the course."""
    return users.drop_censored(flag_completed(spark, data_dir, rules=rules))


DROP_CENSORED_SQL = (
    f"SELECT * FROM ({FLAG_COMPLETED_SQL}) WHERE is_gone_user OR passed_course"
)


def encode_label(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return user labels, for joining to scores produced before the outcomes were known."""
    labelled = users.label_users(flag_completed(spark, data_dir, rules=rules))
    return labelled.select("user_id", "label")


ENCODE_LABEL_SQL = with_log_ctes("SELECT user_id, label FROM labelled")


def project_columns(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return the training set without its label column, for blind scoring."""
    labelled = features.training_set(*dataset.logs(spark, data_dir), rules)
    return tables.project_columns(labelled, drop=["label"])


PROJECT_COLUMNS_SQL = with_log_ctes("SELECT * EXCLUDE (label) FROM labelled")


def head_rows(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Preview the five training rows with the lowest user IDs."""
    labelled = features.training_set(*dataset.logs(spark, data_dir), rules)
    return tables.head_rows(labelled, labelled.columns)


def tail_rows(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Preview the five training rows with the highest user IDs."""
    labelled = features.training_set(*dataset.logs(spark, data_dir), rules)
    return tables.tail_rows(labelled, labelled.columns)


HEAD_ROWS_SQL, TAIL_ROWS_SQL = (
    with_log_ctes(f"""
        SELECT (row_number() OVER (ORDER BY user_id))::INT AS place, *
        FROM (SELECT * FROM labelled ORDER BY user_id {direction} LIMIT 5)""")
    for direction in ("ASC", "DESC")
)


def max_active_days(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return the maximum number of distinct event dates in any user's early window."""
    return quality.max_active_days(
        early.early_events(dataset.events(spark, data_dir), rules)
    )


MAX_ACTIVE_DAYS_SQL = with_log_ctes("""
    SELECT max(days) AS max_active_days
    FROM (SELECT count(DISTINCT day) AS days FROM early_events GROUP BY user_id)""")


def table_shape(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return the row and column counts of the training set."""
    return tables.table_shape(
        features.training_set(*dataset.logs(spark, data_dir), rules)
    )


TABLE_SHAPE_SQL = with_log_ctes(
    "SELECT count(*) AS row_count, 8 AS column_count FROM labelled"
)


def feature_matrix(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return the training set with its features assembled into an array, in model input order."""
    assembled = base.assemble_features(
        features.training_set(*dataset.logs(spark, data_dir), rules)
    )
    return assembled.select(
        "user_id", vector_to_array(col("features")).alias("features"), "label"
    )


FEATURE_MATRIX_SQL = with_log_ctes(
    f"SELECT user_id, [{', '.join(features.FEATURES)}] AS features, label FROM labelled"
)


def predict_probability(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Score the training split with a KNN model (k=5) fitted on it, to assess overfitting."""
    train = load_train_test_split(spark, data_dir, rules).train
    return (
        KnnLearner()
        .fit(train)
        .predict_probability(train)
        .select("user_id", "label", "score")
    )


PREDICT_PROBABILITY_SQL = with_log_ctes(
    f"SELECT user_id, label, {KNN_SCORE_SUBQUERY} AS score FROM train a"
)


def predict_label(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Predict labels for undecided users with KNN (k=5), to cross-check the at-risk list."""
    model = KnnLearner().fit(load_train_test_split(spark, data_dir, rules).train)
    return base.predict_label(
        model,
        features.build_undecided_user_features(*dataset.logs(spark, data_dir), rules),
    )


PREDICT_LABEL_SQL = with_log_ctes(
    f"""
    SELECT *, (score > 0.5)::INT AS prediction
    FROM (SELECT *, {KNN_SCORE_SUBQUERY} AS score FROM features a ANTI JOIN labelled USING (user_id))"""
)


def best_params(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Select the best k for KNN by cross-validation, without using the holdout set."""
    train_folds = materialize(
        assign_stratified_folds(load_train_test_split(spark, data_dir, rules).train)
    )
    return search.best_params(KnnSearch().cross_validate(train_folds))


BEST_PARAMS_SQL = f"SELECT k, mean_accuracy FROM ({TUNE_KNN_SQL}) WHERE is_best"
