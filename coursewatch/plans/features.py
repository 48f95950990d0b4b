"""Plans for building features and the training set from each user's first 72 hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coursewatch.evaluation import decisions, drift, screening
from coursewatch.functions.time import epoch_to_month
from coursewatch.jobs.landing import snapshot_input_files
from coursewatch.operators import early, features, sampling
from coursewatch.operators.users import (
    action_counts,
    get_course_starts,
    first_seen,
    label_users,
    compute_user_outcomes,
)
from coursewatch.plans.definitions import (
    INGESTED_LOGS,
    STORED_LOGS,
    build_auc_sql,
    with_log_ctes,
)
from coursewatch.rules import SECONDS_PER_DAY, DEFAULT_RULES, CourseRules
from coursewatch.sources import dataset
from coursewatch.sources.logs import EVENTS
from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import materialize

# Midnight UTC at the start of 2017-01-01, 2017-07-01 and 2018-01-01.
DEFAULT_AS_OF_CUTOFFS = (1_483_228_800, 1_498_867_200, 1_514_764_800)


def annotated_events(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Add the UTC time, composite user-timestamp key and window end key to each event."""
    return early.annotate_events(dataset.events(spark, data_dir), rules)


ANNOTATED_EVENTS_SQL = with_log_ctes("""
    SELECT event_log.*, user_id || '_' || timestamp AS user_time,
        user_id || '_' || (min_timestamp + 259200) AS window_end_key
    FROM event_log JOIN users USING (user_id)""")


def attach_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's first event time and the seconds elapsed since then to each submission."""
    events, submissions = dataset.logs(spark, data_dir)
    return early.attach_first_seen(submissions, materialize(first_seen(events)))


ATTACH_FIRST_SEEN_SQL = with_log_ctes("""
    SELECT submission_log.* EXCLUDE (date, day), min_timestamp,
        timestamp - min_timestamp AS seconds_since_start
    FROM submission_log LEFT JOIN users USING (user_id)""")


def early_events(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return the events within each user's early window."""
    return early.early_events(dataset.events(spark, data_dir), rules)


EARLY_EVENTS_SQL = with_log_ctes("SELECT * EXCLUDE (date) FROM early_events")


def early_submissions(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return the submissions up to the end of each user's early window."""
    return early.early_submissions(*dataset.logs(spark, data_dir), rules)


EARLY_SUBMISSIONS_SQL = with_log_ctes("SELECT * EXCLUDE (date) FROM early_submissions")


def early_features(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Build the six early-window features for each user with at least one event."""
    return features.build_early_features(*dataset.logs(spark, data_dir), rules)


EARLY_FEATURES_SQL = with_log_ctes("SELECT * FROM features")


def training_set(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """What each user with a known outcome did in their first days, and whether they completed."""
    return features.training_set(*dataset.logs(spark, data_dir), rules)


TRAINING_SET_SQL = with_log_ctes("SELECT * FROM labelled")


def training_set_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    cutoffs: Sequence[int] = DEFAULT_AS_OF_CUTOFFS,
) -> DataFrame:
    """Build a point-in-time snapshot of the training set for each cutoff."""
    return features.build_training_set_as_of(
        *dataset.logs(spark, data_dir), cutoffs, rules
    )


def _training_set_as_of_sql(cutoff: int) -> str:
    logs = tuple(f"{log} WHERE timestamp <= {cutoff}" for log in STORED_LOGS)
    query = f"SELECT {cutoff}::BIGINT AS as_of, * FROM labelled"
    return f"({with_log_ctes(query, logs, CourseRules(now=cutoff))})"


TRAINING_SET_AS_OF_SQL = " UNION ALL ".join(
    map(_training_set_as_of_sql, DEFAULT_AS_OF_CUTOFFS)
)


def early_signal_by_window(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each feature's class means and univariate AUC for 1-, 2-, 3- and 7-day windows."""
    return decisions.evaluate_features_by_window(*dataset.logs(spark, data_dir), rules)


def _window_signal_sql(days: int) -> str:
    query = f"""
        WITH scored AS (
            UNPIVOT (SELECT label, COLUMNS(* EXCLUDE (user_id, label))::DOUBLE FROM labelled)
            ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE score)
        SELECT {days} AS window_days, feature, avg(score) FILTER (label = 1) AS mean_completed,
            avg(score) FILTER (label = 0) AS mean_dropped, any_value(roc_auc) AS roc_auc
        FROM (SELECT unnest({list(features.FEATURES)}) AS feature)
        LEFT JOIN scored USING (feature) LEFT JOIN ({build_auc_sql("scored", "feature")}) USING (feature)
        GROUP BY feature"""
    return f"({with_log_ctes(query, rules=CourseRules(window_seconds=days * SECONDS_PER_DAY))})"


EARLY_SIGNAL_BY_WINDOW_SQL = " UNION ALL ".join(map(_window_signal_sql, (1, 2, 3, 7)))


def train_test_split(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Flag 20% of the labelled users as the holdout set."""
    labelled = label_users(
        compute_user_outcomes(dataset.events(spark, data_dir), rules)
    )
    return sampling.train_test_split(labelled.select("user_id", "label"))


TRAIN_TEST_SPLIT_SQL = with_log_ctes("SELECT user_id, label, is_test FROM sides")


def stratified_folds(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Assign each training user to one of ten stratified folds."""
    split_assignments = train_test_split(spark, data_dir, rules=rules)
    return sampling.assign_stratified_folds(
        sampling.Split.from_sides(split_assignments).train
    )


STRATIFIED_FOLDS_SQL = with_log_ctes("SELECT user_id, label, fold FROM train")


def action_screening(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
    actions: Sequence[str] = (*EVENTS.known_kinds, "task_opened"),
) -> DataFrame:
    """Evaluate each action type as a candidate feature and write per-user counts of ``actions``."""
    events = dataset.events(spark, data_dir)
    Folder.for_run(spark, output_dir).table(
        "action_counts", lambda: action_counts(events, actions)
    )
    return screening.action_screening(events, rules)


ACTION_SCREENING_SQL = with_log_ctes(f"""
    WITH actions AS (
        SELECT action, count(*) AS events, count(DISTINCT user_id) AS users FROM event_log
        WHERE step_id IS NOT NULL AND action IS NOT NULL GROUP BY action),
    counts AS (
        SELECT action, label, coalesce(early, 0) AS score
        FROM actions CROSS JOIN labelled
        LEFT JOIN (SELECT user_id, action, count(step_id) AS early FROM early_events GROUP BY ALL)
            USING (user_id, action)),
    means AS (
        SELECT action, avg(score) FILTER (label = 1) AS mean_completed,
            avg(score) FILTER (label = 0) AS mean_dropped
        FROM counts GROUP BY action)
    SELECT * EXCLUDE (positives, negatives) FROM actions LEFT JOIN means USING (action)
    LEFT JOIN ({build_auc_sql("counts", "action")}) USING (action)""")


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Measure feature drift between the training set and each monthly cohort in the new files."""
    landing = snapshot_input_files(
        Folder.for_run(spark, output_dir), *dataset.get_file_sources(spark, data_dir)
    )
    events, submissions = landing.logs()
    user_features = features.with_features(
        get_course_starts(events), events, submissions, rules
    )
    cohorts = user_features.withColumn("cohort_month", epoch_to_month("min_timestamp"))
    baseline = features.training_set(*dataset.logs(spark, data_dir), rules)
    return drift.compute_feature_drift(baseline, cohorts, "cohort_month")


def _unpivot_features_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS feature, {name}::DOUBLE AS x FROM {table}"
        for name in features.FEATURES
    )


_COHORT_FEATURES_SQL = """
    SELECT features.*,
        date_trunc('month', make_timestamp(min_timestamp * 1000000))::DATE AS cohort_month
    FROM features JOIN users USING (user_id)"""

FEATURE_DRIFT_SQL = f"""
    WITH trained AS ({with_log_ctes("SELECT * FROM labelled")}),
    delivered AS ({with_log_ctes(_COHORT_FEATURES_SQL, INGESTED_LOGS)}),
    sides AS (
        SELECT cohort_month, feature, x, 1 AS is_new FROM ({_unpivot_features_sql("delivered")})
        UNION ALL SELECT cohort_month, feature, x, 0
        FROM ({_unpivot_features_sql("trained")}), (SELECT DISTINCT cohort_month FROM delivered)),
    gaps AS (
        SELECT *, abs(sum(is_new) OVER so_far / sum(is_new) OVER whole
                - sum(1 - is_new) OVER so_far / nullif(sum(1 - is_new) OVER whole, 0)) AS gap,
            x NOT BETWEEN min(if(is_new = 0, x, NULL)) OVER whole
                AND max(if(is_new = 0, x, NULL)) OVER whole AS is_beyond
        FROM sides
        WINDOW whole AS (PARTITION BY cohort_month, feature),
            so_far AS (PARTITION BY cohort_month, feature ORDER BY x))
    SELECT cohort_month, feature, sum(is_new)::BIGINT AS users,
        avg(x) FILTER (is_new = 1) AS cohort_mean, avg(x) FILTER (is_new = 0) AS baseline_mean,
        max(gap) AS distance, sum(is_beyond::INT)::BIGINT AS out_of_range
    FROM gaps GROUP BY cohort_month, feature"""
