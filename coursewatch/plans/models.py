"""Plans for classifier training, hyperparameter tuning and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coursewatch.jobs import modelling, scoring
from coursewatch.models import boosting, explanations, knn, stability
from coursewatch.models.base import Classifier, Learner
from coursewatch.models.boosting import BoostingLearner
from coursewatch.models.boosting_search import BoostingSearch
from coursewatch.models.forest import ForestLearner, ForestSearch
from coursewatch.models.search import Search
from coursewatch.operators.features import (
    FEATURES,
    build_undecided_user_features,
    training_set,
)
from coursewatch.operators.sampling import Split, Validation
from coursewatch.plans.definitions import build_auc_sql, with_log_ctes
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources import dataset
from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import materialize

# Midnight UTC at the start of 2017-07-01.
BACKTEST_CUTOFF = 1_498_867_200

_SQUARED_DISTANCE = " + ".join(f"(a.{name} - b.{name}) ** 2" for name in FEATURES)
_ORDER_BY_DISTANCE = f"ORDER BY round({_SQUARED_DISTANCE}, 9), b.user_id"


def load_train_test_split(
    spark: SparkSession,
    data_dir: str,
    rules: CourseRules,
    validation: Validation = Validation(),
) -> Split:
    """Build the training set from the stored logs and split it into train and holdout sets."""
    return Split.of(training_set(*dataset.logs(spark, data_dir), rules), validation)


def load_or_train_model(
    data_dir: str, rules: CourseRules, output: Folder
) -> Classifier:
    """Load the boosted-tree model from the output folder, or train and save it if missing."""
    return modelling.load_or_fit(
        BoostingLearner(),
        lambda: load_train_test_split(output.spark, data_dir, rules).train,
        output,
    )


def random_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
    learner: ForestLearner = ForestLearner(),
) -> DataFrame:
    """Train the untuned 200-tree baseline forest, write its reports and return holdout scores."""
    split = load_train_test_split(spark, data_dir, rules)
    output = Folder.for_run(spark, output_dir)
    return modelling.evaluate(learner, split, output)["holdout_scores"]


def boosted_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    learner: BoostingLearner = BoostingLearner(),
) -> DataFrame:
    """Train boosted trees (100 trees of depth 3 by default) and return holdout scores."""
    split = load_train_test_split(spark, data_dir, rules)
    return modelling.score_labelled_users(learner.fit(split.train), split.holdout)


def boosting_rounds(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    learner: BoostingLearner = BoostingLearner(),
) -> DataFrame:
    """Compute training and holdout loss per boosting round to help choose the number of trees."""
    split = load_train_test_split(spark, data_dir, rules)
    return boosting.evaluate_boosting_rounds(learner.fit(split.train), split)


def knn_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    learner: knn.KnnLearner = knn.KnnLearner(),
) -> DataFrame:
    """Score the holdout set with a k-nearest neighbours classifier (k=5 by default)."""
    split = load_train_test_split(spark, data_dir, rules)
    return modelling.score_labelled_users(learner.fit(split.train), split.holdout)


KNN_SCORE_SUBQUERY = f"(SELECT avg(label) FROM (SELECT b.label FROM train b {_ORDER_BY_DISTANCE} LIMIT 5))"

KNN_CLASSIFIER_SQL = with_log_ctes(f"""
    SELECT *, (score > 0.5)::INT AS prediction
    FROM (SELECT user_id, label, {KNN_SCORE_SUBQUERY} AS score FROM holdout a)""")


def approx_nearest_users(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Find five approximate nearest neighbours in the training set for each holdout user."""
    split = load_train_test_split(spark, data_dir, rules)
    return knn.approx_nearest_users(split.holdout, split.train)


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
    search: ForestSearch = ForestSearch(),
    validation: Validation = Validation(),
) -> DataFrame:
    """Search 768 forests by 10-fold CV accuracy; refit the best and evaluate on the holdout."""
    split = load_train_test_split(spark, data_dir, rules, validation)
    return modelling.tune(search, split, Folder.for_run(spark, output_dir), validation)


def tune_boosted(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
    search: BoostingSearch = BoostingSearch(),
    validation: Validation = Validation(),
) -> DataFrame:
    """Search 96 boosted models by 10-fold CV AUC; refit the best and evaluate on the holdout."""
    split = load_train_test_split(spark, data_dir, rules, validation)
    return modelling.tune(search, split, Folder.for_run(spark, output_dir), validation)


def tune_knn(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
    search: knn.KnnSearch = knn.KnnSearch(),
    validation: Validation = Validation(),
) -> DataFrame:
    """Search k from 1 to 29 by 10-fold CV accuracy and evaluate the best k on the holdout."""
    split = load_train_test_split(spark, data_dir, rules, validation)
    return modelling.tune(search, split, Folder.for_run(spark, output_dir), validation)


# Expects the tables ``known`` (train) and ``unseen`` (test). For each ``search``, defines
# ``candidates`` (CV accuracy per k), ``winner`` (best k) and ``scored`` (test scores for that k).
_KNN_SEARCH_CTES = f"""
    votes AS (
        SELECT a.search, a.fold, a.label, row_number() OVER w AS k, avg(b.label) OVER w AS score
        FROM known a JOIN known b ON a.search = b.search AND a.fold <> b.fold
        WINDOW w AS (PARTITION BY a.search, a.user_id {_ORDER_BY_DISTANCE}) QUALIFY k <= 29),
    candidates AS (
        SELECT search, k::INT AS k, avg(accuracy) AS mean_accuracy
        FROM (
            SELECT search, k, fold, avg(((score > 0.5)::INT = label)::INT) AS accuracy
            FROM votes GROUP BY ALL) c
        GROUP BY search, c.k
        HAVING count(*) = (SELECT count(DISTINCT fold) FROM known WHERE known.search = c.search)),
    winner AS (
        SELECT search, k FROM candidates QUALIFY
            row_number() OVER (PARTITION BY search ORDER BY round(mean_accuracy, 9) DESC, k) = 1),
    scored AS (
        SELECT search, a.label, avg(b.label) OVER w AS score
        FROM unseen a JOIN known b USING (search) JOIN winner USING (search)
        WINDOW w AS (PARTITION BY a.user_id {_ORDER_BY_DISTANCE}) QUALIFY row_number() OVER w = k)"""

TUNE_KNN_SQL = with_log_ctes(
    f"""
    WITH known AS (SELECT *, 0 AS search FROM train),
    unseen AS (SELECT *, 0 AS search FROM holdout), {_KNN_SEARCH_CTES}
    SELECT *, if(is_best, (SELECT avg(((score > 0.5)::INT = label)::INT) FROM scored), NULL)
            AS holdout_accuracy,
        if(is_best, (SELECT roc_auc FROM ({build_auc_sql("scored", "search")})), NULL) AS holdout_auc
    FROM (SELECT k, mean_accuracy, k = (SELECT k FROM winner) AS is_best FROM candidates)"""
)


def nested_cv_score(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the AUC of the k-NN search by nested CV over seven outer folds of the holdout."""
    return knn.nested_cv_score(load_train_test_split(spark, data_dir, rules).holdout)


NESTED_CV_SCORE_SQL = with_log_ctes(
    f"""
    WITH unseen AS (
        SELECT *, (row_number() OVER (PARTITION BY label ORDER BY draw) - 1) % 7 AS search
        FROM holdout),
    known AS (
        SELECT *, (row_number() OVER (PARTITION BY search, label ORDER BY draw) - 1) % 10 AS fold
        FROM (SELECT * RENAME (search AS own), unnest(range(7)) AS search FROM unseen)
        WHERE search <> own), {_KNN_SEARCH_CTES}
    SELECT search::INT AS outer_fold, users, k AS best_k, roc_auc, avg(roc_auc) OVER () AS mean_auc
    FROM (SELECT search, count(*) AS users FROM unseen GROUP BY search)
    LEFT JOIN winner USING (search) LEFT JOIN ({build_auc_sql("scored", "search")}) USING (search)"""
)


def search_stability(
    spark: SparkSession, data_dir: str, *, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Compare the best k for k-NN across seeds, holdout fractions, fold counts and metrics."""
    return stability.evaluate_search_stability(
        training_set(*dataset.logs(spark, data_dir), rules)
    )


def _auc_and_accuracy_sql(scores_table: str, by: str) -> str:
    return f"""
        SELECT * FROM ({build_auc_sql(scores_table, by)}) NATURAL JOIN (
            SELECT {by}, avg(((score > 0.5)::INT = label)::INT) AS accuracy
            FROM {scores_table} GROUP BY ALL)"""


SEARCH_STABILITY_SQL = with_log_ctes(f"""
    WITH settings AS (
        FROM (VALUES (42), (43)) s(seed), (VALUES (20), (30)) h(holdout_pct),
            (VALUES (7), (10)) f(folds)),
    searches AS (SELECT *, 10000 * seed + 100 * holdout_pct + folds AS search FROM settings),
    drawn AS (
        SELECT *, md5(seed || ':' || user_id) AS draw,
            row_number() OVER (PARTITION BY search ORDER BY draw)
                <= ceil(count(*) OVER (PARTITION BY search) * holdout_pct / 100) AS is_test
        FROM labelled, searches),
    known AS (
        SELECT *, (row_number() OVER (PARTITION BY search, label ORDER BY draw) - 1) % folds AS fold
        FROM drawn WHERE NOT is_test),
    votes AS (
        SELECT a.search, a.fold, a.label, row_number() OVER w AS k, avg(b.label) OVER w AS score
        FROM (FROM known UNION ALL SELECT *, -1 FROM drawn WHERE is_test) a
        JOIN known b ON a.search = b.search AND a.fold <> b.fold
        WINDOW w AS (PARTITION BY a.search, a.user_id {_ORDER_BY_DISTANCE}) QUALIFY k <= 29),
    measured AS ({_auc_and_accuracy_sql("votes", "search, fold, k")}),
    means AS (
        SELECT search, k, unnest(['accuracy', 'roc_auc']) AS metric,
            unnest([avg(accuracy), avg(roc_auc)]) AS mean_score
        FROM measured m WHERE fold >= 0 GROUP BY search, k
        HAVING count(*) = (SELECT count(DISTINCT fold) FROM known WHERE known.search = m.search)),
    winners AS (
        SELECT search, metric, k::INT AS best_k, mean_score, accuracy AS holdout_accuracy,
            roc_auc AS holdout_auc
        FROM means JOIN measured USING (search, k) WHERE fold = -1 AND mean_score IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY search, metric ORDER BY round(mean_score, 9) DESC, k) = 1)
    SELECT seed, holdout_pct, folds, metric,
        (SELECT count(*) FROM drawn WHERE is_test AND drawn.search = s.search) AS holdout_users,
        winners.* EXCLUDE (search, metric)
    FROM (FROM searches, (VALUES ('accuracy'), ('roc_auc')) m(metric)) s
    LEFT JOIN winners USING (search, metric)""")


def course_outcome_study(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
    searches: Sequence[Search] = modelling.SEARCHES,
    baseline: Learner = ForestLearner(),
    validation: Validation = Validation(),
) -> DataFrame:
    """Run the resumable end-to-end pipeline, from ingestion to comparing three tuned models."""
    files = dataset.get_file_sources(spark, data_dir)
    output = Folder.for_run(spark, output_dir)
    return modelling.run_course_outcome_study(
        *files, output, rules, searches, baseline, validation
    )


def at_risk_users(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the undecided users, ranked from least to most likely to complete."""
    output = Folder.for_run(spark, output_dir)
    model = load_or_train_model(data_dir, rules, output)
    logs = dataset.logs(spark, data_dir)
    return output.table(
        "at_risk_users", lambda: scoring.rank_at_risk_users(model, *logs, rules)
    )


def risk_explanations(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute feature contributions to each undecided user's risk against the median completer."""
    train = load_train_test_split(spark, data_dir, rules).train
    output = Folder.for_run(spark, output_dir)
    model = modelling.load_or_fit(BoostingLearner(), lambda: train, output)
    user_features = materialize(
        build_undecided_user_features(*dataset.logs(spark, data_dir), rules)
    )
    return explanations.explain_risks(
        model, user_features, explanations.compute_completer_medians(train)
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Save a model trained on the stored logs, reload it and score the users in the new files."""
    output = Folder.for_run(spark, output_dir)
    load_or_train_model(data_dir, rules, output)
    model = modelling.load_model(BoostingLearner(), output)
    return scoring.score_users_from_files(
        model, *dataset.get_file_sources(spark, data_dir), output, rules
    )


def out_of_time_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CourseRules = DEFAULT_RULES,
    cutoff: int = BACKTEST_CUTOFF,
    learner: Learner = BoostingLearner(),
) -> DataFrame:
    """Backtest boosted trees by training as of a cutoff and scoring users who started later."""
    logs = dataset.logs(spark, data_dir)
    return scoring.run_out_of_time_backtest(learner, *logs, cutoff, rules)
