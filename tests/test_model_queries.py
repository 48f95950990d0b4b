"""End-to-end tests of the modelling queries on edge-case logs with an injected signal."""

import json
from functools import partial
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql.functions import avg, col, lit

from coursewatch.jobs import scoring
from coursewatch.models.boosting import BoostingLearner
from coursewatch.models.boosting_search import BoostingSearch
from coursewatch.models.knn import KnnSearch
from coursewatch.operators.features import FEATURES
from coursewatch.operators.sampling import Validation
from coursewatch.plans import deliveries, features, models, streams
from coursewatch.plans.definitions import INGESTED_LOGS, with_log_ctes
from coursewatch.rules import DEFAULT_RULES
from coursewatch.sources import dataset
from coursewatch.storage.folders import Folder
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    pairwise_auc,
    run_sql,
    get_sample_dir,
    stopping_before,
)

# Users with the injected signal are perfectly separable; the edge-case sixth carries no signal.
MIN_EXPECTED_AUC = 0.85

SMALL_BOOSTING_LEARNER = BoostingLearner(num_trees=5)
BOOSTING_SEARCH = BoostingSearch(learning_rate=(0.1,), max_depth=(2,), num_trees=(1, 3))
REPORTS = {
    "accuracy",
    "classification_report",
    "confusion_matrix",
    "roc_curve",
    "roc_auc",
}


def compute_auc(scored_df):
    return pairwise_auc(*zip(*scored_df.select("label", "score").collect()))


@pytest.mark.parametrize(
    "query",
    [
        models.random_forest,
        partial(models.boosted_trees, learner=SMALL_BOOSTING_LEARNER),
    ],
    ids=["forest", "boosted"],
)
def test_scores_full_holdout_above_min_auc(spark, planted_dir, query):
    scored_df = query(spark, planted_dir)
    holdout_sql = with_log_ctes("SELECT user_id, label FROM holdout")
    assert_matches_sql(scored_df.select("user_id", "label"), holdout_sql, planted_dir)
    assert all(row.prediction == (row.score > 0.5) for row in scored_df.collect())
    assert compute_auc(scored_df) > MIN_EXPECTED_AUC


def test_last_boosting_round_matches_full_model_auc(spark, planted_dir):
    last_round = max(
        models.boosting_rounds(
            spark, planted_dir, learner=SMALL_BOOSTING_LEARNER
        ).collect()
    )
    scored_df = models.boosted_trees(spark, planted_dir, learner=SMALL_BOOSTING_LEARNER)
    assert last_round.holdout_auc == pytest.approx(compute_auc(scored_df), abs=1e-12)


@pytest.fixture(scope="module")
def large_course():
    """Return a data directory with at least 100 holdout users per label, and the minimum AUC."""
    data_dir = get_sample_dir("sf0.1")
    labels, correct = zip(
        *run_sql(with_log_ctes("SELECT label, correct FROM holdout"), data_dir)[1]
    )
    assert min(labels.count(0), labels.count(1)) >= 100
    return data_dir, pairwise_auc(labels, correct) - 0.05


@pytest.mark.parametrize("query", [models.random_forest, models.boosted_trees])
def test_default_models_meet_single_feature_baseline(spark, large_course, query):
    data_dir, min_auc = large_course
    assert compute_auc(query(spark, data_dir)) >= min_auc


@pytest.mark.parametrize(
    ("query", "axes"),
    [
        (
            models.tune_forest,
            [range(1, 12, 2), range(1, 5), range(2, 10), (10, 20, 30, 40)],
        ),
        (models.tune_boosted, [(0.1, 0.01, 0.05), range(2, 10), (60, 100, 140, 180)]),
    ],
    ids=["forest", "boosted"],
)
def test_grid_search_covers_full_default_grid(spark, large_course, query, axes):
    data_dir, min_auc = large_course
    rows = sorted(query(spark, data_dir).collect())
    assert [row[1 : len(axes) + 1] for row in rows] == list(product(*axes))
    assert all(row[len(axes) + 1] > 0.7 for row in rows)
    (best_row,) = (row for row in rows if row.is_best)
    assert best_row.holdout_auc >= min_auc


def test_search_uses_configured_seed_holdout_folds_and_metric(spark, odd_dir):
    search = KnnSearch(metric="roc_auc")
    validation = Validation(test_size=0.3, folds=7, seed=43)
    best_df = models.tune_knn(
        spark, odd_dir, search=search, validation=validation
    ).where("is_best")
    expected_sql = f"""
        SELECT best_k AS k, mean_score AS mean_auc, holdout_accuracy, holdout_auc
        FROM ({models.SEARCH_STABILITY_SQL})
        WHERE (seed, holdout_pct, folds, metric) = (43, 30, 7, 'roc_auc')"""
    assert_matches_sql(best_df.drop("is_best"), expected_sql, odd_dir)


def test_approximate_search_is_exact_within_single_tile(spark, planted_dir):
    neighbours_df = models.approx_nearest_users(spark, planted_dir)
    scores_df = neighbours_df.groupBy("user_id").agg(
        avg("neighbour_label").alias("score")
    )
    exact_sql = f"SELECT user_id, score FROM ({models.KNN_CLASSIFIER_SQL})"
    assert_matches_sql(scores_df, exact_sql, planted_dir)


def test_model_refresh_resumes_after_crash_and_promotes_only_on_higher_auc(
    spark, planted_dir, output
):
    with stopping_before("versions/batch=1"):
        streams.stream_model_refresh(spark, planted_dir, output_dir=output.path)
    history_df = streams.stream_model_refresh(
        spark, planted_dir, output_dir=output.path
    )
    first_version, *later_versions = sorted(history_df.collect())
    assert first_version.is_promoted and [
        version.version for version in later_versions
    ] == [2, 3]
    assert all(
        v.is_promoted == (v.holdout_auc > v.incumbent_auc) for v in later_versions
    )
    assert later_versions[-1].holdout_auc > MIN_EXPECTED_AUC

    labelled_count_sql = with_log_ctes(
        f"""
        SELECT count(*) FROM labelled JOIN ({streams.PUBLISHED_FEATURES_SQL}) USING (user_id)"""
    )
    assert [
        (later_versions[-1].train_users + later_versions[-1].holdout_users,)
    ] == run_sql(labelled_count_sql, planted_dir)[1]


def test_backtest_does_not_leak_data_after_cutoff(spark, planted_dir):
    learner = SMALL_BOOSTING_LEARNER
    cutoff = models.BACKTEST_CUTOFF
    events, submissions = dataset.logs(spark, planted_dir)
    scored_df = models.out_of_time_backtest(spark, planted_dir, learner=learner)
    assert compute_auc(scored_df) > MIN_EXPECTED_AUC
    post_cutoff_sql = f"""
        SELECT user_id, label FROM labelled JOIN users USING (user_id)
        WHERE min_timestamp > {cutoff}"""
    assert_matches_sql(
        scored_df.select("user_id", "label"),
        with_log_ctes(post_cutoff_sql),
        planted_dir,
    )

    pre_cutoff_df = events.where(col("timestamp") <= cutoff)
    augmented_df = events.unionByName(
        pre_cutoff_df.withColumn("timestamp", lit(cutoff + 1))
    )
    assert_rows_equal(
        scoring.run_out_of_time_backtest(learner, augmented_df, submissions, cutoff),
        scored_df,
    )


@pytest.fixture(scope="module")
def model_dir(spark, planted_dir, tmp_path_factory):
    """Return an output directory that already contains the trained default model."""
    path = str(tmp_path_factory.mktemp("model"))
    models.load_or_train_model(planted_dir, DEFAULT_RULES, Folder(spark, path))
    return path


@pytest.fixture
def saved_risks(spark, planted_dir, model_dir):
    """Yield the saved model's risk scores by user ID, and fail the test if it refits the model."""
    with patch.object(BoostingLearner, "fit", side_effect=AssertionError):
        model = models.load_or_train_model(
            planted_dir, DEFAULT_RULES, Folder(spark, model_dir)
        )
        scored_df = model.predict_probability(
            features.early_features(spark, planted_dir)
        )
        yield {row.user_id: 1 - row.score for row in scored_df.collect()}


def test_ranks_all_unlabelled_users_by_risk(spark, planted_dir, model_dir, saved_risks):
    at_risk_df = models.at_risk_users(spark, planted_dir, output_dir=model_dir)
    unlabelled_sql = with_log_ctes(
        "SELECT * FROM features ANTI JOIN labelled USING (user_id)"
    )
    assert_matches_sql(
        at_risk_df.select("user_id", *FEATURES), unlabelled_sql, planted_dir
    )
    rows = sorted(at_risk_df.collect(), key=lambda row: (-row.risk, row.user_id))
    assert [row.risk_rank for row in rows] == list(range(1, len(rows) + 1))
    assert all(row.risk == saved_risks[row.user_id] for row in rows)


def test_baseline_plus_feature_contributions_equals_risk(
    spark, planted_dir, model_dir, saved_risks
):
    explanations_pdf = models.risk_explanations(
        spark, planted_dir, output_dir=model_dir
    ).toPandas()
    unlabelled_sql = with_log_ctes(
        "SELECT user_id FROM features ANTI JOIN labelled USING (user_id)"
    )
    assert sorted(zip(explanations_pdf.user_id)) == sorted(
        run_sql(unlabelled_sql, planted_dir)[1] * 6
    )
    median_exprs = ", ".join(f"quantile_disc({name}, 0.5)" for name in FEATURES)
    _, (medians,) = run_sql(
        with_log_ctes(f"SELECT {median_exprs} FROM train WHERE label = 1"), planted_dir
    )
    for user_id, user_pdf in explanations_pdf.groupby("user_id"):
        assert set(user_pdf.risk) == {saved_risks[user_id]}
        assert dict(zip(user_pdf.feature, user_pdf.typical_value)) == dict(
            zip(FEATURES, medians)
        )
        assert (
            user_pdf.typical_risk.max() + user_pdf.contribution.sum()
            == pytest.approx(saved_risks[user_id])
        )


@pytest.mark.usefixtures("saved_risks")
def test_saved_model_scores_ingested_users_above_min_auc(spark, planted_dir, model_dir):
    scored_df = models.saved_model_scoring(spark, planted_dir, output_dir=model_dir)
    ingested_features_sql = with_log_ctes("SELECT * FROM features", INGESTED_LOGS)
    assert_matches_sql(
        scored_df.select("user_id", *FEATURES), ingested_features_sql, planted_dir
    )
    labelled_rows = run_sql(deliveries.TRAINING_SET_FROM_FILES_SQL, planted_dir)[1]
    labelled_pdf = (
        scored_df.toPandas().set_index("user_id").loc[[row[0] for row in labelled_rows]]
    )
    labels = [row[-1] for row in labelled_rows]
    assert pairwise_auc(labels, labelled_pdf.score) > MIN_EXPECTED_AUC


def test_streaming_risk_scores_match_batch(spark, planted_dir, model_dir, saved_risks):
    scored_df = streams.stream_risk_scores(spark, planted_dir, output_dir=model_dir)
    published_rows = run_sql(streams.PUBLISHED_FEATURES_SQL, planted_dir)[1]
    assert_rows_equal(
        scored_df,
        [(user_id, end, saved_risks[user_id]) for user_id, end, *_ in published_rows],
    )
