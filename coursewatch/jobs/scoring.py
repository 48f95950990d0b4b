"""Batch scoring, risk ranking and backtesting jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from coursewatch.jobs.landing import snapshot_input_files
from coursewatch.jobs.modelling import score_labelled_users
from coursewatch.models.base import Classifier, Learner, predict_label, predict_risk
from coursewatch.operators.features import (
    build_early_features,
    build_undecided_user_features,
    build_training_set_as_of,
    with_features,
)
from coursewatch.operators.ordering import Ordering
from coursewatch.operators.users import label_users, compute_user_outcomes
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources.deliveries import Delivery
from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import materialize


def rank_at_risk_users(
    model: Classifier,
    events: DataFrame,
    submissions: DataFrame,
    rules: CourseRules = DEFAULT_RULES,
) -> DataFrame:
    """Return all undecided users with their features, ``risk`` and 1-based ``risk_rank``."""
    users = build_undecided_user_features(events, submissions, rules)
    by_risk_desc = Ordering([desc("risk"), "user_id"])
    ranked = by_risk_desc.numbered(
        by_risk_desc.slice(predict_risk(model, users)), "risk_rank"
    )
    return ranked.select(*users.columns, "risk", "risk_rank")


def score_users_from_files(
    model: Classifier,
    event_files: Delivery,
    submission_files: Delivery,
    output: Folder,
    rules: CourseRules = DEFAULT_RULES,
) -> DataFrame:
    """Write ``scores`` for every user with an event in the input files, using only those files."""

    def compute_scores() -> DataFrame:
        events, submissions = snapshot_input_files(
            output, event_files, submission_files
        ).logs()
        return predict_label(model, build_early_features(events, submissions, rules))

    return output.table("scores", compute_scores)


def run_out_of_time_backtest(
    learner: Learner,
    events: DataFrame,
    submissions: DataFrame,
    cutoff: int,
    rules: CourseRules = DEFAULT_RULES,
) -> DataFrame:
    """Train on the data as of the cutoff and score the labelled users who started after it."""
    train_df = materialize(
        build_training_set_as_of(events, submissions, [cutoff], rules)
    )
    test_df = label_users(compute_user_outcomes(events, rules)).filter(
        col("min_timestamp") > cutoff
    )
    return score_labelled_users(
        learner.fit(train_df), with_features(test_df, events, submissions, rules)
    )
