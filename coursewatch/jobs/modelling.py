"""Fit, tune and compare classifiers. The holdout set is never used to fit or select a model."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from coursewatch.evaluation.classification import (
    accuracy,
    classification_report,
    confusion_matrix,
)
from coursewatch.evaluation.roc import roc_auc, roc_curve
from coursewatch.functions.measures import total
from coursewatch.jobs.preparation import training_set_from_files
from coursewatch.models.base import Classifier, Learner, predict_label
from coursewatch.models.boosting_search import BoostingSearch
from coursewatch.models.forest import ForestLearner, ForestSearch
from coursewatch.models.knn import KnnSearch
from coursewatch.models.search import Search, best_params
from coursewatch.operators.sampling import (
    Split,
    Validation,
    assign_stratified_folds,
    train_test_split,
)
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.session import run_concurrently
from coursewatch.sources.deliveries import Delivery
from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import materialize

SEARCHES = (ForestSearch(), KnnSearch(), BoostingSearch())


def load_model(learner: Learner, output: Folder) -> Classifier:
    """Load the ``model`` saved in a job's output folder."""
    return learner.load(output.spark, (output / "model").path)


def load_or_fit(
    learner: Learner, load_train: Callable[[], DataFrame], output: Folder
) -> Classifier:
    """Load the saved model if it exists; otherwise fit one on ``load_train()`` and save it."""
    if (output / "model").exists():
        return load_model(learner, output)
    model = learner.fit(load_train())
    output.publish("model", model.save)
    return model


def score_labelled_users(model: Classifier, users: DataFrame) -> DataFrame:
    """Return each user's true ``label`` with the model's ``score`` and ``prediction``."""
    return predict_label(model, users).select("user_id", "label", "score", "prediction")


def evaluate(learner: Learner, split: Split, output: Folder) -> dict[str, DataFrame]:
    """Save a fitted model, its ``holdout_scores`` and their reports; return the tables by name."""
    scores = output.table(
        "holdout_scores",
        lambda: score_labelled_users(
            load_or_fit(learner, lambda: split.train, output), split.holdout
        ),
    )
    reports = (accuracy, confusion_matrix, classification_report, roc_curve, roc_auc)
    tables = output.tables(
        {report.__name__: partial(report, scores, by=()) for report in reports}
    )
    return {"holdout_scores": scores, **tables}


def tune(
    search: Search, split: Split, output: Folder, validation: Validation = Validation()
) -> DataFrame:
    """Run a cross-validated grid search, then refit and :func:`evaluate` the best candidate.

    The search uses only the training set. Returns all candidates, with ``holdout_accuracy`` and
    ``holdout_auc`` set on the best one.
    """

    def cross_validate() -> DataFrame:
        train_with_folds = assign_stratified_folds(
            split.train, validation.folds, validation.seed
        )
        return search.cross_validate(materialize(train_with_folds))

    candidates = output.table("candidates", cross_validate)
    holdout_accuracy = holdout_auc = None
    if best_candidate := best_params(candidates).first():
        reports = evaluate(search.learner(best_candidate), split, output)
        holdout_accuracy = reports["accuracy"].first().accuracy
        holdout_auc = reports["roc_auc"].first().roc_auc
    return candidates.withColumns(
        {
            "holdout_accuracy": when(
                col("is_best"), lit(holdout_accuracy).cast("double")
            ),
            "holdout_auc": when(col("is_best"), lit(holdout_auc).cast("double")),
        }
    )


def run_course_outcome_study(
    event_files: Delivery,
    submission_files: Delivery,
    output: Folder,
    rules: CourseRules = DEFAULT_RULES,
    searches: Sequence[Search] = SEARCHES,
    baseline: Learner = ForestLearner(),
    validation: Validation = Validation(),
) -> DataFrame:
    """Run the full study, from CSV files to a ``comparison`` of tuned models on one holdout set.

    The prepared tables are written under ``data`` in the output folder, an untuned model under
    ``baseline``, and each search's results under its model name.
    """
    users = training_set_from_files(
        event_files, submission_files, output / "data", rules
    )
    sides = output.table(
        "split", lambda: train_test_split(users, validation.test_size, validation.seed)
    )
    split = Split.from_sides(sides)

    stages = [partial(evaluate, baseline, split, output / "baseline")]
    stages += [
        partial(tune, search, split, output / search.name, validation)
        for search in searches
    ]
    _, *tuning_results = run_concurrently(output.spark, lambda stage: stage(), stages)
    comparison_rows = map(partial(_comparison_row, sides), searches, tuning_results)
    return output.table(
        "comparison", lambda: reduce(DataFrame.unionByName, comparison_rows)
    )


def _comparison_row(
    sides: DataFrame, search: Search, candidates: DataFrame
) -> DataFrame:
    best_candidate = best_params(candidates).first()
    params_json = best_candidate and json.dumps(asdict(search.learner(best_candidate)))
    is_test = col("is_test")
    return sides.agg(
        lit(search.name).alias("model"),
        count_if(~is_test).alias("train_users"),
        count_if(is_test).alias("holdout_users"),
        total(when(is_test, col("label"))).alias("holdout_completed"),
        lit(params_json).cast("string").alias("best_params"),
        lit(best_candidate and best_candidate.holdout_accuracy)
        .cast("double")
        .alias("accuracy"),
        lit(best_candidate and best_candidate.holdout_auc)
        .cast("double")
        .alias("roc_auc"),
    )
