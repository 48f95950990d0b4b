"""Retrain the classifier as new labels become available."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit

from coursewatch.evaluation.roc import roc_auc
from coursewatch.jobs.modelling import load_model, load_or_fit
from coursewatch.jobs.user_state import compute_batch_totals
from coursewatch.models.base import Classifier, Learner, predict_risk
from coursewatch.models.boosting import BoostingLearner
from coursewatch.operators.sampling import Split, is_in_stable_holdout
from coursewatch.operators.users import flag_outcomes, label_users
from coursewatch.rules import CourseRules
from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import materialize
from coursewatch.storage.tables import NUM_USER_BUCKETS, AppendTable, UpsertTable
from coursewatch.streaming.features import RISK_SCHEMA, EarlyFeatureStream

# Recorded per micro-batch: the maximum event time so far and an upper bound on training set size.
_PROGRESS_SCHEMA = "latest_event bigint, most_train_users bigint"
_VERSION_SCHEMA = (
    "version int, as_of bigint, train_users bigint, holdout_users bigint, holdout_auc double, "
    "incumbent_auc double, is_promoted boolean, serving_version int"
)


class ModelRefreshStream(EarlyFeatureStream):
    """Trains a challenger whenever enough new labels are available, and serves the better model.

    Labels are computed as of the maximum event time seen, so users do not appear to have dropped
    out while the stream is catching up. Challenger and incumbent are compared by AUC on the same
    stable holdout set, which no version is trained on. :attr:`versions` records each decision.
    :attr:`risks` holds every published user's risk score from the serving version: a promotion
    rescores all users, and any other micro-batch rescores only those whose features changed.

    Args:
        folder: The folder for the stream's checkpoint, tables and models.
        learner: The learner used to train each version.
        min_growth: The relative growth in training users since the last fit needed to retrain.
        min_gain: The AUC gain a challenger must strictly exceed to replace the incumbent.
    """

    def __init__(
        self,
        folder: Folder,
        learner: Learner = BoostingLearner(),
        min_growth: float = 0.1,
        min_gain: float = 0.0,
        buckets: int = NUM_USER_BUCKETS,
    ) -> None:
        super().__init__(folder, buckets)
        self.learner = learner
        self.min_growth = min_growth
        self.min_gain = min_gain
        self.versions = AppendTable(folder / "versions", _VERSION_SCHEMA)
        self.risks = UpsertTable(
            folder / "risks", f"{RISK_SCHEMA}, version int", ["user_id"]
        )
        self._progress = AppendTable(folder / "progress", _PROGRESS_SCHEMA)

    def serving_model(self) -> Classifier | None:
        """Load the serving model, or return None until train and holdout both have both classes."""
        latest = self._latest_decision()
        if latest is None:
            return None
        return load_model(self.learner, self._model_folder(latest.serving_version))

    def update(self, batch_df: DataFrame, batch_id: int, rules: CourseRules) -> None:
        last_progress = self._progress.read_batches(
            self._progress.batches(batch_id - 1)[-1:]
        ).first()
        max_event_time, max_train_users = last_progress or (None, 0)
        batch_totals = compute_batch_totals(batch_df)
        max_event_time = batch_totals.agg(
            greatest(F.max("last_timestamp"), lit(max_event_time))
        ).first()[0]
        if max_event_time is not None:
            rules = replace(rules, now=min(rules.now, max_event_time))
        changed_users = self.state.advance(batch_df, batch_id, rules, batch_totals)
        new_features = self.publish(changed_users, batch_id, rules)

        # Avoid a full scan until enough users have changed for retraining to be possible.
        max_train_users += (
            _compute_labels(changed_users, rules)
            .filter(~is_in_stable_holdout())
            .count()
        )
        if batch_id not in self.versions.batches() and self._has_grown(max_train_users):
            max_train_users = self._challenge(batch_id, rules)
        self._score(new_features, batch_id)
        self._record(
            self._progress,
            batch_id,
            latest_event=max_event_time,
            most_train_users=max_train_users,
        )

    def _score(self, new_features: DataFrame, batch_id: int) -> None:
        if latest := self._latest_decision():
            is_newly_promoted = (
                latest.is_promoted and batch_id in self.versions.batches()
            )
            features = (
                self.features.read(batch_id) if is_newly_promoted else new_features
            )
            risks = predict_risk(self.serving_model(), features)
            self.risks.merge(
                batch_id, risks.withColumn("version", lit(latest.serving_version))
            )

    def _has_grown(self, num_train_users: int) -> bool:
        latest = self._latest_decision()
        return num_train_users > (
            latest.train_users * (1 + self.min_growth) if latest else 0
        )

    def _challenge(self, batch_id: int, rules: CourseRules) -> int:
        """Train and evaluate a challenger if one is due. Return the number of training users."""
        labeled_df = self.features.read(batch_id).join(
            _compute_labels(self.state.totals.read(batch_id), rules), "user_id"
        )
        split_df = materialize(labeled_df.withColumn("is_test", is_in_stable_holdout()))
        class_counts = (
            split_df.groupBy("is_test", "label")
            .agg(count("*").alias("users"))
            .collect()
        )
        num_train_users = sum(row.users for row in class_counts if not row.is_test)
        if len(class_counts) < 4 or not self._has_grown(num_train_users):
            return num_train_users

        latest = self._latest_decision()
        split = Split.from_sides(split_df)
        version = latest.version + 1 if latest else 1
        challenger = load_or_fit(
            self.learner, lambda: split.train, self._model_folder(version)
        )
        holdout_auc = _compute_holdout_auc(challenger, split)
        incumbent_auc = (
            _compute_holdout_auc(self.serving_model(), split) if latest else None
        )
        is_promoted = latest is None or holdout_auc > incumbent_auc + self.min_gain
        decision = {
            "version": version,
            "as_of": rules.now,
            "train_users": num_train_users,
            "holdout_users": sum(row.users for row in class_counts if row.is_test),
            "holdout_auc": holdout_auc,
            "incumbent_auc": incumbent_auc,
            "is_promoted": is_promoted,
            "serving_version": version if is_promoted else latest.serving_version,
        }
        self._record(self.versions, batch_id, **decision)
        return num_train_users

    def _record(
        self, table: AppendTable, batch_id: int, **values: float | None
    ) -> None:
        columns = {name: lit(value) for name, value in values.items()}
        table.append(
            batch_id, self.folder.spark.range(1, numPartitions=1).withColumns(columns)
        )

    def _latest_decision(self) -> Row | None:
        return self.versions.read_batches(self.versions.batches()[-1:]).first()

    def _model_folder(self, version: int) -> Folder:
        return self.folder / "models" / f"version-{version}"


def _compute_labels(totals: DataFrame, rules: CourseRules) -> DataFrame:
    return label_users(flag_outcomes(totals, rules)).select("user_id", "label")


def _compute_holdout_auc(model: Classifier, split: Split) -> float:
    return roc_auc(model.predict_probability(split.holdout), by=()).first().roc_auc
