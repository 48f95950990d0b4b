"""Features and risk scores, published as each user's early window closes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coursewatch.jobs.user_state import UserState
from coursewatch.models.base import Classifier, predict_risk
from coursewatch.operators.early import window_end
from coursewatch.operators.features import FEATURE_SCHEMA
from coursewatch.rules import CourseRules
from coursewatch.sources.logs import combine_logs
from coursewatch.storage.folders import Folder
from coursewatch.storage.tables import NUM_USER_BUCKETS, UpsertTable
from coursewatch.streaming.job import StreamJob

RISK_SCHEMA = "user_id bigint, window_end bigint, risk double"


class EarlyFeatureStream(StreamJob):
    """Maintains :attr:`features` for each user whose early window has closed.

    A user's features are recomputed from :attr:`state` whenever a late row falls within their
    window. The number of state ``buckets`` must not change across restarts.
    """

    def __init__(self, folder: Folder, buckets: int = NUM_USER_BUCKETS) -> None:
        super().__init__(folder)
        schema = f"user_id bigint, window_end bigint, {FEATURE_SCHEMA}"
        self.features = UpsertTable(folder / "features", schema, ["user_id"])
        self.state = UserState(folder, buckets)

    def prepare(self, events: DataFrame, submissions: DataFrame) -> DataFrame:
        return combine_logs(events, submissions)

    def update(self, batch_df: DataFrame, batch_id: int, rules: CourseRules) -> None:
        self.publish(self.state.advance(batch_df, batch_id, rules), batch_id, rules)

    def publish(
        self, changed_users: DataFrame, batch_id: int, rules: CourseRules
    ) -> DataFrame:
        """Upsert and return the new or corrected feature rows for a micro-batch's changed users."""
        users = changed_users.withColumn("window_end", window_end(rules))
        ready_users = users.filter(
            col("window_changed") & (col("window_end") <= rules.now)
        )
        return self.features.merge(
            batch_id, self.state.with_features(ready_users, batch_id, rules)
        )


class RiskScoreStream(EarlyFeatureStream):
    """Also scores published features with a fixed model and upserts them into :attr:`risks`."""

    def __init__(
        self, folder: Folder, model: Classifier, buckets: int = NUM_USER_BUCKETS
    ) -> None:
        super().__init__(folder, buckets)
        self.model = model
        self.risks = UpsertTable(folder / "risks", RISK_SCHEMA, ["user_id"])

    def update(self, batch_df: DataFrame, batch_id: int, rules: CourseRules) -> None:
        new_features = self.publish(
            self.state.advance(batch_df, batch_id, rules), batch_id, rules
        )
        self.risks.merge(batch_id, predict_risk(self.model, new_features))
