"""Secret detection: patterns generate candidates, and a character CNN scores each in context.

Labelled findings are split three ways: 50% to train the network, 20% to calibrate its logits into
probabilities (Platt, 1999), and 30% to set per-kind thresholds that meet the target recall.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, left, lit, right, xxhash64

from coursewatch.llm.char_cnn import AFTER, BEFORE, CharCnn, Excerpt, sigmoid
from coursewatch.llm.documents import text, texts
from coursewatch.llm.secret_candidates import BASE_KINDS, WIDE_PATTERNS, propose
from coursewatch.llm.spans import SPANS_TYPE, redact
from coursewatch.llm.tasks import chunk_batches
from coursewatch.storage.shipping import ship_package

FINDING_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SecretLearner:
    """Hyperparameters and training for the secret scanner.

    Attributes:
        recall: Minimum probability that a new secret from the same distribution as the labelled
            ones reaches its kind's threshold. Kinds with too few labelled secrets to guarantee
            this are always reported.
        max_findings: Maximum number of distinct findings to learn from, sampled by hash. This
            limits the cost of training, which runs on the driver.
    """

    recall: float = 0.98
    max_findings: int = 12_000
    steps: int = 300
    seed: int = 42

    def fit(self, findings: DataFrame) -> "SecretScanner":
        """Fit a scanner to ``FINDING_SCHEMA`` rows, ignoring those with a null value or label."""
        rows = (
            findings.dropna(subset=["value", "is_secret"])
            .fillna("", ["kind", "before", "after"])
            .select(
                right("before", lit(BEFORE)).alias("before"),
                "value",
                left("after", lit(AFTER)).alias("after"),
                "kind",
                "is_secret",
            )
            .distinct()
            .orderBy(
                xxhash64("before", "value", "after", lit(self.seed)),
                "kind",
                "is_secret",
            )
            .take(self.max_findings)
        )
        excerpts, kinds = [row[:3] for row in rows], np.array(
            [row.kind for row in rows]
        )
        labels = np.array([row.is_secret for row in rows], bool)
        train_end = len(rows) // 2
        calibration_end = len(rows) * 7 // 10
        if len(set(labels[:train_end])) < 2 or train_end == calibration_end:
            raise ValueError("need more findings, of both secrets and harmless values")

        network = CharCnn.train(
            excerpts[:train_end], labels[:train_end], self.steps, self.seed
        )
        logits = network.logits(excerpts[train_end:calibration_end])
        slope, intercept = fit_platt_scaling(logits, labels[train_end:calibration_end])
        scores = sigmoid(slope * network.logits(excerpts[calibration_end:]) + intercept)
        kinds, labels = kinds[calibration_end:], labels[calibration_end:]
        thresholds = {
            pattern.kind: compute_recall_threshold(
                scores[labels & (kinds == pattern.kind)], self.recall
            )
            for pattern in WIDE_PATTERNS
        }
        return SecretScanner(
            network, slope, intercept, dict.fromkeys(BASE_KINDS, 0.0) | thresholds
        )


@dataclass(frozen=True)
class SecretScanner:
    """A calibrated network of a few thousand weights, with a score threshold for each kind."""

    network: CharCnn
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for every row, including duplicates and null ids.

        Spans are sorted by start, then by the order in which kinds are listed, and may overlap. An
        ``assign`` span covers the whole assignment; other spans cover only the secret. Null and
        empty texts have no spans. Texts and values are never truncated. No shuffle is required.
        """
        return texts(docs).select(
            "doc_id", self._spans(docs.sparkSession).alias("spans")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each secret with a placeholder such as ``[ACCESS]``, keeping variable names."""
        return redact(docs, self._spans(docs.sparkSession, values_only=True))

    def probabilities(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        return sigmoid(self.slope * self.network.logits(excerpts) + self.intercept)

    def _spans(self, spark: SparkSession, values_only: bool = False) -> Column:
        ship_package(spark)

        @arrow_udf(SPANS_TYPE)
        def secret_spans(batch: pa.Array) -> pa.Array:
            chunks = chunk_batches([pa.record_batch({"text": batch})])
            spans = [
                row_spans
                for chunk in chunks
                for row_spans in self._scan(chunk["text"], values_only)
            ]
            return pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))

        return secret_spans(text())

    def _scan(self, chunk: pa.Array, values_only: bool) -> list[list[tuple]]:
        spans = [[] for _ in range(len(chunk))]
        candidates = propose(chunk)
        for candidate, score in zip(
            candidates, self.probabilities([c.excerpt for c in candidates])
        ):
            if score >= self.thresholds[candidate.kind]:
                start = candidate.value_start if values_only else candidate.start
                spans[candidate.row].append(
                    (candidate.kind, start, candidate.end, score)
                )
        return spans


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit. Label smoothing keeps both finite."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design_matrix = np.column_stack([logits, np.ones_like(logits)])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * fitted * (1 - fitted)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design_matrix.T @ (fitted - targets))
    return float(coefficients[0]), float(coefficients[1])


def compute_recall_threshold(secret_scores: np.ndarray, recall: float) -> float:
    """Return the score threshold that meets the target ``recall``, capped at 0.5.

    A new secret scores below the k-th lowest of n held-out secrets with probability k / (n + 1).
    """
    k = math.floor((1 - recall) * (len(secret_scores) + 1))
    return min(float(np.sort(secret_scores)[k - 1]), 0.5) if k else 0.0
