"""Tests for the secret scanner. All credentials are synthetic."""

import random
from hashlib import sha256

import numpy as np
import pytest

from coursewatch.llm.char_cnn import CharCnn, encode, sigmoid
from coursewatch.llm.secret_scan import (
    FINDING_SCHEMA,
    SecretLearner,
    fit_platt_scaling,
    compute_recall_threshold,
)
from coursewatch.llm.starter_findings import generate_synthetic_findings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, table

SECRET_FRAGMENTS = [
    *"password PassWd SECRET token api_key APIKEY ſecret = = : \" ' abc abcdef 😀 AKIA".split(),
    *["0123456789ab", "MADEUP00", "AKIAMADEUP00MADEUP0", " ", "\n"],
]


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretLearner().fit(
        generate_synthetic_findings(
            documents(spark, [(n, generate_text(60, n)) for n in range(50)])
        )
    )


def test_cnn_scanner_redacts_secrets_without_false_positives(spark, scanner):
    redactions = {
        "use ghp_x7Kq2LmZ9vRt4BnW8sYd3HcF6jPa1UeG5oTi here": "use [OPAQUE] here",
        "db at mysql://root:vX9q2$Lp7z@db.example.com": (
            "db at mysql://root:[URL_PASSWORD]@db.example.com"
        ),
        "so pwd: k8#Tq2!zV9w then": "so pwd: [CREDENTIAL] then",
    }
    non_secrets = [
        "call DefaultRequestHandlerFactory now",
        "see static/images/release2024/index",
        "pwd: ${DATABASE_NAME}",
        "id 123e4567-e89b-12d3-a456-426614174000.",
    ]
    input_rows, expected_rows = (
        [*enumerate([*texts, *non_secrets]), *EDGE_CASE_ROWS]
        for texts in (redactions, redactions.values())
    )
    assert_rows_equal(
        scanner.redact(documents(spark, input_rows)), documents(spark, expected_rows)
    )
    assert scanner.find(documents(spark, [])).isEmpty()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: weight.astype(float)
        for name, weight in CharCnn.initial(rng).weights.items()
    }
    char_codes, _ = encode([("key = ", "aB3dE9xQ", " ok"), ("", "é" * 50, "")])
    targets = np.array([1, 0, 0])

    def compute_loss(name, step):
        logits = CharCnn(weights | {name: weights[name] + step}).forward(char_codes)[0]
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in CharCnn(weights).gradients(char_codes, targets).items():
        step = 1e-7 * rng.standard_normal(gradient.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * np.sum(gradient * step), rel=1e-3
        )


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    outcomes = rng.random(20_000) < sigmoid(0.4 * logits - 1)
    assert fit_platt_scaling(logits, outcomes) == pytest.approx((0.4, -1), abs=0.06)


def test_recall_threshold_requires_enough_positive_examples(spark):
    scores = np.arange(1, 200) / 1000
    assert compute_recall_threshold(scores, 0.98) == 0.004
    assert compute_recall_threshold(scores[:40], 0.98) == 0
    with pytest.raises(ValueError, match="more findings"):
        SecretLearner().fit(
            table(spark, FINDING_SCHEMA, [(None, None, "x", None, True)])
        )
