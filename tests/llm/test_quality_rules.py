"""Tests for quality signals and label-based tolerance calibration."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, struct, xxhash64

from coursewatch.llm.quality_rules import (
    RiskControlConfig,
    apply_tolerances,
    binomial_p_value,
    choose_tolerances,
    drop_low_quality,
    evaluate_document_quality,
)
from coursewatch.llm.quality_signals import compute_quality_signals
from coursewatch.storage.scratch import materialize_to_parquet
from tests.llm.brute_force import compute_quality_counts
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, generate_text
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_physical_plan,
    count_plan_nodes,
    settings,
    table,
)


def test_quality_signals_match_python_reference(spark):
    rng, fragments = random.Random(2), [
        *"ab#😀<",
        *"  \n\n\r\x0b\N{NO-BREAK SPACE}",
        "a b a ",
        "\nb\n",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 50))) for n in range(400)
    ] + EDGE_CASE_ROWS
    signals_df = compute_quality_signals(documents(spark, rows), col("doc_id")).drop(
        "n_capitals", "n_lines"
    )
    assert_rows_equal(
        signals_df, [(doc_id, *compute_quality_counts(text)) for doc_id, text in rows]
    )


def test_p_values_are_exact_when_terms_underflow(spark):
    cases = [(0, 0), (0, 59), (3, 100), (10, 10), (900, 20_000)]
    p_value = binomial_p_value(col("k"), col("n"), 0.05)
    for k, n, actual in (
        table(spark, "k long, n long", cases).select("*", p_value).collect()
    ):
        expected = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-8)


def test_false_rejection_bound_holds_simultaneously_across_strata(spark):
    """Good documents have uniform severity on [0, 2]; low-quality ones lower the tolerances."""
    is_good = col("id") % 4 == 0
    severity_df = spark.range(160_000).select(
        col("id").alias("doc_id"),
        struct(col("id").alias("text_hash")).alias("row_key"),
        (col("id") % 101).cast("string").alias("stratum"),
        (xxhash64("id") / 2.0**63 + 1).alias("severity"),
        lit(False).alias("base_failed"),
    )
    labels_df = spark.range(160_000).select(
        col("id").alias("doc_id"), is_good.cast("int").alias("quality")
    )
    tolerances = choose_tolerances(
        severity_df, labels_df, RiskControlConfig(max_false_rejection=0.28)
    ).collect()
    false_rejection_rates = [1 - row.tolerance / 2 for row in tolerances]
    assert len(tolerances) == 101 and 0.1 < max(false_rejection_rates) <= 0.28
    assert all(row.p_value <= 0.05 / 101 for row in tolerances)


def test_tolerances_are_calibrated_per_stratum(spark):
    def generate_symbol_text(seed):
        return generate_text(60, seed).replace(" ", " | ")

    prose = [(n, generate_text(60, n)) for n in range(150)]
    low_quality = [(n, generate_symbol_text(n)) for n in range(150, 170)]
    code = [(n, generate_symbol_text(n)) for n in range(200, 350)]
    duplicates = [(n, generate_text(60)) for n in range(400, 550)] + [
        (550, generate_symbol_text(1))
    ]
    strata = {
        None: prose + low_quality,
        "code": code,
        "copies": duplicates,
        "new": [(600, generate_symbol_text(2))],
    }
    rows = [
        (n, text, lang)
        for lang, stratum_rows in strata.items()
        for n, text in stratum_rows
    ]
    labels_df = labels(
        spark, [(n, int(not 150 <= n < 200)) for n in range(550) if n not in (149, 169)]
    )
    docs_df = table(spark, "doc_id long, text string, lang string", rows)
    evaluated_df = evaluate_document_quality(docs_df, labels_df)
    assert_rows_equal(
        evaluated_df.filter("NOT kept").select("doc_id", "worst_rule"),
        [(n, "symbols") for n, _ in low_quality],
    )
    calibrated_strata_df = (
        evaluated_df.dropna(subset="tolerance").select("stratum").distinct()
    )
    assert_rows_equal(calibrated_strata_df, [(None,), ("code",)])

    expected = [row for row in rows if row[:2] not in low_quality]
    assert_rows_equal(drop_low_quality(docs_df, labels_df), expected)
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(drop_low_quality(docs_df, labels_df), expected)


def test_apply_tolerances_computes_signals_once_without_shuffle(spark):
    words = [f"word{n}" for n in range(100)]
    at_limit, over_limit = (
        " ".join(["#"] + words[1:]) + "#" * extra for extra in (19, 20)
    )
    docs_df = materialize_to_parquet(
        documents(spark, [(1, at_limit), (2, over_limit), (3, None)])
    )
    filtered_df = apply_tolerances(
        docs_df, table(spark, "stratum string, tolerance double", [("en", 2.0)])
    )
    assert (
        count_plan_nodes(filtered_df, "Exchange"),
        get_physical_plan(filtered_df).count("sort_array("),
    ) == (0, 1)
    assert_rows_equal(filtered_df, docs_df.filter("doc_id = 1"))


def test_base_rule_enforces_exact_thresholds_without_valid_labels(spark):
    unique_words = [f"w{n}" for n in range(50)]
    passing_rows = [
        (10, " ".join(unique_words)),
        (11, " ".join(["x"] * 50 + unique_words)),
    ]
    failing_rows = [
        (12, " ".join(unique_words[1:])),
        (13, " ".join(["x"] * 51 + unique_words)),
    ]
    docs_df = documents(
        spark, [*passing_rows, *failing_rows, *EDGE_CASE_ROWS], lang=None
    )
    filtered_df = drop_low_quality(
        docs_df, labels(spark, [(None, 1), (5, None), (6, 7)])
    )
    valid_length_rows = [
        row for row in EDGE_CASE_ROWS if compute_quality_counts(row[1])[0] >= 50
    ]
    assert_rows_equal(
        filtered_df, documents(spark, passing_rows + valid_length_rows, lang=None)
    )


def test_empty_input_yields_no_quality_results(spark):
    assert evaluate_document_quality(documents(spark, []), labels(spark, [])).isEmpty()
