"""Tests for PII detection and redaction. All PII values are synthetic or published test values."""

import hashlib
import random

import pytest

from coursewatch.llm import pii
from coursewatch.llm.spans import build_span_report
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal, get_physical_plan

PII_FRAGMENTS = [
    *"a@b.c _d@e.f x@y 1.2.3.4 255 256 0000000001 99999999999".split(),
    *"4111111111111111 4111 1111 1112".split(),
    *"+1 +49 (030) 555-0100 . . - @ 😀 é version example order".split(),
    *[" ", " ", "\n"],
]


def test_base_pii_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(PII_FRAGMENTS, k=rng.randrange(40))))
        for n in range(1500)
    ] + EDGE_CASE_ROWS
    kinds, expected = pii.get_base_pii_kinds(), []
    for doc_id, text in rows:
        spans = brute_force.personal_data(text)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in kinds),
                digest,
            )
        )
    assert all(sum(row[column] for row in expected) > 100 for column in range(1, 5))
    report_df = build_span_report(pii.find_pii(documents(spark, rows)), kinds)
    assert_rows_equal(report_df.drop("spans"), expected)


def test_checksums_and_context_determine_extended_pii_kinds_and_scores(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": [("iban", 0.85)],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN GB82WEST12345698765433": [],
        "SSN: 123-45-6789": [("ssn", 0.65)],
        "part 123-45-6789": [],
        "SSN: 666-45-6789": [],
        "routing 011000015": [("routing", 0.65)],
        "routing 011000016": [],
        "(202) 555-0100 is my phone": [("local_phone", 0.65)],
        "phone +1 (202) 555-0100": [("phone", 1.0)],
        "server 10.0.0.1": [("ip", 1.0)],
        "version 10.0.0.1": [("ip", 0.5)],
        "server" + " " * 50 + "10.0.0.1": [("ip", 0.7)],
    }
    results = sorted(pii.find_pii(documents(spark, enumerate(cases))).collect())
    assert [[(span.kind, span.score) for span in row.spans] for row in results] == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("unit", "spans"),
    [("1 ", 0), ("a", 0), ("1", 0), ("a.", 0), ("+1", 0), ("é a@b.c ", 50_000)],
)
def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(
    spark, unit, spans
):
    detected_spans = (
        pii.find_pii(documents(spark, [(1, unit * 50_000 + " @")])).first().spans
    )
    assert [span.start for span in detected_spans] == list(range(2, 8 * spans, 8))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    def make_docs(text):
        return documents(spark, [(9, text), *EDGE_CASE_ROWS])

    redacted_df = pii.redact_pii(make_docs("😀 a@1.2.3.4.com, 10.0.0.1+4930555010099."))
    assert_rows_equal(redacted_df, make_docs("😀 [EMAIL], [IP][PHONE]."))


def test_plan_has_no_python_udf_or_shuffle(spark, course_dir):
    plan = get_physical_plan(
        pii.find_pii(spark.read.parquet(f"{course_dir}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert pii.find_pii(documents(spark, [])).isEmpty()
