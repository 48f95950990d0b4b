"""Tests for the named queries on a sample corpus."""

import zlib
from itertools import accumulate

import pandas as pd
import pytest

from coursewatch.llm import queries
from tests.llm import brute_force
from tests.support import assert_matches_sql, assert_rows_equal, pairwise_auc


@pytest.fixture(scope="module")
def corpus(course_dir):
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{course_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs_pdf.merge(labels_pdf, how="left").sort_values("doc_id")


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("name", ["near_duplicate_components", "benchmark_leaks"])
def test_query_matches_reference_sql(spark, course_dir, name):
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, course_dir), sql, course_dir)


def test_held_out_quality_auc_and_accuracy(spark, course_dir, corpus):
    scores_pdf = corpus.merge(queries.quality_scores(spark, course_dir).toPandas())
    assert list(scores_pdf.held_out) == [
        fold(doc_id, 3) == 1 for doc_id in corpus.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].dropna(subset="quality")
    assert pairwise_auc(held_out_pdf.quality, held_out_pdf.score) > 0.99
    assert (held_out_pdf.quality == held_out_pdf.predicted).mean() > 0.97


def test_held_out_language_accuracy(spark, course_dir, corpus):
    predictions_pdf = corpus.merge(
        queries.predicted_languages(spark, course_dir).toPandas()
    )
    assert list(predictions_pdf.held_out) == [
        fold(doc_id, 4) == 2 for doc_id in corpus.doc_id
    ]
    assert (predictions_pdf.lang == predictions_pdf.lang_pred)[
        predictions_pdf.held_out
    ].mean() > 0.99


def test_rules_reject_low_quality_documents_within_false_rejection_bound(
    spark, course_dir, corpus
):
    evaluated_pdf = corpus.merge(queries.quality_verdicts(spark, course_dir).toPandas())
    retention_rates = (
        evaluated_pdf[~evaluated_pdf.base_failed].groupby("quality").kept.mean()
    )
    assert (
        len(evaluated_pdf) == len(corpus)
        and retention_rates[0] < 0.05
        and retention_rates[1] > 0.95
    )


@pytest.mark.parametrize(
    ("query", "find"),
    [
        (queries.personal_data_report, brute_force.personal_data),
    ],
)
def test_reported_spans_match_reference_without_false_positives(
    spark, course_dir, corpus, query, find
):
    expected_spans = [
        ",".join("%s:%d:%d" % span for span in find(text)) for text in corpus.text
    ]
    assert_rows_equal(
        query(spark, course_dir).select("doc_id", "spans"),
        zip(corpus.doc_id, expected_spans),
    )


def test_token_file_checksums_match_reference(spark, course_dir, corpus):
    encoded_docs = [
        brute_force.encode_token_ids("word_bpe_49k.json", text, 2)
        for text in corpus.text
    ]
    lengths = [len(token_ids) for token_ids in encoded_docs]
    expected = zip(
        corpus.doc_id,
        accumulate(lengths, initial=0),
        lengths,
        map(brute_force.crc32, encoded_docs),
    )
    assert_rows_equal(queries.token_file_checksums(spark, course_dir), expected)


def test_packing_leaves_at_most_one_partial_sequence(spark, course_dir, corpus):
    pieces_pdf = queries.packed_pieces(spark, course_dir).toPandas()
    assert (pieces_pdf.groupby("sequence_id").length.sum() != 1024).sum() <= 1
    doc_totals_pdf = pieces_pdf.groupby("doc_id").agg(
        {"length": "sum", "doc_tokens": "max"}
    )
    assert list(doc_totals_pdf.index) == list(corpus.doc_id)
    assert doc_totals_pdf.length.equals(doc_totals_pdf.doc_tokens)
