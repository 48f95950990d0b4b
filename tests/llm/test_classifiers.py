"""Tests for the quality and language classifiers on held-out text."""

import numpy as np
import pytest

from coursewatch.llm.language_id import NearestCentroid
from coursewatch.llm.quality_classifier import (
    KnnQualityLearner,
    QualityModel,
    compute_latent_basis,
)
from coursewatch.llm.text import TermMatrix
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, generate_text
from tests.support import assert_rows_equal, table

# Transformations that produce synthetic low-quality text.
CORRUPTIONS = (
    lambda text: text.replace(" ", "### "),
    str.upper,
    lambda text: " ".join(word for word in text.split()[:6] for _ in range(12)),
)
# Syllables of synthetic languages. The second language uses two scripts.
LANGUAGE_SYLLABLES = {
    "aa": ["ta ne ri so lu"],
    "bb": ["sch ach ung ei ta", "жи ва но ск ом"],
    "cc": ["qué ón ta ri"],
}


def test_quality_model_classifies_held_out_documents(spark):
    rows = [
        (n, generate_text(80, n) if n % 2 else CORRUPTIONS[n % 3](generate_text(80, n)))
        for n in range(300)
    ]
    docs_df = documents(spark, rows)
    model = KnnQualityLearner(max_examples=120).fit(
        docs_df, labels(spark, [(n, n % 2) for n in range(200)])
    )
    assert len(model.labels) == 120
    held_out_df = model.score(docs_df).filter("doc_id >= 200")
    assert_rows_equal(
        held_out_df.select("doc_id", "predicted"), [(n, n % 2) for n in range(200, 300)]
    )


def test_knn_votes_match_brute_force_including_ties():
    rng = np.random.default_rng(0)
    examples, queries = (
        rng.integers(-2, 3, (n, 4)).astype(np.float32) for n in (50, 600)
    )
    example_labels = rng.integers(2, size=50).astype(float)
    scores = QualityModel(None, None, examples, example_labels, neighbours=5).vote(
        queries
    )
    for query, score in zip(queries, scores):
        dot_products = [float(query @ example) for example in examples]
        weights = [max(p, 0) * (p >= sorted(dot_products)[-5]) for p in dot_products]
        assert score == pytest.approx(
            np.average(example_labels, weights=weights if any(weights) else None)
        )


def test_latent_basis_matches_exact_svd():
    rng = np.random.default_rng(0)
    dense = rng.normal(rng.normal(size=(300, 3)) @ rng.normal(size=(3, 90)), 0.05)
    matrix = TermMatrix(np.arange(301) * 90, np.tile(np.arange(90), 300), dense.ravel())
    cosines = np.linalg.svd(dense).Vh[:3] @ compute_latent_basis(matrix, 90, 3, seed=1)
    assert np.abs(cosines) == pytest.approx(np.eye(3), abs=1e-3)


def test_quality_model_handles_edge_case_rows_and_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS, lang=None)
    labels_df = labels(
        spark, [(5, 1), (5, 1), (6, 0), (6, 1), (1, 0), (4, None), (None, 1), (77, 0)]
    )
    scores_df = KnnQualityLearner().fit(docs_df, labels_df).score(docs_df)
    assert_rows_equal(
        scores_df.filter("score BETWEEN 0 AND 1").select("doc_id"),
        [row[:1] for row in EDGE_CASE_ROWS],
    )
    assert_rows_equal(
        scores_df.filter("doc_id IN (1, 2, 3)").select("score", "predicted"),
        [(0.5, 1)] * 3,
    )
    assert scores_df.filter("doc_id = 5").distinct().count() == 1


def test_empty_training_set_yields_default_predictions(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "some text")])
    quality_model = KnnQualityLearner().fit(empty_df, labels(spark, []))
    assert_rows_equal(quality_model.score(single_doc_df), [(1, 0.5, 1)])
    language_model = NearestCentroid().fit(empty_df)
    assert_rows_equal(
        language_model.identify(single_doc_df), [(1, "und", 0.0, True, "und")]
    )
    assert (
        quality_model.score(empty_df).isEmpty()
        and language_model.identify(empty_df).isEmpty()
    )


def make_language_samples(seeds):
    return [
        (seed, generate_text(20 + seed % 60, seed, scripts[seed % len(scripts)]), lang)
        for lang, scripts in LANGUAGE_SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        *make_language_samples(range(80)),
        (1, "text", None),
        (2, None, "dd"),
        (3, "123", "ee"),
    ]
    return NearestCentroid(max_examples=50).fit(
        table(spark, "doc_id long, text string, lang string", rows)
    )


def test_identifies_language_of_held_out_text_across_scripts(spark, languages):
    _, texts, expected = zip(*make_language_samples(range(100, 130)))
    predictions = sorted(
        languages.identify(documents(spark, enumerate(texts), lang="wrong")).collect()
    )
    assert tuple(row.nearest for row in predictions) == expected
    assert sum(row.rejected for row in predictions) <= 1
    assert (
        set(languages.languages) == set(LANGUAGE_SYLLABLES)
        and languages.languages.count("bb") > 1
    )


def test_unknown_language_and_text_without_letters_are_undetermined(spark, languages):
    rows = [
        (10, generate_text(60, syllables="αβ γο δυ ξη")),
        (11, "12 + 3 😀 ́"),
        *EDGE_CASE_ROWS,
    ]
    predictions_df = languages.identify(documents(spark, rows, lang=None))
    assert_rows_equal(
        predictions_df.filter("doc_id = 10 AND nearest != 'und'").select("language"),
        [("und",)],
    )
    no_letters_df = predictions_df.filter("nearest = 'und' AND score = 0").select(
        "doc_id"
    )
    assert_rows_equal(no_letters_df, [(1,), (2,), (3,), (11,), (None,)])
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == len(rows)


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 0 languages"):
        NearestCentroid(max_languages=0).fit(documents(spark, [(1, "a")]))
