"""Tests comparing containment search with exact containment on synthetic benchmark items."""

import random

import pytest

from coursewatch.llm.decontamination import ContainmentSearch
from tests.llm.brute_force import shingles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    generate_text,
)
from tests.support import assert_rows_equal, table


def benchmark(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


@pytest.mark.parametrize(
    "search", [ContainmentSearch(), ContainmentSearch(3, 50, block_bytes=9000)], ids=str
)
def test_leaks_match_brute_force_across_item_and_document_sizes(spark, search):
    rng = random.Random(4)
    items = {
        n: generate_text(rng.choice([5, 9, 14, 30, 60, 300]), seed=n) for n in range(40)
    }
    docs = {}
    for n in range(200):
        leak = make_near_duplicate(items[n % 40], rng.choice([0, 0, 1, 2]), seed=n)
        prefix = generate_text(rng.choice([0, 30, 500, 8000]), seed=100 + n)
        docs[n] = f"{prefix} {leak} {generate_text(9, 400 + n)}"

    item_shingles, doc_shingles = (
        {n: shingles(text.replace(".", ""), search.width) for n, text in texts.items()}
        for texts in (items, docs)
    )
    overlaps = [
        (d, i, len(doc_shingles[d] & item_shingles[i]), len(item_shingles[i]))
        for d in docs
        for i in items
    ]
    expected = [row for row in overlaps if 100 * row[2] >= search.percent * row[3]]
    leaks_df = search.leaks(
        documents(spark, docs.items()), benchmark(spark, items.items())
    )
    assert 100 < len(expected) < 200
    assert_rows_equal(leaks_df.drop("containment", "row_key"), expected)


def test_signature_bits_increase_with_document_size_and_decrease_with_item_size():
    signature_bits = ContainmentSearch().signature_bits
    assert signature_bits(16, 4) > signature_bits(10, 4) and signature_bits(
        16, 9
    ) < 16 < signature_bits(16, 4)


def test_decontaminate_drops_only_contaminated_documents(spark):
    item = "What is the capital of Österreich, and why?"
    contaminated_rows = [
        (20, f"Quiz: {item.upper()}!!"),
        (None, item.replace(" ", "\n")),
        (21, "Yes."),
        (21, "Yes."),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (20, "what is the capital of"),
        (22, "Yes it is so, they said."),
    ]
    items_df = benchmark(
        spark, [(1, item), (1, item), (None, "yes"), (3, None), (4, "?")]
    )
    docs_df = documents(spark, contaminated_rows + clean_rows)
    assert ContainmentSearch().leaks(docs_df, items_df).count() == 4
    assert_rows_equal(
        ContainmentSearch().decontaminate(docs_df, items_df),
        documents(spark, clean_rows),
    )


def test_empty_documents_or_benchmark_yield_no_leaks(spark):
    assert (
        ContainmentSearch()
        .leaks(documents(spark, EDGE_CASE_ROWS), benchmark(spark, []))
        .isEmpty()
    )
    assert (
        ContainmentSearch()
        .leaks(documents(spark, []), benchmark(spark, [(1, "x")]))
        .isEmpty()
    )
