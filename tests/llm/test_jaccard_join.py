"""Tests comparing the grouped prefix-filter join with a brute-force all-pairs search."""

import random

import pytest

from coursewatch.llm import jaccard_join, shingle_index
from coursewatch.llm.components import connected_components
from coursewatch.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    generate_text,
)
from tests.support import NO_BROADCAST_CONF, assert_rows_equal, settings, table


def make_near_duplicate_clusters() -> dict[int, str]:
    """Build dense and sparse clusters, a transitive chain, partial overlaps and threshold pairs."""
    dense_base = generate_text(120, 1)
    sparse_base = generate_text(100, 2)
    shared_passage = generate_text(60, 3)
    words = [f"w{n}" for n in range(400)]
    texts = [
        *(make_near_duplicate(dense_base, n % 4, seed=n) for n in range(60)),
        *(make_near_duplicate(sparse_base, 1 + n % 2, seed=n) for n in range(60)),
        *(" ".join(words[start : start + 50]) for start in range(100, 300, 4)),
        *(f"{shared_passage} {generate_text(n, seed=n)}" for n in range(1, 40)),
        *(" ".join(words[:length]) for length in (12, 14, 44, 54, 67)),
        *[
            dense_base.upper(),
            "a b",
            "A\tb",
            "a b c",
            "É",
            "é",
            "x " * 9,
            "x " * 5,
            "x " * 4,
            "",
            " ",
        ],
    ]
    return dict(zip(random.Random(0).sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 93)])
def test_links_and_components_match_brute_force_with_large_scale_plan(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(shingle_index, "SHINGLES_PER_BUCKET", 3000)
    monkeypatch.setattr(shingle_index, "MAX_HOT_SHINGLES", 90)
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_SLICE", 5)
    texts = make_near_duplicate_clusters()
    pairs = brute_force.find_similar_pairs(texts, width, percent)
    roots = brute_force.components(texts, pairs)
    with settings(spark, NO_BROADCAST_CONF):
        join = JaccardJoin.of(documents(spark, texts.items()), width, percent)
        assert_rows_equal(
            join.components().select("doc_id", "n_shingles", "component_id"),
            [
                (n, len(brute_force.shingles(text, width)), roots[n])
                for n, text in texts.items()
            ],
        )
        set_id_by_doc = dict(
            join.index.members.select("row_key.doc_id", "set_id").collect()
        )
        set_links = {
            (*sorted((set_id_by_doc[a], set_id_by_doc[b])), similarity)
            for (a, b), similarity in pairs.items()
        }
        assert_rows_equal(join.links(), [link for link in set_links if link[2] < 1])
    assert_rows_equal(
        join.link_counts(), [(n, sum(n in pair for pair in pairs)) for n in texts]
    )


def test_dense_cluster_forms_single_group(spark):
    rows = [(n, f"{generate_text(100)} number{n}") for n in range(500)]
    sets_df = JaccardJoin.of(documents(spark, rows)).index.sets
    assert (sets_df.count(), sets_df.select("group_id").distinct().count()) == (500, 1)


def test_deduplication_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    duplicates = [
        (None, generate_text(60, seed=5)),
        (8, make_near_duplicate(generate_text(100_000, seed=9), 300, seed=1)),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, *duplicates])
    )
    assert_rows_equal(
        deduplicated_df, documents(spark, {*EDGE_CASE_ROWS[:-1], duplicates[1]})
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, None)]], ids=["no rows", "no words"]
)
def test_components_handle_empty_input_and_null_text(spark, rows):
    components_df = JaccardJoin.of(documents(spark, rows)).components()
    assert_rows_equal(
        components_df.select("doc_id", "n_shingles", "component_id"),
        [(n, 0, n) for n, _ in rows],
    )


def test_connected_components_handle_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(-50, 50), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(100, 400)),
        (70, 70),
        (100, 999),
    ]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(table(spark, "a long, b long", edges))
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )
