"""Tests for filtering and deduplicating documents by row key."""

import pytest

from coursewatch.llm.documents import (
    distinct_without_rows,
    distinct_row_keys,
    row_key,
    without_rows,
)
from coursewatch.storage.scratch import materialize_to_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal, count_plan_nodes


@pytest.mark.parametrize(
    ("remove", "gather"), [(without_rows, list), (distinct_without_rows, set)]
)
def test_removes_rows_by_id_and_text_with_one_shuffle_per_side(spark, remove, gather):
    excluded_rows = [EDGE_CASE_ROWS[6], (None, None), (None, None)]
    keys_df = distinct_row_keys(documents(spark, excluded_rows).select(row_key()))
    filtered_df = remove(
        materialize_to_parquet(documents(spark, EDGE_CASE_ROWS)), keys_df
    )
    assert (
        count_plan_nodes(filtered_df, "Exchange"),
        count_plan_nodes(filtered_df, "ShuffledHashJoin"),
    ) == (2, 1)
    assert_rows_equal(
        filtered_df,
        documents(
            spark, gather(row for row in EDGE_CASE_ROWS if row not in excluded_rows)
        ),
    )


def test_distinct_row_keys_deduplicates_repeated_rows(spark):
    docs_df = documents(spark, [(None, None)] * 3000 + [(1, "a"), (1, "b")])
    assert distinct_row_keys(docs_df.select(row_key())).count() == 3
