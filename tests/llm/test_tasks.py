"""Tests for aggregating counters across Spark tasks."""

import numpy as np
import pytest

from coursewatch.llm import tasks
from coursewatch.llm.documents import texts
from tests.llm.corpus import documents


@pytest.mark.parametrize(
    "numbers", [[], [0, 8191, 8192, 19_999] * 9 + [5]], ids=["none", "some"]
)
def test_counters_are_exact_across_blocks_and_partial_aggregates(
    spark, monkeypatch, numbers
):
    def update_counters(chunk, counters):
        np.add.at(counters, chunk.cast("int64").to_numpy(), 1)

    monkeypatch.setattr(tasks, "TASKS_PER_SUBTOTAL", 2)
    texts_df = texts(documents(spark, enumerate(map(str, numbers)))).repartition(5)
    assert tasks.aggregate_counters(texts_df, update_counters, 20_000).tolist() == [
        numbers.count(n) for n in range(20_000)
    ]
