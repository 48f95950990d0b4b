"""Tests of output directories, batch tables and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from coursewatch.storage.folders import write_partitioned
from coursewatch.storage.scratch import materialize, get_checkpoint_dir
from coursewatch.storage.tables import AppendTable, UpsertTable
from tests.support import assert_rows_equal, stopping_before, table

SCHEMA = "key int, value string"


def test_committed_table_is_not_rebuilt(spark, output):
    output.table("numbers", lambda: spark.range(3))
    assert output.table("numbers", Mock(side_effect=AssertionError)).count() == 3


def test_uncommitted_table_is_not_visible(spark, output):
    with stopping_before("numbers"):
        output.table("numbers", lambda: spark.range(3))
    assert not (output / "numbers").exists()
    assert output.table("numbers", lambda: spark.range(5)).count() == 5


def test_append_table_is_idempotent_and_readable_as_parquet(spark, output):
    append_table = AppendTable(output, SCHEMA)
    assert append_table.read().collect() == []
    for batch_id in (0, 1, 1):
        append_table.append(batch_id, table(spark, SCHEMA, [(1, "a")]))
    with stopping_before("batch=2"):
        append_table.append(2, table(spark, SCHEMA, [(1, "b")]))
    assert_rows_equal(spark.read.parquet(output.path), [(1, "a", 0), (1, "a", 1)])


@pytest.mark.parametrize("compact_every", [2, 8])
def test_upsert_table_preserves_version_history(spark, output, compact_every):
    merges = [
        ({1: "a", 2: "b", 3: "c"}, []),
        ({2: None, 4: "d"}, [1]),
        ({}, []),
        ({1: "back"}, [3, 9]),
        ({4: "e"}, [2]),
    ]
    upsert_table = UpsertTable(output, SCHEMA, ["key"], compact_every)
    state, history = {}, []
    for batch_id, (upserts, deletes) in enumerate(merges):
        changes = table(spark, SCHEMA, upserts.items()), table(
            spark, "key int", zip(deletes)
        )
        for _ in range(2):
            upsert_table.merge(batch_id, *changes)
        state = {
            key: value for key, value in (state | upserts).items() if key not in deletes
        }
        history.append(state)
    for batch_id, expected in enumerate(history):
        assert_rows_equal(upsert_table.read(batch_id), expected.items())
    upsert_table.compact()
    assert_rows_equal(
        spark.read.parquet(f"{output.path}/snapshots/batch=4"), state.items()
    )


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3


def _session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_session_without_checkpoint_dir(master))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = _session_without_checkpoint_dir("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
    assert Path(checkpoint_dir).is_dir()


@pytest.mark.parametrize("open_files", [None, "3"])
def test_partitioned_write_preserves_rows_and_session_conf(spark, output, open_files):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if open_files:
        session.conf.set(conf_key, open_files)
    df = session.range(100, numPartitions=1).selectExpr("id", "id % 20 AS part")
    write_partitioned(df, "part", output.path)
    assert_rows_equal(spark.read.parquet(output.path), df)
    assert session.conf.get(conf_key, None) == open_files
