"""Helpers for building test tables and comparing results with expected rows or reference SQL."""

import io
import json
import math
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursewatch.sources.dataset import TABLE_SCHEMAS, table_path
from coursewatch.storage.folders import Folder

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_rows(path: Path | str, schema: str, rows: Iterable[Sequence]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_data_dir(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to a data directory and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(table_path(str(folder), name), schema, tables.get(name, []))
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_before(path_end: str) -> Iterator[None]:
    """Inject and expect a crash just before publishing the entry whose path ends in ``path_end``."""
    original_publish = Folder.publish

    def publish_or_crash(folder: Folder, name: str, write) -> str:
        def write_then_crash(staging_path: str) -> None:
            write(staging_path)
            raise SimulatedCrash("stopped on purpose")

        should_crash = (folder / name).path.endswith(path_end)
        return original_publish(
            folder, name, write_then_crash if should_crash else write
        )

    with patch.object(Folder, "publish", publish_or_crash):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query a data directory with DuckDB and return the (column, Spark type) pairs and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.sql(sql)
        types = [_DUCKDB_TO_SPARK_TYPES[str(data_type)] for data_type in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_rows_equal(result, expected_rows)


def assert_rows_equal(
    result: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    expected_rows = expected.collect() if isinstance(expected, DataFrame) else expected
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key)
        for rows in (result.collect(), expected_rows)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_is_close, row, other)
        ), f"{row} != {other}"


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute a reference AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_plan_nodes(df: DataFrame, prefix: str) -> int:
    """Count the physical plan nodes whose name starts with ``prefix``."""
    return len(re.findall(rf"^\(\d+\) {prefix}", get_physical_plan(df), re.MULTILINE))


@contextmanager
def executed_plans(spark: SparkSession, folder: Path) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the plan of every query run, including writes."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    plans = []
    folder.mkdir()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    event_log = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    event_log.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(event_log)
    try:
        yield plans
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(event_log)
        event_log.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    plans += [
        e["physicalPlanDescription"]
        for e in events
        if "SQLExecutionStart" in e["Event"]
    ]


def _sort_key(row: tuple) -> list:
    return [(v is not None, round(v, 7) if isinstance(v, float) else v) for v in row]


def _is_close(value, other) -> bool:
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-11, abs_tol=1e-11)
    return value == other
