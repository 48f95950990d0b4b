"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def get_spark_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource settings are left to ``spark-submit``.

    Checkpoints are cleaned up when their DataFrame is garbage collected, which keeps the shared
    directory small during long-running streams. Streams and hyperparameter searches also rebuild
    the same plans repeatedly, so the codegen cache is enlarged and per-expression Python call
    site capture is disabled.
    """
    return (
        SparkSession.builder.appName("coursewatch")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(config or {}))
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the Spark jobs run concurrently.

    The threads inherit the caller's job group and tags. Results are returned in input order.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
