"""Intermediate results persisted to shared storage, so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_SETUP_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may do without one. It gets a temporary folder for as long as the
    process lives.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="coursewatch-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path under the checkpoint directory and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and truncate its lineage, so it is reused without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, which is far cheaper to reread for large logs.

    The files are deleted when the application exits.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for steps that persist their results.

    Otherwise shuffle files from completed steps fill the executors' disks until the next full
    garbage collection on the driver.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
