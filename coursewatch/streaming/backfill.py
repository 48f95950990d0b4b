"""Read stored tables as streams to backfill a new streaming job with historical data."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, when

from coursewatch.operators.distributions import exact_quantiles
from coursewatch.rules import SECONDS_PER_DAY, CourseRules
from coursewatch.sources.dataset import TABLE_SCHEMAS, table_path
from coursewatch.storage.folders import Folder, write_partitioned
from coursewatch.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3
_FILES_PER_BATCH = 4


def stream_table(
    data_dir: str, name: str, output: Folder, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Read a stored table as a stream of approximately ``num_batches`` micro-batches.

    A micro-batch consumes whole files. A table with enough files is read in place; otherwise it is
    first rewritten as smaller files under ``output``.
    """
    spark = output.spark
    schema = TABLE_SCHEMAS[name]
    path = table_path(data_dir, name)
    df = spark.read.schema(schema).parquet(path)

    def write_small_files(staging_path: str) -> None:
        rows_per_file = math.ceil(df.count() / (num_batches * _FILES_PER_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_path)

    num_files = len(df.inputFiles())
    if num_files < max(2, num_batches):
        path = (output / "inbox").publish(name, write_small_files)
        num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    files_per_trigger = max(1, math.ceil(num_files / num_batches))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def replay_in_time_order(
    job: StreamJob,
    logs: Sequence[DataFrame],
    rules: CourseRules,
    num_periods: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay logs period by period in event-time order, for jobs whose output depends on order.

    Each period holds roughly the same number of rows from the first log. The boundaries are exact
    quantiles, so a resumed replay partitions the rows the same way as the interrupted one. Each
    log is partitioned by period in a single pass.
    """
    day = floor(col("timestamp") / SECONDS_PER_DAY).alias("day")
    percentiles = [100 * period // num_periods for period in range(1, num_periods + 1)]
    cutoffs = sorted(
        exact_quantiles(logs[0].select(day), "day", percentiles).collect()
    )[:-1]
    past_cutoff_flags = (
        when(day > lit(row.quantile), 1).otherwise(0) for row in cutoffs
    )
    period_col = sum(past_cutoff_flags, lit(0))

    def write_by_period(index: int, log: DataFrame) -> str:
        write = partial(
            write_partitioned, log.withColumn("period", period_col), "period"
        )
        return (job.folder / "inbox").publish(f"log-{index}", write)

    paths = [write_by_period(index, log) for index, log in enumerate(logs)]
    for current_period in range(num_periods):
        period_ids = ",".join(map(str, range(current_period + 1)))
        streams = (
            job.folder.spark.readStream.schema(log.schema).parquet(
                f"{path}/period={{{period_ids}}}"
            )
            for path, log in zip(paths, logs)
        )
        job.catch_up(*streams, rules=rules)
