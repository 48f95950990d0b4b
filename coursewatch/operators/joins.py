"""Join helpers that handle data skew."""

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from coursewatch.functions.measures import floor_div, total
from coursewatch.storage.scratch import materialize

# A hot key has at least MIN_BUSY_ROWS rows and is among the MAX_BUSY_KEYS most frequent keys. The
# cap bounds the broadcast size and leaves no other key with more than 1/10,000 of a large table.
MIN_BUSY_ROWS = 1_000
MAX_BUSY_KEYS = 10_000
# Minimum rows per salt value, which limits how many times a hot key's lookup row is replicated.
_ROWS_PER_SALT = 50
# A hash table cannot spill to disk, so lookups are split into partitions of at most about this size.
LOOKUP_BYTES_PER_TASK = 16 << 20


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table, salting hot keys to handle skew.

    The lookup is broadcast if it satisfies :func:`fits_broadcast`. Otherwise a single shuffle hash
    join is used, with hot keys salted by source partition ID. This distributes even duplicate
    rows, and does not depend on row order if a task is retried. Each task builds a hash table
    from only its partition of the lookup and streams the large side without sorting it.

    Args:
        rows: The large side of the join. Its keys may be arbitrarily skewed.
        lookup: One row per key. It is read more than once, so pass a materialized table.
        on: The join key columns.
        how: ``inner``, ``left``, or ``full`` to also add a row for each unmatched lookup key.
        key_sizes: Optional approximate row ``count`` per key. It saves a pass over ``rows`` and
            does not affect the result.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"attach joins 'inner', 'left' or 'full', not {how!r}")
    on = list(on)
    if how == "full":
        key_counts = materialize(rows.groupBy(*on).count())
        unmatched = lookup.join(key_counts, on, "left_anti")
        return attach(rows, lookup, on, "left", key_counts).unionByName(
            unmatched, allowMissingColumns=True
        )
    lookup_bytes = _estimate_table_bytes(lookup)
    if max(lookup_bytes, 1) <= _get_broadcast_threshold(lookup.sparkSession):
        return rows.join(broadcast(lookup), on, how)

    key_counts = rows.groupBy(*on).count() if key_sizes is None else key_sizes
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = math.ceil(lookup_bytes / LOOKUP_BYTES_PER_TASK)
    max_salts = 4 * shuffle_partitions
    hot_key_salts = least(
        floor_div(F.max("count"), _ROWS_PER_SALT), lit(max_salts)
    ).alias("_salts")
    ranked_keys = key_counts.filter(col("count") >= MIN_BUSY_ROWS).orderBy(
        desc("count")
    )
    hot_keys = broadcast(
        materialize(ranked_keys.limit(MAX_BUSY_KEYS).groupBy(*on).agg(hot_key_salts))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(hot_keys, on, "left").withColumn("_salt", salt).drop("_salts")
        return (
            df.repartition(min_partitions, *on, "_salt")
            if min_partitions > shuffle_partitions
            else df
        )

    num_salts = coalesce("_salts", lit(1))
    salted_rows = add_salt(rows, spark_partition_id() % num_salts)
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(
        replicated_lookup.hint("shuffle_hash"), [*on, "_salt"], how
    ).drop("_salt")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``rows`` to the materialized table ``keys`` on all of that table's columns.

    ``rows`` is not shuffled if either the included or the excluded keys can be broadcast.
    Otherwise a shuffle hash join is used, as in :func:`attach`, which avoids sorting the rows.
    Keys are not salted, so use this for tables with few rows per key, however wide the rows are.
    """
    on = keys.columns
    key_bytes = _estimate_table_bytes(keys)
    threshold = _get_broadcast_threshold(keys.sparkSession)
    if max(key_bytes, 1) <= threshold:
        return rows.join(broadcast(keys), on, "semi")
    if threshold > 0:
        non_null_rows = reduce(
            DataFrame.where, (col(name).isNotNull() for name in on), rows
        )
        excluded_keys = materialize(non_null_rows.select(*on).join(keys, on, "anti"))
        if fits_broadcast(excluded_keys):
            return non_null_rows.join(broadcast(excluded_keys), on, "anti")
    min_partitions = math.ceil(key_bytes / LOOKUP_BYTES_PER_TASK)
    if min_partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(min_partitions, *on)
        keys = keys.repartition(min_partitions, *on)
    return rows.join(keys.hint("shuffle_hash"), on, "semi")


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a table against the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's own estimate for an aggregate is the size of its input, and by the time adaptive
    execution knows better, the large side of the join has been shuffled already.
    """
    threshold = _get_broadcast_threshold(df.sparkSession)
    return threshold > 0 and _estimate_table_bytes(df) <= threshold


def outer_join_on_key(
    left: DataFrame, right: DataFrame, key: str = "user_id"
) -> DataFrame:
    """Full outer join two tables that each have one row per key."""
    return left.join(right, key, "full")


def natural_outer_join(
    left: DataFrame, right: DataFrame, many_to_one: bool = False
) -> DataFrame:
    """Like :func:`outer_join_on_key`, but use all common columns as the join key.

    With ``many_to_one``, the left side may be a log with duplicate and arbitrarily skewed keys.
    """
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError("the tables have no column in common")
    if many_to_one:
        return attach(left, materialize(right), join_keys, "full")
    return left.join(right, join_keys, "full")


def compare_versions(old: DataFrame, new: DataFrame, key: str = "user_id") -> DataFrame:
    """Diff two table versions, classifying each key as inserted, updated, deleted or unchanged.

    Returns the new values (or the old values for deleted rows) and ``merge_result``. The
    comparison is null-safe.
    """
    values = struct(*(name for name in new.columns if name != key))
    joined = outer_join_on_key(
        old.select(key, values.alias("old")), new.select(key, values.alias("new")), key
    )
    merge_result = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("row", coalesce("new", "old")).select(
        key, "row.*", merge_result.alias("merge_result")
    )


def _estimate_table_bytes(df: DataFrame) -> int:
    return df.agg(total(_estimate_value_bytes(struct(*df.columns), df.schema))).first()[
        0
    ]


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row: 8 bytes plus any variable-length or nested content."""
    content_bytes = lit(0)
    if isinstance(data_type, StringType):
        content_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    return 8 + coalesce(content_bytes, lit(0))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
