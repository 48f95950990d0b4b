"""Helpers for selecting document IDs and text, and for filtering documents by row key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from coursewatch.storage.scratch import materialize_to_parquet

# Matches the key's type when read back from storage. Casting in a join would add a shuffle.
ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with an operator's columns."""
    return docs.select(col("doc_id").cast("long"), text())


def row_key() -> Column:
    """Build a join key that tolerates null or duplicate IDs. Struct comparison is null-safe."""
    return struct("doc_id", xxhash64(text())).cast(ROW_KEY_TYPE).alias("row_key")


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that is not already in ``docs``, ignoring case."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def without_rows(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Remove documents whose ``row_key`` is in ``unwanted``, preserving all columns."""
    key_col = unique_column_name(docs, "row_key")
    excluded_keys = unwanted.select(col("row_key").alias(key_col))
    return docs.join(excluded_keys, row_key() == col(key_col), "left_anti")


def distinct_without_rows(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Like :func:`without_rows`, but also deduplicate rows by ID and text.

    Uses a left join because Spark may push an anti join below the deduplication and shuffle the
    texts once for each operation.
    """
    key_col = unique_column_name(docs, "row_key")
    match_col = unique_column_name(docs, "match")
    excluded_keys = unwanted.select(col("row_key").alias(match_col))
    deduplicated = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    joined = deduplicated.join(excluded_keys, col(key_col) == col(match_col), "left")
    return joined.filter(col(match_col).isNull()).drop(key_col, match_col)


def distinct_row_keys(df: DataFrame) -> DataFrame:
    """Return the distinct ``row_key`` values, hinted for a shuffle hash join to avoid a sort.

    Keys are deduplicated because all duplicates of a row would end up in one task's hash table.
    """
    return materialize_to_parquet(df.select("row_key").distinct()).hint("shuffle_hash")
