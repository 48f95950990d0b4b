"""Generic helpers for reshaping and inspecting DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
)


def project_columns(
    df: DataFrame,
    keep: Sequence[str] = ("*",),
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and rename columns, raising on unknown names that Spark would ignore."""
    selected = df.select(*keep)
    unknown_columns = sorted({*drop, *(rename or {})} - set(selected.columns))
    if unknown_columns:
        raise ValueError(f"no such columns: {', '.join(unknown_columns)}")
    return selected.drop(*drop).withColumnsRenamed(dict(rename or {}))


def fill_nulls(df: DataFrame) -> DataFrame:
    """Fill nulls, such as those from an outer join, with 0 for numbers and false for booleans."""
    return df.fillna(0).fillna(False)


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``column_count``."""
    return df.agg(
        F.count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def head_rows(df: DataFrame, order_by: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first rows with their ``place``: ascending, nulls first, ties by other columns."""
    order_by = _get_sort_columns(df, order_by)
    return _add_row_position(df.orderBy(*order_by).limit(count), order_by)


def tail_rows(df: DataFrame, order_by: Sequence[str], count: int = 5) -> DataFrame:
    """Return the last rows in :func:`head_rows` order; ``place`` is still numbered ascending."""
    order_by = _get_sort_columns(df, order_by)
    return _add_row_position(df.orderBy(*map(desc, order_by)).limit(count), order_by)


def _get_sort_columns(df: DataFrame, order_by: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*order_by, *df.columns]))


def _add_row_position(small_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return (
        small_df.agg(sort_array(collect_list(struct(*order_by))).alias("rows"))
        .select(posexplode("rows").alias("index", "row"))
        .select((col("index") + 1).alias("place"), "row.*")
        .select("place", *small_df.columns)
    )
