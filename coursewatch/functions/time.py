"""Column expressions for epoch seconds, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    trunc,
)

from coursewatch.rules import SECONDS_PER_DAY


def epoch_to_timestamp(epoch_col: str = "timestamp") -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + col(epoch_col) * expr("INTERVAL '1' SECOND")


def epoch_to_date(epoch_col: str = "timestamp") -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(col(epoch_col) / SECONDS_PER_DAY).try_cast("int"))


def epoch_to_month(epoch_col: str) -> Column:
    """Convert epoch seconds to the first day of the UTC month."""
    return trunc(epoch_to_date(epoch_col), "month")


def elapsed_time(start: Column, end: Column, unit: int = SECONDS_PER_DAY) -> Column:
    """Return the time between two epoch timestamps, in fractional units of ``unit`` seconds."""
    return (end - start) / unit


def user_time_key(epoch_seconds: Column) -> Column:
    """Build a composite string key from ``user_id`` and a timestamp, such as ``12_1500000000``.

    Use the key for lookups only. Its parts are not zero-padded, so compare timestamps numerically.
    """
    return concat_ws("_", col("user_id").cast("string"), epoch_seconds.cast("string"))
