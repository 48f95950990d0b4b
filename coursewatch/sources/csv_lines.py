"""Validation of individual CSV lines against their file's header.

Spark's CSV reader applies one column order to a whole directory and silently repairs malformed
quoting. Column order varies between incoming files and every malformed line must be accounted
for, so lines are parsed and validated here with built-in string functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    get,
    inline,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
)

from coursewatch.sources.logs import LogSpec, has_required_fields

ACCEPTED = "accepted"
MALFORMED = "malformed"
INCOMPLETE = "incomplete"

# Maximum digits per numeric column. The 10-digit timestamp limit rejects epoch milliseconds.
_MAX_DIGITS = {"user_id": 18, "step_id": 18, "timestamp": 10}

# A field is either quoted, with inner quotes doubled, or has no quotes or commas (RFC 4180).
# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def parse_header_layout(header: Column, log: LogSpec) -> Column:
    """Return a struct of the header's field count and each log column's index (-1 if absent)."""
    names = transform(_fields(header), _unquote)
    positions = (
        (array_position(names, c) - 1).cast("int").alias(c) for c in log.columns
    )
    return struct(array_size(names).alias("width"), *positions).alias("layout")


def validate_lines(lines: DataFrame, log: LogSpec) -> DataFrame:
    """Parse and validate rows with ``file_name``, ``layout`` and ``line`` columns.

    Returns ``file_name``, ``line``, the log's four columns and a ``verdict``: malformed if the
    quoting is invalid or the field count differs from the header's, incomplete if there is no
    valid user ID or timestamp, and accepted otherwise. Empty fields, missing columns and invalid
    numbers become null.
    """
    with_fields = lines.withColumn("fields", _fields(col("line")))
    unquoted = with_fields.select(
        "file_name",
        "line",
        (array_size("fields") == col("layout.width")).alias("is_well_formed"),
        *(_unquote(get("fields", col("layout")[c])).alias(c) for c in log.columns),
    )
    typed = unquoted.withColumns(
        {name: _parse_bigint(col(name), digits) for name, digits in _MAX_DIGITS.items()}
    ).withColumn(log.kind, nullif(col(log.kind), lit("")))
    verdict = (
        when(col("is_well_formed") & has_required_fields(), ACCEPTED)
        .when(col("is_well_formed"), INCOMPLETE)
        .otherwise(MALFORMED)
    )
    # The inline generator blocks predicate pushdown. Otherwise a downstream filter on the verdict
    # would be pushed below the parsing and split each line again for every column it references.
    row = struct("file_name", "line", *log.columns, verdict.alias("verdict"))
    return typed.select(inline(array(row)))


def _fields(line: Column) -> Column:
    """Split a line into fields without unquoting them. Return null if the quoting is invalid."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN),
        regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1),
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _parse_bigint(text: Column, max_digits: int) -> Column:
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))
