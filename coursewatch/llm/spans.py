"""Column expressions for formatting, summarising and redacting text spans.

A span is a struct of ``kind``, ``start``, ``end`` and ``score``. Offsets are zero-based and count
code points, and ``end`` is exclusive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    log2,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from coursewatch.llm.documents import unique_column_name

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark would otherwise re-evaluate it for every element when it is used inside a lambda.
    """
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running aggregate of an array (e.g. sum or max) by doubling, in ``O(n log n)``."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(x, get(acc, i - stride))
            ),
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(steps, array.cast("array<int>"), scan_step)

    return evaluate_once(values, scan)


def format_spans(spans: Column) -> Column:
    """Format the spans as a comma-separated list of ``kind:start:end``."""
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")


def build_span_report(doc_spans: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarise each document's ``spans`` without including the matched text.

    Returns the span count for each base kind, a SHA-256 digest of those spans, and a formatted
    list of all spans.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return doc_spans.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans share the placeholder of the first."""

    def build_redacted_text(
        characters: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= previous_end,
                concat(substring(previous_end, span.start), placeholder),
            )

        suffix = substring(array_max(max_ends), size(characters))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def replace_spans(sorted_spans: Column) -> Column:
        inputs = struct(
            split(text, "").alias("characters"),
            prefix_scan(sorted_spans.end, greatest).alias("covered"),
        )
        return evaluate_once(
            inputs, lambda x: build_redacted_text(x.characters, sorted_spans, x.covered)
        )

    def to_sort_key(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    spans_by_start = sort_array(transform(spans, to_sort_key))
    return when(
        size(spans) > 0, evaluate_once(spans_by_start, replace_spans)
    ).otherwise(text)


def redact(docs: DataFrame, spans: Column) -> DataFrame:
    """Redact the spans in each ``text`` and update ``n_chars`` if that column exists.

    All rows and columns are preserved. Rows without spans are unchanged, even if the text is null.
    """
    spans_column = unique_column_name(docs, "spans")
    redacted = docs.withColumn(spans_column, spans).withColumn(
        "text", redact_spans(col("text"), col(spans_column))
    )
    if "n_chars" in docs.columns:
        length = when(size(spans_column) > 0, F.length("text")).otherwise(
            col("n_chars")
        )
        redacted = redacted.withColumn("n_chars", length)
    return redacted.drop(spans_column)
