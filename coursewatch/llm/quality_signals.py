"""Counts of words, symbols and repetition, worked out inside each row by built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from coursewatch.llm.documents import text

_NGRAM_WORDS = 3


def compute_quality_signals(docs: DataFrame, *carried: Column) -> DataFrame:
    """The ``carried`` columns and these counts, which are all 0 for a null or empty text.

    - ``n_words``, ``word_chars``: runs without ASCII white space, and their code points.
    - ``n_symbols``, ``n_capitals``: characters of ``#*$%&|<>``, and upper-case letters.
    - ``n_lines``, ``n_dup_lines``: lines with a word, and those that equal an earlier line.
    - ``n_repeat_words``: words in three-word windows that the text has more than once.
    """
    split = docs.select(
        struct(*carried).alias("carried"),
        text(),
        regexp_extract_all(text(), lit(r"\S+"), 0).alias("words"),
    )
    # Steps of their own, so that the sort runs as generated code, and only once per row.
    windowed = split.withColumn("windows", _sorted_ngrams(col("words")))
    lined = windowed.withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"\S"))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_ngrams(col("windows")),
    }
    return lined.select(
        "carried.*", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _sorted_ngrams(words: Column) -> Column:
    """Each window's words and position, sorted so that equal windows are neighbours."""
    count = greatest(size(words) - _NGRAM_WORDS + 1, lit(0))
    shifted = (
        F.slice(words, k + 1, count).alias(f"word{k}") for k in range(_NGRAM_WORDS)
    )
    positions = F.slice(sequence(lit(0), count), 1, count).alias("position")
    return sort_array(arrays_zip(*shifted, positions))


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    def equals_previous(i: Column) -> Column:
        same = lit(True)
        for k in reversed(range(_NGRAM_WORDS)):
            same &= windows[i][f"word{k}"] == windows[i - 1][f"word{k}"]
        return same

    def covered_words(i: Column) -> Column:
        return array(
            *(windows[j].position + k for j in (i - 1, i) for k in range(_NGRAM_WORDS))
        )

    repeats = F.filter(sequence(lit(1), size(windows) - 1), equals_previous)
    covered = array_distinct(flatten(transform(repeats, covered_words)))
    return when(size(windows) > 1, size(covered)).otherwise(0)
