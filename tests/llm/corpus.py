"""Test data builders. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import table

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row_key _row_key spans score label size start shard draw words stratum kept quality place "
    "set_id has_letter"
).split()


def generate_text(
    num_words: int, seed: int = 0, syllables: str = "ta ne ri so lu mi ka de po an"
) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 1, 1])[0] for word in words
    ).strip()


def make_near_duplicate(text: str, num_edits: int, seed: int) -> str:
    """Return a near-duplicate of ``text`` with ``num_edits`` words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "Ünï 😀 çödé\N{NO-BREAK SPACE}x \0 İstanbul ΟΔΟΣ 東京"),
    (5, generate_text(60, seed=5)),
    (5, generate_text(60, seed=5)),
    (6, generate_text(70, seed=6)),
    (6, generate_text(80, seed=7)),
    (None, generate_text(90, seed=8)),
    (None, None),
    (-(2**63), "one"),
    (2**63 - 1, generate_text(100_000, seed=9)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], lang: str | None = "en"
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding metadata and conflicting columns."""
    docs = table(spark, "doc_id bigint, text string", rows)
    metadata_cols = {
        "lang": lit(lang).cast("string"),
        "n_chars": length("text").cast("bigint"),
    }
    return docs.withColumns(
        metadata_cols | {name: lit("kept as it is") for name in CONFLICTING_COLUMNS}
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, quality int", rows)
