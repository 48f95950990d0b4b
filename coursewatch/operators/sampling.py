"""Deterministic splitting of users into a holdout set and cross-validation folds.

Users are ordered by the MD5 hash of ``<seed>:<user_id>``. Unlike a random split, this does not
depend on how the rows are stored or partitioned, and the splits have exact sizes.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring

from coursewatch.functions.measures import ceil_div
from coursewatch.operators.ordering import Ordering
from coursewatch.storage.scratch import materialize

SEED = 42
TEST_SIZE = 0.2
FOLDS = 10


class Validation(NamedTuple):
    """Validation settings for a model search: holdout fraction, fold count and a shared seed."""

    test_size: float = TEST_SIZE
    folds: int = FOLDS
    seed: int = SEED


class Split(NamedTuple):
    """The training and holdout sets of users."""

    train: DataFrame
    holdout: DataFrame

    @classmethod
    def of(cls, users: DataFrame, validation: Validation = Validation()) -> "Split":
        """Split labelled users with :func:`train_test_split`."""
        split_users = train_test_split(users, validation.test_size, validation.seed)
        return cls.from_sides(materialize(split_users))

    @classmethod
    def from_sides(cls, split_users: DataFrame) -> "Split":
        is_test = col("is_test")
        return cls(
            split_users.filter(~is_test).drop("is_test"),
            split_users.filter(is_test).drop("is_test"),
        )


def train_test_split(
    users: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for the first ``ceil(n * test_size)`` users by hash, unstratified."""
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie between 0 and 1")
    test_fraction = Fraction(test_size).limit_denominator(10_000)
    holdout_size = ceil_div(
        col("turn_total") * test_fraction.numerator, test_fraction.denominator
    )
    is_test = (col("turn") <= holdout_size).alias("is_test")
    return add_shuffle_rank(users, (), seed).select(*users.columns, is_test)


def assign_stratified_folds(
    users: DataFrame,
    folds: int | Column = FOLDS,
    seed: int | Column = SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``fold``, assigned round-robin within each label and ``by`` group."""
    if isinstance(folds, int) and folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    fold = ((col("turn") - 1) % folds).cast("int").alias("fold")
    return add_shuffle_rank(users, (*by, "label"), seed).select(*users.columns, fold)


def is_in_stable_holdout(test_size: float = TEST_SIZE, seed: int = SEED) -> Column:
    """Return whether a user is in a hash-based holdout of approximately ``test_size``.

    Assignments stay fixed as users are added, so no earlier model was trained on a later holdout.
    """
    leading_bits = conv(substring(_seeded_user_hash(seed), 1, 8), 16, 10).cast("bigint")
    return leading_bits < int(test_size * 16**8)


def add_shuffle_rank(
    users: DataFrame, by: Sequence[str], seed: int | Column
) -> DataFrame:
    """Add each user's 1-based rank by seeded hash (``turn``) and group size (``turn_total``)."""
    ordering = Ordering(["draw", "user_id"], by)
    return ordering.numbered(
        ordering.slice(users.withColumn("draw", _seeded_user_hash(seed))), "turn"
    )


def _seeded_user_hash(seed: int | Column) -> Column:
    return md5(concat_ws(":", lit(seed).cast("string"), col("user_id").cast("string")))
