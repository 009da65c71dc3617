"""Seeded train/test splits, folds and samples for rows with a unique key.

Results depend only on the keys and the seed, never on row order or partitioning. Splits and folds
are assigned by a plain column expression, so the input is not shuffled.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, when

from alarmsieve.functions.columns import by_value
from alarmsieve.functions.randomness import shuffle_key, uniform
from alarmsieve.operators.numbering import HashOrder
from alarmsieve.schemas import LABEL, ROW_ID
from alarmsieve.settings import DEFAULT_SEED, require

SPLIT, TRAIN, TEST = "split", "train", "test"
FOLD = "fold"

# Limit previews and spot checks because their rows end up in a single partition.
MAX_SAMPLE_ROWS = 1_000_000


def allocate_test_sizes(
    sizes: Mapping[Hashable, int], test_share: float
) -> dict[Hashable, int]:
    """Return the number of test rows for each class.

    The test set holds ``test_share`` of all rows, rounded up. Training rows are allocated in
    proportion to class size by the largest remainder method, with ties going to the smaller label.
    """
    require(0 < test_share < 1, "test_share must lie between 0 and 1")
    singletons = [label for label, size in sizes.items() if size < 2]
    require(
        not singletons,
        f"a stratified split needs two rows of each class, but {singletons} have one",
    )
    n_rows = sum(sizes.values())
    n_train = n_rows - math.ceil(Fraction(str(test_share)) * n_rows)
    train_sizes = {label: size * n_train // n_rows for label, size in sizes.items()}
    remainders = {label: size * n_train % n_rows for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-remainders[label], label is None, label)
    )
    for label in labels_by_remainder[: n_train - sum(train_sizes.values())]:
        train_sizes[label] += 1
    return {label: size - train_sizes[label] for label, size in sizes.items()}


def stratified_split(
    df: DataFrame,
    test_share: float = 0.25,
    seed: int = DEFAULT_SEED,
    *,
    key: Sequence[str] = (ROW_ID,),
    label: str = LABEL,
) -> DataFrame:
    """Add ``split`` and ``class_test_rows`` for an exact-size split stratified by label."""
    sort_key = shuffle_key(seed, "split", *key)
    order = HashOrder(df, col(label), sort_key)
    test_sizes = allocate_test_sizes(order.sizes, test_share)
    cutoff_ranks = {value: size - 1 for value, size in test_sizes.items() if size}
    cutoff_keys = dict(zip(cutoff_ranks, order.keys_at(list(cutoff_ranks.items()))))
    is_test = sort_key <= by_value(col(label), cutoff_keys)
    return df.withColumns(
        {
            SPLIT: when(is_test, TEST).otherwise(TRAIN),
            "class_test_rows": by_value(col(label), test_sizes).cast("bigint"),
        }
    )


def approximate_split(
    df: DataFrame,
    test_share: float = 0.25,
    seed: int = DEFAULT_SEED,
    *,
    key: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Add ``split`` by sampling rows independently; assignments are stable as the table grows."""
    require(0 < test_share < 1, "test_share must lie between 0 and 1")
    is_test = uniform(seed, "stable split", *key) < test_share
    return df.withColumn(SPLIT, when(is_test, TEST).otherwise(TRAIN))


def fold_sizes(n_rows: int, folds: int) -> list[int]:
    """Divide rows evenly among folds, assigning any remainder to the first folds."""
    size, remainder = divmod(n_rows, folds)
    return [size + (fold < remainder) for fold in range(folds)]


def assign_folds(
    df: DataFrame,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
    *,
    key: Sequence[str] = (ROW_ID,),
    keys: DataFrame | None = None,
) -> DataFrame:
    """Randomly assign each row a 0-based ``fold``; fold sizes differ by at most one row.

    Finding the fold boundaries takes a few scans. If provided, ``keys`` is scanned instead of
    ``df``; it must contain the same keys and should be cheaper to read.
    """
    require(folds >= 2, "folds must be at least 2")
    sort_key = shuffle_key(seed, "fold", *key)
    order = HashOrder(df if keys is None else keys, lit("all"), sort_key)
    n_rows = order.sizes.get("all", 0)
    starts = accumulate(fold_sizes(n_rows, folds))
    boundaries = order.keys_at([("all", start) for start in starts if start < n_rows])
    boundary_flags = ((sort_key >= boundary).cast("int") for boundary in boundaries)
    return df.withColumn(FOLD, sum(boundary_flags, lit(0)))


def take_first_rows(
    df: DataFrame, size: int = 20, *, key: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Return up to ``size`` rows with the smallest keys, adding a 1-based ``position``."""
    require(0 < size <= MAX_SAMPLE_ROWS, f"size must be from 1 to {MAX_SAMPLE_ROWS:,}")
    position = row_number().over(Window.orderBy(*key))
    return df.orderBy(*key).limit(size).withColumn("position", position)


def sample_rows(
    df: DataFrame,
    size: int,
    seed: int = DEFAULT_SEED,
    *,
    key: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, adding a 1-based ``draw`` index."""
    n_available = df.limit(size).count()
    require(
        n_available == size, f"cannot draw {size} rows from a table of {n_available}"
    )
    with_sort_key = df.withColumn("_order", shuffle_key(seed, "sample", *key))
    sampled = take_first_rows(with_sort_key, size, key=["_order", *key])
    return sampled.withColumnRenamed("position", "draw").drop("_order")
