"""Skew-tolerant joins to derived lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from alarmsieve.runtime import fits_broadcast, fits_hash_join, has_small_inputs


def enable_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Let Spark split skewed keys when joining to a table already aggregated or joined on its key.

    Adaptive query execution handles skew only if both sides come directly from a shuffle. If the
    lookup kept its existing partitioning, all rows of a skewed key would go to a single task.
    """
    return lookup_df.hint("rebalance")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str, *, unsorted: bool = False
) -> DataFrame:
    """Join ``df`` to a lookup table that is no larger than its source tables.

    Spark estimates a join's size as the product of its sides, so it would shuffle all of ``df``
    even for a small lookup. This broadcasts the lookup if its data fits the session's broadcast
    threshold, and otherwise falls back to a shuffle join.

    With ``unsorted``, a shuffle hash join is preferred if the lookup's partitions are small. Unlike
    a sort-merge join, it streams ``df``, so task memory does not grow with a skewed key.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    # With small inputs Spark may still choose a broadcast at runtime, which a hint would prevent.
    if unsorted and not has_small_inputs(lookup_df) and fits_hash_join(lookup_df):
        return df.join(enable_skew_join(lookup_df).hint("shuffle_hash"), on, how)
    return df.join(enable_skew_join(lookup_df), on, how)
