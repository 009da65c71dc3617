"""Salted joins that add group-level values to rows without sending a skewed key to one task.

Each row gets a ``salt``. Each pre-aggregated group records the salts that occur in it and is
replicated once per salt. A large group is thus split 64 ways, with no extra cost for small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, count, explode, expr, lit, pmod, xxhash64

_NUM_SALTS = 64


def salted(df: DataFrame, *salt_by: Column | str) -> DataFrame:
    """Add ``salt`` by hashing the ``salt_by`` columns, which should vary within a group."""
    return df.withColumn("salt", pmod(xxhash64(*salt_by), lit(_NUM_SALTS)).cast("int"))


def collect_salts() -> Column:
    """Aggregate a group's salts into the bitmask ``salts``."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def explode_salts(groups_df: DataFrame) -> DataFrame:
    """Replicate each group's row once for every ``salt`` in its ``salts`` bitmask."""
    single_salt_expr = "array(bit_count(salts - 1))"
    multi_salt_expr = (
        f"filter(sequence(0, {_NUM_SALTS - 1}), bit -> bit_get(salts, bit) = 1)"
    )
    salts = expr(
        f"if(salts > 0 AND bit_count(salts) = 1, {single_salt_expr}, {multi_salt_expr})"
    )
    return groups_df.withColumn("salt", explode(salts)).drop("salts")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *agg_exprs: Column,
    min_rows: int = 1,
) -> DataFrame:
    """Add group-level aggregates to every row, dropping groups with fewer than ``min_rows`` rows."""
    salted_df = salted(df, salt_by)
    groups_df = salted_df.groupBy(*keys).agg(
        collect_salts(), count("*").alias("members"), *agg_exprs
    )
    filtered_groups_df = groups_df.filter(col("members") >= min_rows).drop("members")
    return salted_df.join(explode_salts(filtered_groups_df), [*keys, "salt"]).drop(
        "salt"
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Inner-join a DataFrame with possibly skewed keys to a lookup table with one row per key."""
    salted_df = salted(df, salt_by)
    matched_df = (
        salted_df.groupBy(join_key).agg(collect_salts()).join(lookup_df, join_key)
    )
    return salted_df.join(explode_salts(matched_df), [join_key, "salt"]).drop("salt")
