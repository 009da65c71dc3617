"""Exact per-feature distribution drift between a model's training data and current data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from alarmsieve.functions.columns import named, number
from alarmsieve.operators.encoding import categorical_columns
from alarmsieve.runtime import checkpoint, materialize_bounded, create_local_dataframe

_DATASETS = ("train", "current")

# Numeric values are rounded to this many decimal places before comparison.
_DECIMALS = 9


def _value_counts(
    train_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count rows per feature and value in both datasets, scanning each once."""
    categorical = categorical_columns(train_df, features)

    def feature_struct(name: str) -> Column:
        data_types = (df.schema[name].dataType for df in (train_df, current_df))
        # Values are ordered as doubles; integers also get a bigint to preserve 64-bit precision.
        is_integral = all(
            isinstance(data_type, IntegralType) for data_type in data_types
        )
        return struct(
            lit(name).alias("feature"),
            (named(name) if name in categorical else lit(None))
            .cast("string")
            .alias("text"),
            (lit(None) if name in categorical else number(name))
            .cast("double")
            .alias("value"),
            (named(name) if is_integral else lit(None)).cast("bigint").alias("whole"),
        )

    unpivot_expr = inline(array(*map(feature_struct, features)))
    train_long_df, current_long_df = (
        df.select(unpivot_expr, lit(dataset).alias("side"))
        for dataset, df in zip(_DATASETS, (train_df, current_df))
    )
    count_exprs = (
        count_if(col("side") == dataset).alias(dataset) for dataset in _DATASETS
    )
    counts_df = (
        train_long_df.union(current_long_df)
        .groupBy("feature", "text", "value", "whole")
        .agg(*count_exprs)
    )
    return counts_df.withColumn("value", F.round("value", _DECIMALS))


def _proportion_difference(train_count: Column, current_count: Column) -> Column:
    """Return the train minus current proportion of non-missing values; null if either has none."""
    train_total, current_total = (
        expr(f"{dataset}_rows - {dataset}_missing") for dataset in _DATASETS
    )
    return try_divide(train_count, train_total) - try_divide(
        current_count, current_total
    )


def _ks_statistic(counts_df: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic for each numeric feature.

    Cumulative sums are computed within each range partition, then offset by the total of all
    preceding partitions.
    """
    cumulative_window = Window.partitionBy("feature", "range").orderBy("value", "whole")
    local_cdf_diff = _proportion_difference(
        *(F.sum(dataset).over(cumulative_window) for dataset in _DATASETS)
    )
    ranges_df = (
        counts_df.withColumns(
            {
                "gap": local_cdf_diff,
                "step": _proportion_difference(*map(col, _DATASETS)),
            }
        )
        .groupBy("feature", "range")
        .agg(
            F.min("gap").alias("low"),
            F.max("gap").alias("high"),
            F.sum("step").alias("step"),
        )
    )
    offset = F.sum("step").over(Window.partitionBy("feature").orderBy("range")) - col(
        "step"
    )
    max_cdf_diff = greatest(F.abs(offset + col("low")), F.abs(offset + col("high")))
    return (
        ranges_df.withColumn("gap", max_cdf_diff)
        .groupBy("feature")
        .agg(F.max("gap").alias("distance"))
    )


def feature_drift(
    train_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's row and missing counts in both datasets, and its drift ``distance``.

    The distance is computed over non-missing values: total variation distance for categorical
    features and Kolmogorov-Smirnov distance for numeric ones. It is 0 for identical distributions,
    1 for disjoint ones, and null if either dataset has no values.
    """
    partitioned_df = _value_counts(train_df, current_df, features).repartitionByRange(
        "feature", "value", "text"
    )
    counts_df = checkpoint(partitioned_df.withColumn("range", spark_partition_id()))
    is_missing = col("text").isNull() & col("value").isNull()
    sums_df = counts_df.groupBy("feature").agg(
        *(F.sum(dataset).alias(f"{dataset}_rows") for dataset in _DATASETS),
        *(
            F.sum(when(is_missing, col(dataset))).alias(f"{dataset}_missing")
            for dataset in _DATASETS
        ),
    )
    features_df = create_local_dataframe(
        train_df.sparkSession, zip(features), "feature string"
    )
    totals_df = materialize_bounded(
        features_df.join(sums_df, "feature", "left").fillna(0), len(features)
    )

    joined_df = counts_df.join(broadcast(totals_df), "feature")
    total_variation = F.sum(F.abs(_proportion_difference(*map(col, _DATASETS)))) / 2
    categorical_df = (
        joined_df.dropna(subset="text")
        .groupBy("feature")
        .agg(total_variation.alias("distance"))
    )
    distances_df = categorical_df.union(_ks_statistic(joined_df.dropna(subset="value")))
    capped_distance = when(col("distance") > 1, 1.0).otherwise(col("distance"))
    return totals_df.join(distances_df, "feature", "left").withColumn(
        "distance", capped_distance
    )
