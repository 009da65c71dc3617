"""Encode categorical features as ordinal codes and labels as class indices."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    count,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import NumericType

from alarmsieve.functions.columns import by_value, to_category_string, named
from alarmsieve.model.categories import MAX_INLINE_CATEGORIES, UNSEEN_CODE, CategoryMaps
from alarmsieve.operators.numbering import with_group_row_numbers
from alarmsieve.runtime import checkpoint, collect_bounded, create_local_dataframe
from alarmsieve.schemas import KEY_COLUMNS, LABEL
from alarmsieve.settings import require

log = logging.getLogger(__name__)

MAX_CLASSES = 1000
_VOCABULARY_SCHEMA = "feature string, category string, code bigint, n_rows bigint"


class Vocabulary(NamedTuple):
    """Fitted category maps and an equivalent table of feature, category, code and row count."""

    maps: CategoryMaps
    table: DataFrame


@dataclass(frozen=True)
class Dataset:
    """An encoded DataFrame with its feature names, fitted category maps and class counts."""

    rows: DataFrame
    features: list[str]
    categories: CategoryMaps
    class_sizes: dict[Any, int]
    """Row count per original label, ordered by class index."""

    def require_two_classes(self) -> None:
        """Raise unless the label has exactly two classes, neither of them null."""
        classes = list(self.class_sizes)
        require(
            len(classes) == 2 and None not in classes,
            f"expected two labels, found {classes}",
        )


def feature_columns(
    df: DataFrame, exclude: Collection[str] = (*KEY_COLUMNS, LABEL)
) -> list[str]:
    """Return the feature column names: by default, all columns except the keys and the label."""
    return [name for name in df.columns if name not in exclude]


def categorical_columns(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the non-numeric features. Booleans are treated as categorical."""
    return [
        name
        for name in features
        if not isinstance(df.schema[name].dataType, NumericType)
    ]


def fit_categories(df: DataFrame, columns: Sequence[str]) -> Vocabulary:
    """Assign 0-based codes to each column's categories in code point order, in a single scan."""
    pairs = array(*(struct(lit(name), to_category_string(name)) for name in columns))
    unpivoted_df = df.select(
        inline(pairs.cast("array<struct<feature: string, category: string>>"))
    )
    counts_df = checkpoint(
        unpivoted_df.groupBy("feature", "category").agg(count("*").alias("n_rows"))
    )
    count_rows = counts_df.limit(MAX_INLINE_CATEGORIES + 1).collect()
    if len(count_rows) > MAX_INLINE_CATEGORIES:
        return _fit_large_vocabulary(counts_df)
    maps = _build_small_maps(columns, count_rows)
    entries = [
        (feature, category, maps[feature][category], n)
        for feature, category, n in count_rows
    ]
    return Vocabulary(
        CategoryMaps(maps),
        create_local_dataframe(df.sparkSession, entries, _VOCABULARY_SCHEMA),
    )


def _build_small_maps(
    features: Sequence[str], count_rows: list[Row]
) -> dict[str, dict[str, int]]:
    maps = {feature: {} for feature in features}
    for feature, category, _ in sorted(count_rows):
        maps[feature][category] = len(maps[feature])
    return maps


def _fit_large_vocabulary(counts_df: DataFrame) -> Vocabulary:
    """Assign category codes on the executors, collecting only low-cardinality features."""
    vocabulary_df = with_group_row_numbers(
        counts_df, "feature", asc("category"), "code"
    )
    cardinalities = dict(sorted(counts_df.groupBy("feature").count().collect()))
    inline_features = [
        feature
        for feature, size in cardinalities.items()
        if size <= MAX_INLINE_CATEGORIES
    ]
    inline_maps = _build_small_maps(
        inline_features,
        counts_df.filter(col("feature").isin(inline_features)).collect(),
    )
    lookup_tables = {
        feature: vocabulary_df.filter(col("feature") == feature).select(
            "category", "code"
        )
        for feature in cardinalities
        if feature not in inline_maps
    }
    maps = CategoryMaps(inline_maps, lookup_tables)
    return Vocabulary(
        maps, vocabulary_df.select("feature", "category", "code", "n_rows")
    )


def unseen_categories(df: DataFrame, maps: CategoryMaps) -> DataFrame:
    """Return the categories missing from the maps, with their row count and share of all rows."""
    features = maps.features
    require(bool(features), "the maps cover no feature")
    # Pre-aggregate by category combination so that the total and the lookups share one scan.
    string_cols = [to_category_string(name).alias(name) for name in features]
    combinations_df = checkpoint(
        df.groupBy(*string_cols).agg(count("*").alias("_rows"))
    )
    total = combinations_df.agg(F.sum("_rows")).first()[0]
    encoded_df = maps.encode(
        combinations_df.withColumn("_texts", array(*map(named, features)))
    )
    entries = [
        struct(
            lit(name), col("_texts")[index], named(name).cast("bigint").alias("code")
        )
        for index, name in enumerate(features)
    ]
    return (
        encoded_df.select(
            inline(array(*entries)).alias("feature", "category", "code"), "_rows"
        )
        .filter(col("code") == UNSEEN_CODE)
        .groupBy("feature", "category")
        .agg(F.sum("_rows").alias("n_rows"))
        .withColumn("share", col("n_rows") / lit(total))
    )


def _label_counts(df: DataFrame, label_col: str) -> DataFrame:
    counts_df = df.groupBy(named(label_col).alias("_value")).agg(
        count("*").alias("n_rows")
    )
    return counts_df.orderBy(asc_nulls_last("_value"))


def class_sizes(df: DataFrame, label_col: str = LABEL) -> dict[Any, int]:
    """Count rows per class, in ascending label order with nulls last."""
    return dict(collect_bounded(_label_counts(df, label_col), MAX_CLASSES, "classes"))


def class_distribution(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return each class's row count and share, and the number of rows oversampling would add."""
    sizes = class_sizes(df, label_col)
    total = sum(sizes.values())
    majority_size = max(sizes.values(), default=0)
    return create_local_dataframe(
        df.sparkSession,
        [
            (value, size, size / total, majority_size, majority_size - size)
            for value, size in sizes.items()
        ],
        f"label {df.schema[label_col].dataType.simpleString()}, n_rows bigint, share double, "
        "balanced_rows bigint, added_rows bigint",
    )


def encode_label(df: DataFrame, input_col: str, output_col: str = LABEL) -> DataFrame:
    """Add a class index column, assigned in ascending order of ``input_col`` with nulls last."""
    count_rows = _label_counts(df, input_col).limit(MAX_INLINE_CATEGORIES + 1).collect()
    if len(count_rows) <= MAX_INLINE_CATEGORIES:
        return _with_class_indices(
            df, input_col, [value for value, _ in count_rows], output_col
        )
    labels_df = df.select(
        lit(0).alias("_all"), named(input_col).alias("_value")
    ).distinct()
    indices_df = with_group_row_numbers(
        labels_df, "_all", asc_nulls_last("_value"), "_number"
    )
    joined_df = df.join(indices_df, named(input_col).eqNullSafe(col("_value")))
    return joined_df.withColumn(output_col, col("_number").cast("int")).drop(
        *indices_df.columns
    )


def _with_class_indices(
    df: DataFrame, input_col: str, values: list, output_col: str
) -> DataFrame:
    class_indices = {value: index for index, value in enumerate(values)}
    return df.withColumn(
        output_col, by_value(named(input_col), class_indices).cast("int")
    )


def prepare_dataset(
    df: DataFrame, features: Sequence[str] | None = None, label_col: str = LABEL
) -> Dataset:
    """Fit and apply category maps, and encode the label. Other columns are left unchanged."""
    features = (
        feature_columns(df, (*KEY_COLUMNS, label_col))
        if features is None
        else list(features)
    )
    category_maps = fit_categories(df, categorical_columns(df, features)).maps
    sizes = class_sizes(df, label_col)
    log.info("Rows per class: %s", sizes)
    encoded_df = _with_class_indices(
        category_maps.encode(df), label_col, list(sizes), label_col
    )
    return Dataset(encoded_df, features, category_maps, sizes)
