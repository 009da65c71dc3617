"""Tests for category encoding, label encoding and row ID generation."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from alarmsieve.model.categories import CategoryMaps
from alarmsieve.operators import encoding, numbering
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.odd_tables import TEXTS


def test_categories_are_indexed_in_code_point_order(table):
    df = table(
        "kind string", [("npm",), (None,), ("\U0001d4bf",), ("Go",), ("ｊ",), ("",)]
    )
    expected_order = ["", "Go", "Unknown", "npm", "ｊ", "\U0001d4bf"]
    assert list(encoding.fit_categories(df, ["kind"]).maps.small["kind"].items()) == [
        (category, code) for code, category in enumerate(expected_order)
    ]


@pytest.mark.parametrize(
    ("codes", "expected"),
    [
        ({"Unknown": 1, "npm": 2}, [1, 1, 2, -1]),
        ({"npm": 0}, [-1, -1, 0, -1]),
        ({}, [-1] * 4),
    ],
)
def test_encodes_null_as_unknown_and_unseen_category_as_minus_one(
    table, codes, expected
):
    df = table("id int, kind string", enumerate(["Unknown", None, "npm", "NPM"]))
    assert collect_sorted_tuples(CategoryMaps({"kind": codes}).encode(df)) == list(
        enumerate(expected)
    )


def test_categorical_features_are_inferred_from_column_types(table):
    df = table(
        "row_id int, `is.set` boolean, day date, size decimal(4,1), label string",
        [
            (1, True, date(2024, 5, 1), None, "yes"),
            (2, None, None, 2, "no"),
            (3, False, None, 3, "no"),
        ],
    )
    dataset = encoding.prepare_dataset(df)
    assert dataset.features == ["is.set", "day", "size"]
    assert dataset.class_sizes == {"no": 2, "yes": 1}
    assert dataset.categories.small["is.set"] == {"Unknown": 0, "false": 1, "true": 2}
    assert collect_sorted_tuples(dataset.rows) == [
        (1, 2, 0, None, 1),
        (2, 0, 1, 2, 0),
        (3, 1, 1, 3, 0),
    ]


def test_large_vocabulary_stays_distributed_and_round_trips(
    spark, table, folder, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    words = [*TEXTS, *(f"word {n}" for n in range(900)), *["hot"] * 500]
    records = [(n, word, "ab"[n % 2]) for n, word in enumerate(words)]
    df = table("id int, word string, few string", records)
    maps = encoding.fit_categories(df, ["word", "few"]).maps
    assert list(maps.large) == ["word"] and maps.small == {"few": {"a": 0, "b": 1}}
    texts = ["Unknown" if word is None else word for word in words]
    codes = {text: code for code, text in enumerate(sorted(set(texts)))}
    assert collect_sorted_tuples(maps.encode(df)) == [
        (n, codes[text], n % 2) for n, text in enumerate(texts)
    ]
    maps.save(spark, folder)
    loaded_maps = CategoryMaps.load(spark, folder)
    assert_same_rows(loaded_maps.encode(df), maps.encode(df))
    new_df = table(
        "id int, word string, few string", [(1, "new", "a"), (2, "hot", "c")]
    )
    assert collect_sorted_tuples(encoding.unseen_categories(new_df, loaded_maps)) == [
        ("few", "c", 1, 0.5),
        ("word", "new", 1, 0.5),
    ]


@pytest.mark.parametrize("n_classes", [3, 700])
def test_numeric_labels_are_ordered_by_value_with_null_last(table, n_classes):
    values = [2 + 8 * n for n in range(n_classes)]
    df = table("value int", [(value,) for value in [None, *values, *values]])
    expected = {None: n_classes} | {value: index for index, value in enumerate(values)}
    actual = encoding.encode_label(df, "value").collect()
    assert len(actual) == 2 * n_classes + 1 and dict(actual) == expected


def test_row_ids_are_unique_and_independent_of_row_order(spark):
    value = when(col("id") % 3 > 0, col("id") % 500)
    df = spark.range(3000).select(value.alias("a"), (col("id") % 2).alias("b"))
    df_with_ids = numbering.with_row_ids(df, "row_id")
    assert_same_rows(df_with_ids.drop("row_id"), df)
    assert df_with_ids.select("row_id").distinct().count() == 3000
    assert_same_rows(numbering.with_row_ids(df.repartition(7), "row_id"), df_with_ids)
    bucket_counts = (
        df_with_ids.filter("a IS NULL").groupBy(shiftright("row_id", 43)).count()
    )
    assert bucket_counts.agg(F.max("count")).first()[0] <= 23


@pytest.mark.parametrize("size", [256, 257])
def test_encoded_column_type_is_independent_of_vocabulary_size(spark, size):
    df = spark.range(size).selectExpr("string(id) AS tool", "0 AS label")
    dataset = encoding.prepare_dataset(df)
    assert bool(dataset.categories.large) == (size > 256)
    assert dataset.rows.dtypes == [("tool", "int"), ("label", "int")]
