"""Tests that bundles round-trip exactly and that load errors name the invalid component."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from alarmsieve.model.bundle import (
    Bundle,
    BundleError,
    describe,
    describe_bundle_table,
    save_bundle_table,
)
from alarmsieve.model.categories import CategoryMaps
from alarmsieve.sources.tables import read_table, table_path
from alarmsieve.sources.versions import resolve_data_path
from tests.helpers import assert_same_rows
from tests.odd_tables import TEXTS

BUNDLE_FILES = {
    "feature_meta.json": "feature list",
    "model.trees.parquet": "trees",
    "category_maps.json": "category maps",
    "threshold.json": "threshold",
    "config.json": "configuration",
}


def contents(bundle):
    nodes = bundle.forest.nodes.to_pylist()
    return (
        bundle.name,
        bundle.features,
        nodes,
        bundle.categories,
        bundle.threshold,
        bundle.config,
    )


def test_save_replaces_previous_bundle_and_round_trips(spark, bundle, folder):
    category_maps = CategoryMaps(
        {"tool": {text: code for code, text in enumerate(TEXTS[1:])}}
    )
    updated_bundle = replace(
        bundle, name="weekly-2", categories=category_maps, threshold=0.1 + 0.2
    )
    bundle.save(spark, folder)
    assert {
        file.name for file in Path(resolve_data_path(spark, folder)).glob("[!.]*")
    } == set(BUNDLE_FILES)
    updated_bundle.save(spark, folder)
    assert contents(Bundle.load(spark, folder)) == contents(updated_bundle)


def test_loads_bundle_from_single_row_table(spark, small_dir, bundle):
    assert contents(
        Bundle.load(spark, table_path(small_dir, "saved_model"))
    ) == contents(bundle)


def test_large_category_map_is_saved_as_table(spark, bundle, folder):
    category_maps = CategoryMaps.from_document(
        spark, {"tool": {str(code): code for code in range(300)}}
    )
    large_bundle = replace(bundle, categories=category_maps)
    large_bundle.save(spark, folder)
    description_df = describe(spark, Bundle.load(spark, folder))
    assert list(category_maps.large) == ["tool"] and description_df.count() == 300 + 14
    assert_same_rows(description_df, describe(spark, large_bundle))


@pytest.mark.parametrize("damage", [None, b"", b"[1]"])
@pytest.mark.parametrize("name", BUNDLE_FILES)
def test_missing_or_corrupt_file_error_names_component(
    spark, bundle, tmp_path, name, damage
):
    # The corrupt file contents are synthetic test data.
    valid_dir = tmp_path / "whole"
    corrupt_dir = tmp_path / "broken"
    bundle.write(spark, str(valid_dir))
    corrupt_dir.mkdir()
    for filename in BUNDLE_FILES:
        content = damage if filename == name else (valid_dir / filename).read_bytes()
        if content is not None:
            (corrupt_dir / filename).write_bytes(content)
    with pytest.raises(BundleError, match=f"bundle's {BUNDLE_FILES[name]}"):
        Bundle.load(spark, str(corrupt_dir))


@pytest.mark.parametrize(
    ("column", "text", "part"),
    [
        ("threshold_json", None, "threshold"),
        ("threshold_json", '{"threshold": "high"}', "threshold"),
        ("feature_meta_json", '{"feature_cols": ["a", "a"]}', "feature list"),
        ("category_maps_json", '{"tool": ["a"]}', "category maps"),
    ],
)
def test_json_validation_error_names_component(
    spark, small_dir, folder, column, text, part
):
    bundle_df = read_table(spark, small_dir, "saved_model")
    corrupt_df = bundle_df.withColumn(column, lit(text).cast("string"))
    with pytest.raises(BundleError, match=f"bundle's {part}"):
        Bundle.from_table(corrupt_df)
    with pytest.raises(Exception, match=f"bundle's {part}"):
        describe_bundle_table(corrupt_df).collect()
    with pytest.raises(BundleError, match=f"bundle's {part}"):
        save_bundle_table(corrupt_df, folder)
    assert resolve_data_path(spark, folder) == folder


def test_bundle_table_exports_to_directory_losslessly(spark, small_dir, bundle, folder):
    bundle_df = read_table(spark, small_dir, "saved_model")
    save_bundle_table(bundle_df, folder, bundle.name)
    assert contents(Bundle.load(spark, folder)) == contents(bundle)
    assert_same_rows(describe_bundle_table(bundle_df), describe(spark, bundle))


def test_rejects_path_as_model_name(spark, bundle, folder):
    with pytest.raises(ValueError, match="model name"):
        replace(bundle, name="../model").save(spark, folder)
