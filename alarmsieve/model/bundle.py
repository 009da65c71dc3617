"""Model artifacts for scoring, saved in one directory so training and scoring can run separately.

The directory contains the trees as ``<model name>.trees.parquet`` and four JSON files:
``config.json``, ``category_maps.json``, ``threshold.json`` and ``feature_meta.json``.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, Self

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_size,
    col,
    explode_outer,
    forall,
    from_json,
    inline,
    json_object_keys,
    lit,
    map_values,
    posexplode,
    raise_error,
    size,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from alarmsieve.model.categories import CategoryMaps
from alarmsieve.model.forest import MAX_NODES, Forest
from alarmsieve.runtime import create_local_dataframe
from alarmsieve.schemas import LABEL
from alarmsieve.settings import require
from alarmsieve.sources import storage
from alarmsieve.sources.versions import VersionedFolder, resolve_data_path

DEFAULT_MODEL_NAME = "model"
_TREES_SUFFIX = ".trees.parquet"
_JSON_ARTIFACTS = ("config", "category_maps", "threshold", "feature_meta")


class BundleError(ValueError):
    """Raised when a saved bundle is incomplete, unreadable or malformed."""


@contextmanager
def _wrap_load_errors(artifact: str) -> Iterator[None]:
    try:
        yield
    except (
        OSError,
        KeyError,
        TypeError,
        ValueError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        raise BundleError(f"cannot load the bundle's {artifact}: {error}") from error


def check_model_name(name: str) -> None:
    """Validate that a model name can be used as a file name."""
    is_valid = bool(re.fullmatch(r"[^\W_][\w.-]*", name))
    require(
        is_valid,
        f"model name {name!r} must be a letter or digit, then letters, digits or _.-",
    )


def _parse_feature_list(payload: Any) -> list[str]:
    names = payload.get("feature_cols") if isinstance(payload, dict) else None
    is_string_list = isinstance(names, list) and all(
        isinstance(name, str) for name in names
    )
    require(
        is_string_list and len(set(names)) == len(names) > 0,
        'expected {"feature_cols": [name, ...]}',
    )
    return names


def _parse_threshold(payload: Any) -> float:
    value = payload.get("threshold") if isinstance(payload, dict) else None
    require(type(value) in (int, float), 'expected {"threshold": number}')
    return float(value)


def _parse_config(payload: Any) -> dict[str, Any]:
    require(isinstance(payload, dict), "expected a JSON object")
    return payload


def _find_model_name(spark: SparkSession, folder: str) -> str:
    files = [
        name
        for name in storage.list_names(spark, folder)
        if name.endswith(_TREES_SUFFIX)
    ]
    require(
        len(files) == 1,
        f"expected one *{_TREES_SUFFIX} file in {folder}, found {len(files)}",
    )
    return files[0].removesuffix(_TREES_SUFFIX)


@dataclass(frozen=True)
class Bundle:
    """A model with its category maps, decision threshold and training configuration."""

    forest: Forest
    categories: CategoryMaps
    threshold: float
    config: dict[str, Any] = field(default_factory=dict)
    name: str = DEFAULT_MODEL_NAME

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in their saved order."""
        return self.forest.features

    def encode_label(self, df: DataFrame) -> DataFrame:
        """Apply the label encoding from training, if the training labels were not 0 and 1."""
        classes = self.config.get("classes")
        if classes is None:
            return df
        label_type = df.schema[LABEL].dataType
        class_index = (
            array_position(lit(classes).cast(ArrayType(label_type)), col(LABEL)) - 1
        )
        return df.withColumn(LABEL, class_index.cast("int"))

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the bundle's files directly to ``path``, without versioning."""
        check_model_name(self.name)
        buffer = pa.BufferOutputStream()
        pq.write_table(self.forest.nodes, buffer)
        storage.write_bytes(
            spark, f"{path}/{self.name}{_TREES_SUFFIX}", buffer.getvalue().to_pybytes()
        )
        storage.write_json(spark, f"{path}/config.json", self.config)
        storage.write_json(
            spark, f"{path}/threshold.json", {"threshold": self.threshold}
        )
        storage.write_json(
            spark, f"{path}/feature_meta.json", {"feature_cols": self.features}
        )
        self.categories.write(spark, path)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Atomically replace the bundle in ``folder``; readers never see a mix of old and new files."""
        with VersionedFolder(spark, folder).new_version() as path:
            self.write(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a bundle from a directory or a single-row ``*.parquet`` table."""
        folder = resolve_data_path(spark, path)
        if folder.rstrip("/").endswith(".parquet") and storage.list_names(
            spark, folder
        ):
            return cls.from_table(spark.read.parquet(folder))
        with _wrap_load_errors("feature list"):
            features = _parse_feature_list(
                storage.read_json(spark, f"{folder}/feature_meta.json")
            )
        with _wrap_load_errors("trees"):
            name = _find_model_name(spark, folder)
            forest = Forest(
                read_trees(spark, folder).limit(MAX_NODES + 1).toArrow(), features
            )
        with _wrap_load_errors("category maps"):
            categories = CategoryMaps.load(spark, folder)
        with _wrap_load_errors("threshold"):
            threshold = _parse_threshold(
                storage.read_json(spark, f"{folder}/threshold.json")
            )
        with _wrap_load_errors("configuration"):
            config = _parse_config(storage.read_json(spark, f"{folder}/config.json"))
        return cls(forest, categories.only(features), threshold, config, name)

    @classmethod
    def from_table(cls, bundle_df: DataFrame) -> Self:
        """Load a bundle from a single row with the model name, tree nodes and four JSON strings."""
        with _wrap_load_errors("table"):
            arrow_table = bundle_df.limit(2).toArrow()
            require(len(arrow_table) == 1, "expected exactly one row")
            row = arrow_table.drop_columns("nodes").to_pylist()[0]
            name = row["model_name"]
        with _wrap_load_errors("feature list"):
            features = _parse_feature_list(json.loads(row["feature_meta_json"]))
        with _wrap_load_errors("trees"):
            nodes = arrow_table["nodes"].combine_chunks().flatten()
            forest = Forest(pa.Table.from_struct_array(nodes), features)
        with _wrap_load_errors("category maps"):
            payload = json.loads(row["category_maps_json"])
            categories = CategoryMaps.from_document(bundle_df.sparkSession, payload)
        with _wrap_load_errors("threshold"):
            threshold = _parse_threshold(json.loads(row["threshold_json"]))
        with _wrap_load_errors("configuration"):
            config = _parse_config(json.loads(row["config_json"]))
        return cls(forest, categories.only(features), threshold, config, name)


def read_trees(spark: SparkSession, path: str) -> DataFrame:
    """Read the tree nodes from a bundle directory as a DataFrame."""
    folder = resolve_data_path(spark, path)
    return spark.read.parquet(
        f"{folder}/{_find_model_name(spark, folder)}{_TREES_SUFFIX}"
    )


def save_bundle_table(
    bundle_df: DataFrame, folder: str, name: str = DEFAULT_MODEL_NAME
) -> None:
    """Save a single-row bundle table as a bundle directory, committing only if it loads back."""
    check_model_name(name)
    spark = bundle_df.sparkSession
    with VersionedFolder(spark, folder).new_version() as path:
        bundle_df.select(inline("nodes")).write.parquet(f"{path}/{name}{_TREES_SUFFIX}")
        with _wrap_load_errors("table"):
            [row] = bundle_df.select(
                *(f"{artifact}_json" for artifact in _JSON_ARTIFACTS)
            ).head(2)
        for artifact, json_text in zip(_JSON_ARTIFACTS, row):
            storage.write_bytes(
                spark, f"{path}/{artifact}.json", (json_text or "").encode()
            )
        Bundle.load(spark, path)


def describe_bundle_table(bundle_df: DataFrame) -> DataFrame:
    """Like ``describe``, but for a single-row bundle table. A malformed artifact fails the query."""

    def value_or_raise(value: Column, is_valid: Column, artifact: str) -> Column:
        error_message = (
            f"cannot load the bundle's {artifact}: it is absent or has the wrong shape"
        )
        return when(is_valid, value).otherwise(raise_error(error_message))

    def has_no_nulls(values: Column) -> Column:
        return size(array_compact(values)) == array_size(values)

    names = from_json("feature_meta_json", "feature_cols array<string>")["feature_cols"]
    category_maps = from_json("category_maps_json", "map<string, map<string, int>>")
    threshold = from_json("threshold_json", "threshold double")["threshold"]
    has_valid_names = has_no_nulls(names) & (size(array_distinct(names)) == size(names))
    has_valid_codes = forall(
        map_values(category_maps), lambda codes: has_no_nulls(map_values(codes))
    )
    n_trees = value_or_raise(
        size(array_distinct("nodes.tree")), size("nodes") > 0, "trees"
    )
    has_valid_config = json_object_keys("config_json").isNotNull()
    validated_df = bundle_df.select(
        value_or_raise(
            names, has_valid_names & (size(names) > 0), "feature list"
        ).alias("features"),
        value_or_raise(category_maps, has_valid_codes, "category maps").alias("maps"),
        value_or_raise(threshold, threshold.isNotNull(), "threshold").alias(
            "threshold"
        ),
        value_or_raise(n_trees, has_valid_config, "configuration").alias("n_trees"),
    )
    features_df = validated_df.select(
        "*", posexplode("features").alias("position", "feature")
    )
    codes = explode_outer(try_element_at("maps", col("feature"))).alias(
        "category", "code"
    )
    return features_df.select("feature", codes, "position", "threshold", "n_trees")


def describe(spark: SparkSession, bundle: Bundle) -> DataFrame:
    """Return a bundle's expected inputs: one row per known category or numeric feature."""
    category_maps = bundle.categories
    rows = [
        (feature, category, code, position)
        for position, feature in enumerate(bundle.features)
        if feature not in category_maps.large
        for category, code in category_maps.small.get(feature, {None: None}).items()
    ]
    df = create_local_dataframe(
        spark, rows, "feature string, category string, code int, position int"
    )
    for feature, lookup_df in category_maps.large.items():
        position = lit(bundle.features.index(feature))
        code = col("code").cast("int")
        df = df.union(lookup_df.select(lit(feature), "category", code, position))
    constants = {"threshold": lit(bundle.threshold), "n_trees": lit(len(bundle.forest))}
    return df.withColumns(constants)
