"""Category-to-code mappings for a model's categorical features."""

from collections.abc import Container
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, try_element_at

from alarmsieve.functions.columns import to_category_string
from alarmsieve.operators.joins import join_lookup
from alarmsieve.runtime import create_local_dataframe
from alarmsieve.settings import require
from alarmsieve.sources import storage
from alarmsieve.sources.versions import VersionedFolder, resolve_data_path

UNSEEN_CODE = -1

# Lookups in a Spark map literal are linear scans, so larger vocabularies use a join instead.
MAX_INLINE_CATEGORIES = 256

_CATEGORY_MAPS_FILE = "category_maps.json"
_LARGE_FEATURES_FILE = "large_vocabularies.json"
_LARGE_VOCABULARIES_FILE = "large_vocabularies.parquet"
_CODES_SCHEMA = "category string, code bigint"


@dataclass(frozen=True)
class CategoryMaps:
    """Category codes per feature: dicts for small vocabularies, lookup tables for large ones."""

    small: dict[str, dict[str, int]] = field(default_factory=dict)
    large: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        """Return the names of the mapped features."""
        return [*self.small, *self.large]

    def only(self, features: Container[str]) -> Self:
        """Return the maps for the given features only."""
        return type(self)(
            {name: mapping for name, mapping in self.small.items() if name in features},
            {
                name: lookup_df
                for name, lookup_df in self.large.items()
                if name in features
            },
        )

    def encode(self, df: DataFrame, code_type: str = "int") -> DataFrame:
        """Replace the mapped columns with their codes, using -1 for unseen categories.

        Codes are cast to ``code_type`` regardless of vocabulary size; the cast fails on overflow.
        """
        codes = {}
        for feature, mapping in self.small.items():
            entries = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
            lookup = entries.cast("map<string, int>")
            codes[feature] = try_element_at(lookup, to_category_string(feature))
        temp_cols = []
        for i, (feature, lookup_df) in enumerate(self.large.items()):
            join_key = f"_category_{i}"
            code_col = f"_code_{i}"
            df = df.withColumn(join_key, to_category_string(feature))
            df = join_lookup(df, lookup_df.toDF(join_key, code_col), join_key, "left")
            codes[feature] = col(code_col)
            temp_cols += [join_key, code_col]
        unseen = lit(UNSEEN_CODE)
        encoded = {
            name: coalesce(code, unseen).cast(code_type) for name, code in codes.items()
        }
        return df.withColumns(encoded).drop(*temp_cols)

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the small maps to one JSON file and any large maps to Parquet in the same folder."""
        storage.write_json(spark, f"{folder}/{_CATEGORY_MAPS_FILE}", self.small)
        if self.large:
            tables = (
                df.withColumn("feature", lit(name)) for name, df in self.large.items()
            )
            reduce(DataFrame.unionByName, tables).write.parquet(
                f"{folder}/{_LARGE_VOCABULARIES_FILE}"
            )
            storage.write_json(
                spark, f"{folder}/{_LARGE_FEATURES_FILE}", list(self.large)
            )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Replace the maps in an output folder with a new version."""
        with VersionedFolder(spark, folder).new_version() as path:
            self.write(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load maps that were saved standalone or as part of a bundle."""
        folder = resolve_data_path(spark, path)
        maps = cls.from_document(
            spark, storage.read_json(spark, f"{folder}/{_CATEGORY_MAPS_FILE}")
        )
        if {_LARGE_VOCABULARIES_FILE, _LARGE_FEATURES_FILE}.isdisjoint(
            storage.list_names(spark, folder)
        ):
            return maps
        codes_df = spark.read.schema(f"{_CODES_SCHEMA}, feature string").parquet(
            f"{folder}/{_LARGE_VOCABULARIES_FILE}"
        )
        large = {
            feature: codes_df.filter(col("feature") == feature).drop("feature")
            for feature in storage.read_json(spark, f"{folder}/{_LARGE_FEATURES_FILE}")
        }
        return cls(maps.small, maps.large | large)

    @classmethod
    def from_document(cls, spark: SparkSession, document: Any) -> Self:
        """Build the maps from parsed JSON of the form ``{feature: {category: code}}``."""
        is_valid = isinstance(document, dict) and all(
            isinstance(mapping, dict)
            and all(type(code) is int for code in mapping.values())
            for mapping in document.values()
        )
        require(
            is_valid,
            "the category maps must have the shape {feature: {category: code}}",
        )
        large = {
            feature: create_local_dataframe(spark, mapping.items(), _CODES_SCHEMA)
            for feature, mapping in document.items()
            if len(mapping) > MAX_INLINE_CATEGORIES
        }
        return cls(
            {name: mapping for name, mapping in document.items() if name not in large},
            large,
        )
