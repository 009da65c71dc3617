"""A keyed Parquet table that applies each batch of upserts exactly once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, lit, row_number, when, xxhash64

from alarmsieve.runtime import checkpoint, has_small_inputs
from alarmsieve.sources.versions import Version, VersionedFolder

CHANGE = "change"

Combine = Callable[[Column, Column], Column]

_FULL, _CHANGES = "full", "changes"
_BATCH, _UPDATED = "_batch", "_updated"
_MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose rows are identified by ``key``, using null-safe equality.

    Each batch writes only its changed rows as a new delta version, and readers apply the deltas
    to the latest full snapshot. Every ``compact_every`` batches, the table is compacted into a
    new snapshot. Versions older than the latest snapshot are no longer read.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    compact_every: int = 20

    def read(self) -> DataFrame:
        """Read all rows; ``change`` marks each as inserted, updated or kept by the latest batch."""
        versions = VersionedFolder(self.spark, self.folder).versions()
        if not versions:
            raise FileNotFoundError(f"{self.folder} holds no table yet")
        change_type = (
            when(col(_BATCH) < versions[-1].number, "kept")
            .when(col(_UPDATED), "updated")
            .otherwise("inserted")
        )
        return (
            self._stored(versions)
            .withColumn(CHANGE, change_type)
            .drop(_BATCH, _UPDATED)
        )

    def upsert(
        self, df: DataFrame, batch_id: str, combiners: Mapping[str, Combine]
    ) -> None:
        """Upsert a batch with one row per key, unless ``batch_id`` has already been applied.

        For existing keys, each column in ``combiners`` is computed from its existing and new
        values. All other columns are overwritten with the new value.
        """
        folder = VersionedFolder(self.spark, self.folder)
        versions = folder.versions()
        if any(version.tag.partition("-")[2] == batch_id for version in versions):
            return
        next_version = versions[-1].number + 1 if versions else 1
        output_df = df.withColumns({_BATCH: lit(next_version), _UPDATED: lit(False)})
        kind = _FULL
        if versions:
            existing_df = self._stored(versions)
            output_df = self._merged(output_df, existing_df, combiners)
            if len(_get_active_versions(versions)) < self.compact_every:
                kind = _CHANGES
            else:
                output_df = self._overlay(existing_df, output_df)
        with folder.new_version(f"{kind}-{batch_id}") as path:
            output_df.write.parquet(path)

    def _stored(self, versions: list[Version]) -> DataFrame:
        snapshot_path, *delta_paths = (
            version.path for version in _get_active_versions(versions)
        )
        base_df = self.spark.read.parquet(snapshot_path)
        if not delta_paths:
            return base_df
        delta_df = self.spark.read.schema(base_df.schema).parquet(*delta_paths)
        if len(delta_paths) > 1:
            row_num = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc(_BATCH))
            )
            delta_df = (
                delta_df.withColumn("_age", row_num).filter("_age = 1").drop("_age")
            )
        return self._overlay(base_df, delta_df)

    def _join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        condition = [
            col(f"left.{name}").eqNullSafe(col(f"right.{name}")) for name in self.key
        ]
        return left.alias("left").join(right.alias("right"), condition, how)

    def _overlay(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return self._join(base_df, delta_df, "left_anti").unionByName(delta_df)

    def _among(self, existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Prefilter existing rows at scan time by the batch's key hashes, if the batch is small."""
        key_hashes = batch_df.select(xxhash64(*self.key).alias("_hash"))
        if key_hashes.count() > _MAX_BROADCAST_KEYS:
            return existing_df
        hash_matches = xxhash64(*self.key) == col("_hash")
        return existing_df.join(broadcast(key_hashes), hash_matches, "left_semi")

    def _merged(
        self,
        batch_df: DataFrame,
        existing_df: DataFrame,
        combiners: Mapping[str, Combine],
    ) -> DataFrame:
        """Merge a batch with its existing rows; a small batch does not shuffle a large table."""
        if not has_small_inputs(existing_df):
            batch_df = checkpoint(batch_df)
            existing_df = self._among(existing_df, batch_df)
        is_matched = col(f"right.{_BATCH}").isNotNull()
        exprs = {name: col(f"left.{name}") for name in batch_df.columns} | {
            _UPDATED: is_matched
        }
        for name, combiner in combiners.items():
            combined = combiner(col(f"right.{name}"), exprs[name])
            exprs[name] = when(is_matched, combined).otherwise(exprs[name])
        joined_df = self._join(batch_df, existing_df, "left")
        return joined_df.select(*(expr.alias(name) for name, expr in exprs.items()))


def _get_active_versions(versions: list[Version]) -> list[Version]:
    """Return the latest full snapshot and all subsequent deltas."""
    start = max(
        i for i, version in enumerate(versions) if version.tag.startswith(_FULL)
    )
    return versions[start:]
