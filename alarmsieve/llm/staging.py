"""Intermediate tables staged on the cluster's shared storage.

Staging truncates the lineage, so losing an executor only affects the running step. Unlike
checkpoints, staged tables are compressed and support column pruning.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from alarmsieve.runtime import scratch_folder

_STAGING_CONF = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Let sort-merge joins reuse the sort order of a bucketed table's files.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}
_WRITE_OPTIONS = {"format": "parquet", "compression": "zstd"}


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Override the session config for actions run inside the block, and restore it on exit."""
    with ExitStack() as stack:
        for key, value in overrides.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to ``path`` and read it back. The path must not already exist."""
    with session_settings(df.sparkSession, _STAGING_CONF):
        df.write.save(path, **_WRITE_OPTIONS)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_to_staging(df: DataFrame, step_name: str) -> DataFrame:
    """Materialize a DataFrame to a new directory under ``spark.checkpoint.dir``."""
    return materialize(df, scratch_folder(df.sparkSession, step_name))


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit, keeping its data files.

    A table is required because Spark only reads bucketing metadata from the catalog.
    """
    table_name = f"staged_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write a DataFrame to a new directory, bucketed and sorted by ``key``."""
    spark = df.sparkSession
    with session_settings(spark, _STAGING_CONF), _temporary_table(spark) as table_name:
        df.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            table_name, path=path, **_WRITE_OPTIONS
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a table written by ``write_bucketed``. These tables join without a shuffle or sort."""
    bucket_spec = (
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(num_buckets)} BUCKETS"
    )
    with _temporary_table(spark) as table_name:
        ddl = f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION {{path}}"
        spark.sql(ddl, path=path)
        return spark.table(table_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
