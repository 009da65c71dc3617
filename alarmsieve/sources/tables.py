"""Parquet table I/O and a single accessor for the nine tables of a scanner database."""

from collections.abc import Callable, Collection
from functools import cache, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from alarmsieve.schemas import TABLES, to_ddl
from alarmsieve.sources.versions import VersionedFolder, resolve_data_path


def table_path(folder: str, name: str) -> str:
    """Return a table's path in a data folder; it may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLES`` using its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain Parquet table, or the current version of a versioned one."""
    return spark.read.parquet(resolve_data_path(spark, path))


def write_and_read(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write Parquet to a path that does not exist yet, and read it back."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Replace the table in an output folder with a new version, and read it back."""
    with VersionedFolder(df.sparkSession, folder).new_version() as path:
        return write_and_read(df, path, *partition_by)


class ScannerTables:
    """The scanner's tables by name, loaded lazily so a job requires only the tables it uses."""

    def __init__(
        self, loader: Callable[[str], DataFrame], overridden: Collection[str] = ()
    ) -> None:
        self._open = cache(loader)
        self.given = frozenset(overridden)
        """The names of the tables that were overridden or added."""

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Create an instance backed by the Parquet tables in a data folder."""
        return cls(partial(read_table, spark, folder))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def replace(self, **overrides: DataFrame) -> Self:
        """Return a copy with tables overridden or added, e.g. to use one batch of verdicts."""

        def load_table(name: str) -> DataFrame:
            return overrides[name] if name in overrides else self[name]

        return type(self)(load_table, self.given.union(overrides))
