"""Prefilter tables for a batch of labels or findings, so shuffles scale with the batch size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from alarmsieve.operators import features
from alarmsieve.runtime import checkpoint, has_small_inputs, scratch_folder
from alarmsieve.sources.tables import ScannerTables, write_and_read

# Table -> (join key, referencing table, foreign key column), along the join path from fp_labels.
_FOREIGN_KEYS = {
    "findings": ("id", "fp_labels", "finding_id"),
    "dependencies": ("id", "findings", "dependency_id"),
    "cves": ("id", "findings", "cve_id"),
    "cve_scores": ("cve_id", "findings", "cve_id"),
    features.SCORE_ROLLUP: ("cve_id", "findings", "cve_id"),
    "scans": ("id", "dependencies", "scan_id"),
    "packages": ("id", "dependencies", "package_id"),
    "package_license": ("package_id", "dependencies", "package_id"),
    features.LICENSE_ROLLUP: ("package_id", "dependencies", "package_id"),
}
_REFERENCING_TABLES = {referrer for _, referrer, _ in _FOREIGN_KEYS.values()}

# Each foreign key references at most one row, so the batch size also bounds each broadcast key set.
_MAX_BATCH_ROWS = 1_000_000


def _can_broadcast_dependencies(tables: ScannerTables) -> bool:
    """Return whether Spark would broadcast ``dependencies``, the largest table every job joins."""
    return has_small_inputs(tables["dependencies"])


def with_materialized_rollups(tables: ScannerTables) -> ScannerTables:
    """Materialize the CVE score and license rollups once for reuse across batches."""
    if _can_broadcast_dependencies(tables):
        return tables
    rollups = {
        features.SCORE_ROLLUP: features.cve_score_rollup(tables),
        features.LICENSE_ROLLUP: features.first_license(tables),
    }
    for name, df in rollups.items():
        rollups[name] = write_and_read(df, scratch_folder(df.sparkSession, name))
    return tables.replace(**rollups)


def filter_tables_to_batch(
    tables: ScannerTables, name: str, batch_df: DataFrame
) -> ScannerTables:
    """Replace ``fp_labels`` or ``findings`` with a batch and keep only the rows it references.

    The other tables are filtered with broadcast semi joins at scan time, before any shuffle.
    Filtering is skipped for a very large batch or a very small database; join results are the same.
    """
    if _can_broadcast_dependencies(tables) or batch_df.count() > _MAX_BATCH_ROWS:
        return tables.replace(**{name: batch_df})

    def load_table(table: str) -> DataFrame:
        if table == name:
            return batch_df
        if table not in _FOREIGN_KEYS:
            return tables[table]
        join_key, referrer, foreign_key = _FOREIGN_KEYS[table]
        keys_df = broadcast(
            filtered_tables[referrer].select(col(foreign_key).alias(join_key))
        )
        filtered_df = tables[table].join(keys_df, join_key, "left_semi")
        return checkpoint(filtered_df) if table in _REFERENCING_TABLES else filtered_df

    filtered_tables = ScannerTables(load_table, tables.given)
    return filtered_tables
