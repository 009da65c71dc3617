"""The 15 model features of a finding, computed from the scanner tables.

CVE scores and license links are aggregated to one row per CVE and package before they are joined to
the findings, which avoids join fan-out. No feature is derived from a verdict.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, explode, least, lit, sequence

from alarmsieve.functions.advisories import (
    age_in_days,
    binary_flag,
    null_to_zero,
    deterministic_mean,
    severity_rank,
    version_match,
)
from alarmsieve.operators.findings import (
    decided_verdicts,
    join_tables,
    select_with_join_key,
    open_findings,
)
from alarmsieve.operators.joins import join_lookup
from alarmsieve.runtime import (
    has_small_inputs,
    materialize_shuffles,
    repartition_across_cores,
)
from alarmsieve.schemas import FEATURES, LABEL
from alarmsieve.sources.tables import ScannerTables

# ScannerTables keys for the two optional precomputed rollups.
SCORE_ROLLUP = "cve_score_rollup"
LICENSE_ROLLUP = "first_license"

# ScannerTables key for the optional precomputed finding features and verdict counts as of a date.
_JOINED_FINDINGS_KEY = "joined_findings as of {}"

# Verdict counts are exploded in chunks to bound the array size for findings with many verdicts.
_VERDICTS_PER_RUN = 10_000


def cve_score_rollup(tables: ScannerTables) -> DataFrame:
    """Aggregate each CVE's ratings to its maximum score, mean score and highest severity."""
    if SCORE_ROLLUP in tables.given:
        return tables[SCORE_ROLLUP]
    return (
        tables["cve_scores"]
        .groupBy("cve_id")
        .agg(
            F.max("score").alias("max_score"),
            deterministic_mean(col("score")).alias("avg_score"),
            F.max(severity_rank(col("severity"))).alias("severity_max"),
        )
    )


def first_license(tables: ScannerTables) -> DataFrame:
    """Return each package's smallest known license id and its number of links to known licenses."""
    if LICENSE_ROLLUP in tables.given:
        return tables[LICENSE_ROLLUP]
    return (
        join_tables(tables["package_license"], tables, "licenses")
        .groupBy("package_id")
        .agg(F.min("license_id").alias("license_id"), count("*").alias("n_links"))
    )


def cve_features(
    tables: ScannerTables, as_of: date | None, *passthrough_cols: str
) -> DataFrame:
    """Compute the ten advisory-level features, keeping any raw columns in ``passthrough_cols``."""
    published_at = col("published_at")
    return (
        select_with_join_key(tables, "cves")
        .join(cve_score_rollup(tables), "cve_id", "left")
        .select(
            "cve_id",
            col("fix_available").cast("int").alias("fix_available"),
            null_to_zero(col("score")).alias("base_score"),
            null_to_zero(col("confidence")).alias("confidence"),
            null_to_zero(array_size("cwes")).alias("num_cwes"),
            age_in_days(published_at, as_of).alias("cve_age_days"),
            binary_flag(published_at.isNull()).alias("cve_age_missing"),
            binary_flag(col("status") == "affected").alias("affected"),
            null_to_zero(col("max_score")).alias("max_score"),
            null_to_zero(col("avg_score")).alias("avg_score"),
            null_to_zero(col("severity_max")).alias("severity_max"),
            *passthrough_cols,
        )
    )


def with_features(
    findings_df: DataFrame, tables: ScannerTables, as_of: date | None
) -> DataFrame:
    """Add ``purl`` and the features to rows that have a ``dependency_id`` and a ``cve_id``.

    Rows without a matching dependency, scan, package or CVE are dropped. The input may be a stream.
    CVEs are joined last so that their long version range strings are never shuffled once per
    finding. That join avoids a sort because ``cve_id`` can be heavily skewed.
    """
    # Without a shuffle join, a small findings file would be processed entirely in a single task.
    df = (
        repartition_across_cores(findings_df)
        if has_small_inputs(tables["dependencies"])
        else findings_df
    )
    df = join_tables(df, tables, "dependencies", "scans")
    return _with_package_and_cve(df, tables, as_of).select(
        *findings_df.columns, "purl", *FEATURES
    )


def _with_package_and_cve(
    df: DataFrame, tables: ScannerTables, as_of: date | None
) -> DataFrame:
    """Add package and CVE features to findings already joined to their dependency and scan."""
    packages_df = select_with_join_key(tables, "packages").join(
        first_license(tables), "package_id", "left"
    )
    cves_df = cve_features(tables, as_of, "affects_version", "affects_range")
    df = join_lookup(df, packages_df, "package_id", "inner")
    df = join_lookup(df, cves_df, "cve_id", "inner", unsorted=True)
    match_type = version_match(
        col("version"), col("affects_version"), col("affects_range")
    )
    flags = {
        "is_transitive": binary_flag(col("is_transitive")),
        "is_version_affected": binary_flag(match_type != "none"),
    }
    return df.withColumns(flags)


def with_joined_findings(
    tables: ScannerTables, as_of: date | None = None
) -> ScannerTables:
    """Precompute the feature joins once, for jobs that need both labelled and open findings.

    ``training_rows`` and ``open_finding_features`` need no further shuffle on the returned tables.
    """
    if has_small_inputs(tables["dependencies"]):
        return tables
    grouped_verdicts = decided_verdicts(tables).groupBy("finding_id")
    counts_df = grouped_verdicts.agg(
        count("*").alias("n_verdicts"), F.sum(LABEL).alias("n_false_alarms")
    )
    dependencies_df = join_tables(
        select_with_join_key(tables, "dependencies"), tables, "scans"
    )
    findings_df = select_with_join_key(tables, "findings").join(
        counts_df, "finding_id", "left"
    )
    features_df = _with_package_and_cve(
        findings_df.join(dependencies_df, "dependency_id"), tables, as_of
    )
    joined_df = materialize_shuffles(
        features_df.select(*counts_df.columns, "cve_id", "purl", *FEATURES)
    )
    return tables.replace(**{_JOINED_FINDINGS_KEY.format(as_of): joined_df})


def _explode_verdicts(joined_df: DataFrame) -> DataFrame:
    """Explode each finding's verdict counts into one labelled row per verdict."""
    n_verdicts = col("n_verdicts")
    chunk_start = col("_first")
    chunk_starts = sequence(lit(1), n_verdicts, lit(_VERDICTS_PER_RUN))
    chunks_df = joined_df.filter(n_verdicts > 0).withColumn(
        "_first", explode(chunk_starts)
    )
    verdict_numbers = sequence(
        chunk_start, least(chunk_start + _VERDICTS_PER_RUN - 1, n_verdicts)
    )
    verdicts_df = chunks_df.withColumn("_number", explode(verdict_numbers))
    return verdicts_df.withColumn(
        LABEL, binary_flag(col("_number") <= col("n_false_alarms"))
    )


def finding_features(tables: ScannerTables, as_of: date | None = None) -> DataFrame:
    """Compute features for all findings, with or without a verdict."""
    return with_features(select_with_join_key(tables, "findings"), tables, as_of)


def open_finding_features(
    tables: ScannerTables, as_of: date | None = None
) -> DataFrame:
    """Compute features for findings that have no decided verdict.

    Tables precomputed by ``with_joined_findings`` produce the same rows without ``dependency_id``.
    """
    if (table_name := _JOINED_FINDINGS_KEY.format(as_of)) in tables.given:
        open_df = tables[table_name].filter(col("n_verdicts").isNull())
        return open_df.select("finding_id", "cve_id", "purl", *FEATURES)
    return with_features(open_findings(tables), tables, as_of)


def training_rows(tables: ScannerTables, as_of: date | None = None) -> DataFrame:
    """Build the training table: one row of features and a label per decided verdict."""
    if (table_name := _JOINED_FINDINGS_KEY.format(as_of)) in tables.given:
        return _explode_verdicts(tables[table_name]).select(
            "finding_id", *FEATURES, LABEL
        )
    labelled_df = join_tables(decided_verdicts(tables), tables, "findings")
    return with_features(labelled_df, tables, as_of).select(
        "finding_id", *FEATURES, LABEL
    )


def counted_training_rows(
    tables: ScannerTables, as_of: date | None = None
) -> DataFrame:
    """Build the training table with one row per finding and label, and an ``n_verdicts`` count."""
    grouped_verdicts = decided_verdicts(tables).groupBy("finding_id", LABEL)
    labelled_df = join_tables(
        grouped_verdicts.agg(count("*").alias("n_verdicts")), tables, "findings"
    )
    return with_features(labelled_df, tables, as_of).select(
        "finding_id", LABEL, *FEATURES, "n_verdicts"
    )
