"""Joins over the scanner tables that enrich findings with context and labels.

None of these joins uses a broadcast hint. Spark broadcasts a side if it is small enough, and
otherwise splits skewed keys, such as a widely reported advisory, across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from alarmsieve.functions.advisories import binary_flag, null_to_zero, version_match
from alarmsieve.operators.joins import enable_skew_join
from alarmsieve.schemas import LABEL, SCANNER_TABLES
from alarmsieve.sources.tables import ScannerTables

# The foreign key column that references each table's id.
_JOIN_KEYS = {
    "findings": "finding_id",
    "dependencies": "dependency_id",
    "scans": "scan_id",
    "packages": "package_id",
    "cves": "cve_id",
    "licenses": "license_id",
}

# The tables that provide a finding's context, in join order.
_REFERENCED_TABLES = {
    "dependency": "dependencies",
    "scan": "scans",
    "package": "packages",
    "cve": "cves",
}


def select_with_join_key(tables: ScannerTables, table_name: str) -> DataFrame:
    """Select a table's declared columns and rename ``id`` to its join key."""
    return (
        tables[table_name]
        .select(*SCANNER_TABLES[table_name])
        .withColumnRenamed("id", _JOIN_KEYS[table_name])
    )


def join_tables(df: DataFrame, tables: ScannerTables, *table_names: str) -> DataFrame:
    """Inner join the named tables in order, dropping rows with a null or unmatched foreign key."""
    for table_name in table_names:
        df = df.join(select_with_join_key(tables, table_name), _JOIN_KEYS[table_name])
    return df


def decided_verdicts(tables: ScannerTables) -> DataFrame:
    """Return ``finding_id`` and ``label`` for every non-null verdict, keeping duplicates."""
    verdict = col("is_false_positive")
    decided_df = tables["fp_labels"].filter(verdict.isNotNull())
    return decided_df.select("finding_id", verdict.cast("int").alias(LABEL))


def open_findings(tables: ScannerTables) -> DataFrame:
    """Return the findings that have no decided verdict."""
    labelled_ids_df = decided_verdicts(tables).select("finding_id").distinct()
    return select_with_join_key(tables, "findings").join(
        labelled_ids_df, "finding_id", "left_anti"
    )


def finding_context(tables: ScannerTables) -> DataFrame:
    """Inner join each finding to its dependency, scan, package and CVE.

    Dependencies are joined to scans and packages first, so those string columns are shuffled
    once per dependency rather than once per finding.
    """
    id_columns = ["finding_id", "dependency_id", "scan_id", "package_id", "cve_id"]
    findings_df = join_tables(select_with_join_key(tables, "findings"), tables, "cves")
    dependencies_df = join_tables(
        select_with_join_key(tables, "dependencies"), tables, "scans", "packages"
    )
    return findings_df.join(dependencies_df, "dependency_id").select(
        *id_columns,
        "tool",
        "is_transitive",
        "purl",
        "ecosystem",
        "version",
        "status",
        "score"
    )


def dropped_findings(tables: ScannerTables) -> DataFrame:
    """Return orphaned findings with their first broken reference and number of lost verdicts."""
    df = select_with_join_key(tables, "findings")
    drop_reasons = []
    for reference, table_name in _REFERENCED_TABLES.items():
        df = df.join(
            select_with_join_key(tables, table_name).withColumn(reference, lit(True)),
            _JOIN_KEYS[table_name],
            "left",
        )
        details = struct(
            lit(reference).alias("broken_link"),
            col(_JOIN_KEYS[table_name]).alias("missing_id"),
        )
        drop_reasons.append(when(col(reference).isNull(), details))
    dropped_df = df.select("finding_id", coalesce(*drop_reasons).alias("cause")).dropna(
        subset="cause"
    )
    verdict_counts_df = decided_verdicts(tables).groupBy("finding_id").count()
    return dropped_df.join(verdict_counts_df, "finding_id", "left").select(
        "finding_id", "cause.*", null_to_zero(col("count")).alias("lost_verdicts")
    )


def version_matches(tables: ScannerTables) -> DataFrame:
    """Return whether and how each finding's installed version matches its advisory."""
    df = join_tables(
        select_with_join_key(tables, "findings"),
        tables,
        "dependencies",
        "packages",
        "cves",
    )
    match_type = version_match(
        col("version"), col("affects_version"), col("affects_range")
    )
    matches_df = df.select("finding_id", "version", match_type.alias("matched_by"))
    return matches_df.withColumn(
        "is_version_affected", binary_flag(col("matched_by") != "none")
    )


def attach_labels(tables: ScannerTables) -> DataFrame:
    """Return each finding once per verdict, or once if it has none.

    This left join is written as the union of an inner join and an anti join, because Spark cannot
    split a skewed key on the right side of a left join, and a finding can have many verdicts.
    """
    findings_df = select_with_join_key(tables, "findings")
    verdicts_df = tables["fp_labels"].select(
        "finding_id",
        lit(True).alias("reviewed"),
        col("is_false_positive").cast("int").alias(LABEL),
    )
    unreviewed_df = findings_df.join(
        verdicts_df.select("finding_id").distinct(), "finding_id", "left_anti"
    )
    return findings_df.join(verdicts_df, "finding_id").unionByName(
        unreviewed_df.withColumn("reviewed", lit(False)), allowMissingColumns=True
    )


def build_labelled_findings(tables: ScannerTables) -> DataFrame:
    """Enrich each decided verdict with its finding's CVE, package, scanner and transitive flag."""
    df = join_tables(
        decided_verdicts(tables), tables, "findings", "dependencies", "scans"
    )
    is_transitive = binary_flag(col("is_transitive")).alias("is_transitive")
    return df.select("finding_id", "cve_id", "package_id", "tool", is_transitive, LABEL)


def build_label_lineage(tables: ScannerTables) -> DataFrame:
    """Enrich each verdict with its CVE and package; no matching scan or CVE row is required."""
    verdicts_df = tables["fp_labels"]
    lineage_df = join_tables(
        verdicts_df, tables, "findings", "dependencies", "packages"
    )
    return lineage_df.select(*verdicts_df.columns, "cve_id", "package_id", "purl")


def get_confirmed_false_alarms(tables: ScannerTables) -> DataFrame:
    """Filter the label lineage to false positive verdicts."""
    return build_label_lineage(tables).filter("is_false_positive")


def build_false_alarm_history(tables: ScannerTables) -> DataFrame:
    """Return the distinct (package URL, CVE) pairs ever labelled as a false alarm."""
    return get_confirmed_false_alarms(tables).select("purl", "cve_id").distinct()


def flag_known_false_alarms(tables: ScannerTables) -> DataFrame:
    """Flag findings whose (package URL, CVE) pair is in the false alarm history.

    Never use this flag as a model feature: it can leak the finding's own label.
    """
    history_df = enable_skew_join(
        build_false_alarm_history(tables).withColumn("known", lit(True))
    )
    joined_df = finding_context(tables).join(history_df, ["purl", "cve_id"], "left")
    return joined_df.select(
        "finding_id",
        "purl",
        "cve_id",
        binary_flag(col("known")).alias("known_false_alarm"),
    )


def compute_false_alarm_rates(tables: ScannerTables) -> DataFrame:
    """Compute the false alarm rate and its supporting counts per scanner and ecosystem."""
    per_finding_df = (
        decided_verdicts(tables)
        .groupBy("finding_id")
        .agg(count("*").alias("verdicts"), F.sum(LABEL).alias("false_alarms"))
    )
    return (
        join_tables(per_finding_df, tables, "findings", *_REFERENCED_TABLES.values())
        .groupBy("tool", "ecosystem")
        .agg(
            F.sum("verdicts").alias("n_rows"),
            count("*").alias("n_findings"),
            F.sum("false_alarms").alias("false_alarms"),
        )
        .withColumn("false_alarm_share", col("false_alarms") / col("n_rows"))
    )
