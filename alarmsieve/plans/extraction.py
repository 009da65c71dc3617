"""Queries over the scanner tables: features, lineage and source data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from alarmsieve.jobs import extract
from alarmsieve.operators import drift, features, findings
from alarmsieve.plans.inputs import AS_OF, load_scanner_tables, training_data
from alarmsieve.runtime import scratch_folder
from alarmsieve.schemas import FEATURES


def extract_training_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the features and label of each non-null verdict to CSV and return the rows."""
    output = output or scratch_folder(spark, "export")
    return extract.extract(
        load_scanner_tables(spark, data_dir), output, AS_OF, keep_rows=True
    )


def merge_new_verdicts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = date(2024, 7, 1),
) -> DataFrame:
    """Build the training table from verdicts before ``since``, then upsert the newer ones."""
    output = output or scratch_folder(spark, "training-table")
    tables = load_scanner_tables(spark, data_dir)
    is_new = coalesce(col("labeled_at") >= lit(since), lit(False))
    for batch_id, batch_filter in (
        (f"before-{since}", ~is_new),
        (f"since-{since}", is_new),
    ):
        verdicts_df = tables["fp_labels"].filter(batch_filter)
        extract.merge_verdicts(
            tables.replace(fp_labels=verdicts_df), output, batch_id, AS_OF
        )
    return extract.counted_training_table(spark, output).read()


def finding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 model features for every finding, labelled or not."""
    features_df = features.finding_features(load_scanner_tables(spark, data_dir), AS_OF)
    return features_df.select("finding_id", *FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training data and the current findings."""
    current_df = finding_features(spark, data_dir)
    return drift.feature_drift(training_data(spark, data_dir), current_df, FEATURES)


def cve_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten advisory-level features for every CVE."""
    return features.cve_features(load_scanner_tables(spark, data_dir), AS_OF)


def cve_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores and severities from all sources into one row per CVE."""
    return features.cve_score_rollup(load_scanner_tables(spark, data_dir))


def first_license(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest valid license ID for each package."""
    return features.first_license(load_scanner_tables(spark, data_dir))


def finding_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each finding to its dependency, scan, package and CVE."""
    return findings.finding_context(load_scanner_tables(spark, data_dir))


def dropped_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List findings that extraction drops for unmatched foreign keys, with their verdict counts."""
    return findings.dropped_findings(load_scanner_tables(spark, data_dir))


def version_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each finding's advisory lists the installed version."""
    return findings.version_matches(load_scanner_tables(spark, data_dir))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join findings to their verdicts, keeping one row for each unreviewed finding."""
    return findings.attach_labels(load_scanner_tables(spark, data_dir))


def label_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each verdict back to its package and CVE."""
    return findings.build_label_lineage(load_scanner_tables(spark, data_dir)).drop(
        "labeled_at"
    )


def false_alarm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct (package URL, CVE) pairs ever labelled as a false alarm."""
    return findings.build_false_alarm_history(load_scanner_tables(spark, data_dir))


def history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each finding whose (package URL, CVE) pair was ever labelled as a false alarm."""
    return findings.flag_known_false_alarms(load_scanner_tables(spark, data_dir))


def false_alarm_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the false-alarm rate by scanner and ecosystem."""
    return findings.compute_false_alarm_rates(load_scanner_tables(spark, data_dir))
