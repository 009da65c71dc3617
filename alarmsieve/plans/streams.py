"""Queries that run a streaming job over all available input and return its output table.

Rerunning a query with the same ``output`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from alarmsieve.jobs.score import Sorted
from alarmsieve.plans.inputs import AS_OF, load_saved_bundle, load_scanner_tables
from alarmsieve.runtime import scratch_folder
from alarmsieve.streaming import scoring, verdicts
from alarmsieve.streaming.io import StreamOutput, read_stream


def _stream_output(spark: SparkSession, output_dir: str | None) -> StreamOutput:
    return StreamOutput(output_dir or scratch_folder(spark, "stream"))


def stream_score_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score CSV exports as they arrive."""
    files_df = read_stream(spark, data_dir, "csv_files")
    bundle = load_saved_bundle(spark, data_dir)
    job = scoring.score_exports(files_df, bundle, _stream_output(spark, output))
    return Sorted.of(job.result()).accepted


def stream_score_findings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score findings as the scanners report them."""
    findings_df = read_stream(spark, data_dir, "findings")
    bundle = load_saved_bundle(spark, data_dir)
    tables = load_scanner_tables(spark, data_dir)
    sink = _stream_output(spark, output)
    return scoring.score_findings(findings_df, tables, bundle, sink, AS_OF).result()


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the saved model's confusion matrix as labelled rows arrive."""
    training_df = read_stream(spark, data_dir, "training_data")
    bundle = load_saved_bundle(spark, data_dir)
    return scoring.track_confusion_matrix(
        training_df, bundle, _stream_output(spark, output)
    ).result()


def stream_training_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append rows to the training table as verdicts arrive."""
    verdicts_df = read_stream(spark, data_dir, "fp_labels")
    sink = _stream_output(spark, output)
    return verdicts.append_training_rows(
        verdicts_df, load_scanner_tables(spark, data_dir), sink, AS_OF
    ).result()


def stream_false_alarm_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the known false-alarm (package URL, CVE) pairs as verdicts arrive."""
    verdicts_df = read_stream(spark, data_dir, "fp_labels")
    sink = _stream_output(spark, output)
    return verdicts.track_false_alarms(
        verdicts_df, load_scanner_tables(spark, data_dir), sink
    ).result()


def stream_class_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update daily class counts as verdicts arrive."""
    verdicts_df = read_stream(spark, data_dir, "fp_labels")
    return verdicts.track_class_counts(
        verdicts_df, _stream_output(spark, output)
    ).result()
