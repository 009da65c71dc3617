"""Streaming jobs that update tables incrementally as verdicts arrive.

Verdicts can arrive months late and must still be counted, so none of these jobs sets a watermark.
"""

import operator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, try_divide

from alarmsieve.operators.batches import (
    filter_tables_to_batch,
    with_materialized_rollups,
)
from alarmsieve.operators.features import training_rows
from alarmsieve.operators.findings import get_confirmed_false_alarms
from alarmsieve.schemas import EXPORT_TYPES, to_ddl
from alarmsieve.sources.tables import ScannerTables
from alarmsieve.streaming.io import StreamJob, StreamOutput


def append_training_rows(
    verdicts: DataFrame,
    tables: ScannerTables,
    output: StreamOutput,
    as_of: date | None = None,
) -> StreamJob:
    """Append one labelled feature row for each decided verdict."""
    static_tables = with_materialized_rollups(tables)

    def build_training_rows(batch_df: DataFrame) -> DataFrame:
        return training_rows(
            filter_tables_to_batch(static_tables, "fp_labels", batch_df), as_of
        )

    return output.append_batches(verdicts, build_training_rows, to_ddl(EXPORT_TYPES))


def track_false_alarms(
    verdicts: DataFrame, tables: ScannerTables, output: StreamOutput
) -> StreamJob:
    """Upsert the count and earliest date of false alarm verdicts per package URL and CVE."""

    def get_false_alarms(batch_df: DataFrame) -> DataFrame:
        return get_confirmed_false_alarms(
            filter_tables_to_batch(tables, "fp_labels", batch_df)
        )

    aggregations = {
        "n_verdicts": (count("*"), operator.add),
        "first_marked": (F.min("labeled_at").cast("date"), least),
    }
    return output.upsert(
        verdicts.filter("is_false_positive"),
        get_false_alarms,
        ("purl", "cve_id"),
        aggregations,
    )


def track_class_counts(verdicts: DataFrame, output: StreamOutput) -> StreamJob:
    """Write daily verdict counts by class after each micro-batch. State is one row per day."""
    is_false_positive = col("is_false_positive")
    daily_counts = verdicts.groupBy(col("labeled_at").cast("date").alias("day")).agg(
        count_if(is_false_positive).alias("false_alarms"),
        count_if(~is_false_positive).alias("real_findings"),
        count_if(is_false_positive.isNull()).alias("undecided"),
    )
    false_alarm_share = try_divide(
        "false_alarms", col("false_alarms") + col("real_findings")
    )
    return output.replace(
        daily_counts.withColumn("false_alarm_share", false_alarm_share)
    )
