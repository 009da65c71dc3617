"""Streaming jobs that score exports, findings and labelled rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from alarmsieve.jobs.score import OUTCOME, with_outcome
from alarmsieve.model.bundle import Bundle
from alarmsieve.operators import exports
from alarmsieve.operators.batches import (
    filter_tables_to_batch,
    with_materialized_rollups,
)
from alarmsieve.operators.evaluation import CONFUSION_CELLS
from alarmsieve.operators.features import finding_features
from alarmsieve.operators.scoring import PREDICTION, PROBABILITY, score
from alarmsieve.runtime import create_local_dataframe
from alarmsieve.schemas import LABEL, to_ddl
from alarmsieve.sources.tables import ScannerTables
from alarmsieve.streaming.io import StreamJob, StreamOutput


def score_exports(files: DataFrame, bundle: Bundle, output: StreamOutput) -> StreamJob:
    """Append scores for incoming CSV exports, partitioned by outcome to isolate unscorable rows."""
    return output.append(with_outcome(exports.score_exports(files, bundle)), OUTCOME)


def score_findings(
    findings: DataFrame,
    tables: ScannerTables,
    bundle: Bundle,
    output: StreamOutput,
    as_of: date | None = None,
) -> StreamJob:
    """Append scores for incoming findings, dropping those that lack required related records."""
    static_tables = with_materialized_rollups(tables)
    columns = {
        "finding_id": "bigint",
        "cve_id": "bigint",
        PROBABILITY: "double",
        PREDICTION: "int",
    }

    def score_batch(batch_df: DataFrame) -> DataFrame:
        features_df = finding_features(
            filter_tables_to_batch(static_tables, "findings", batch_df), as_of
        )
        return score(features_df, bundle).select(*columns)

    return output.append_batches(findings, score_batch, to_ddl(columns))


def track_confusion_matrix(
    df: DataFrame, bundle: Bundle, output: StreamOutput
) -> StreamJob:
    """Write all four cells of the cumulative confusion matrix after each micro-batch."""
    confusion_df = (
        score(bundle.encode_label(df), bundle)
        .groupBy(col(LABEL).alias("actual"), col(PREDICTION).alias("predicted"))
        .agg(count("*").alias("n_rows"), avg(PROBABILITY).alias("mean_probability"))
    )

    def fill_missing_cells(cells: DataFrame) -> DataFrame:
        default_rows = [(*cell, 0, None) for cell in CONFUSION_CELLS.values()]
        return (
            cells.union(
                create_local_dataframe(cells.sparkSession, default_rows, cells.schema)
            )
            .groupBy("actual", "predicted")
            .agg(*(F.max(name).alias(name) for name in ("n_rows", "mean_probability")))
        )

    return output.replace(confusion_df, fill_missing_cells)
