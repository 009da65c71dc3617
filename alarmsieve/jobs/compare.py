"""Decide whether to replace a bundle by retraining and comparing on a time-based holdout set."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, lit

from alarmsieve.jobs.evaluate import quality_report
from alarmsieve.jobs.train import fit_model, make_bundle
from alarmsieve.model.bundle import Bundle
from alarmsieve.operators.evaluation import materialize_score_aggregates
from alarmsieve.operators.features import training_rows
from alarmsieve.operators.joins import enable_skew_join
from alarmsieve.operators.scoring import PREDICTION, PROBABILITY, score
from alarmsieve.runtime import scratch_folder
from alarmsieve.schemas import LABEL
from alarmsieve.settings import TrainingSettings
from alarmsieve.sources import storage
from alarmsieve.sources.tables import ScannerTables, write_and_read
from alarmsieve.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_HELD_OUT = "held_out"


def split_by_first_verdict(tables: ScannerTables, cutoff: datetime) -> DataFrame:
    """Flag findings as ``held_out`` if their first verdict is at or after the cutoff.

    Verdicts with a null timestamp are treated as before the cutoff.
    """
    cutoff_ts = lit(cutoff.isoformat()).cast("timestamp_ntz")
    is_at_or_after_cutoff = coalesce(col("labeled_at") >= cutoff_ts, lit(False))
    verdicts_df = tables["fp_labels"].filter(col("is_false_positive").isNotNull())
    return verdicts_df.groupBy("finding_id").agg(
        bool_and(is_at_or_after_cutoff).alias(_HELD_OUT)
    )


def retrain_and_compare(
    tables: ScannerTables,
    saved_bundle: Bundle,
    cutoff: datetime,
    output_path: str,
    settings: TrainingSettings = TrainingSettings(),
    as_of: date | None = None,
) -> DataFrame:
    """Retrain, then write the new ``bundle``, both bundles' holdout ``scores`` and ``report.json``.

    The new bundle wins only with a strictly higher F1. Returns the scores with a ``winner`` column.
    """
    holdout_flags_df = enable_skew_join(split_by_first_verdict(tables, cutoff))
    flagged_df = training_rows(tables, as_of).join(holdout_flags_df, "finding_id")
    spark = flagged_df.sparkSession
    flagged_df = write_and_read(flagged_df, scratch_folder(spark, "verdicts"))
    model = fit_model(flagged_df.filter(~col(_HELD_OUT)).drop(_HELD_OUT), settings)

    with VersionedFolder(spark, output_path).new_version() as path:
        make_bundle(model).write(spark, f"{path}/bundle")
        bundles = {"saved": saved_bundle, "new": Bundle.load(spark, f"{path}/bundle")}
        scores_df = write_and_read(
            _score_with_both_bundles(flagged_df.filter(_HELD_OUT), bundles),
            f"{path}/scores",
        )
        report = {}
        for variant, bundle in bundles.items():
            score_cols = {
                name: col(f"{variant}_{name}") for name in (PROBABILITY, PREDICTION)
            }
            report[variant] = quality_report(
                materialize_score_aggregates(scores_df.withColumns(score_cols)), bundle
            )
        winner = max(bundles, key=lambda variant: report[variant]["quality"]["f1"])
        storage.write_json(spark, f"{path}/report.json", {"winner": winner, **report})
    log.info("The %s bundle wins", winner)
    return scores_df.withColumn("winner", lit(winner))


def _score_with_both_bundles(df: DataFrame, bundles: dict[str, Bundle]) -> DataFrame:
    for variant, bundle in bundles.items():
        renames = {name: f"{variant}_{name}" for name in (PROBABILITY, PREDICTION)}
        df = score(df, bundle).withColumnsRenamed(renames)
    return df.select(
        "finding_id",
        LABEL,
        "saved_probability",
        "saved_prediction",
        "new_probability",
        lit(bundles["new"].threshold).alias("new_threshold"),
        "new_prediction",
    )
