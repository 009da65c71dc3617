"""Queries that explain the saved model's scores using Shapley values."""

from pyspark.sql import DataFrame, SparkSession

from alarmsieve.jobs.score import flagged_reasons
from alarmsieve.model.forest import Forest
from alarmsieve.operators import explanation
from alarmsieve.operators.scoring import encode_model_inputs
from alarmsieve.plans.inputs import (
    AS_OF,
    load_saved_bundle,
    load_scanner_tables,
    training_data,
)
from alarmsieve.runtime import scratch_folder
from alarmsieve.sources.tables import write_table


def _load_model_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Forest]:
    bundle = load_saved_bundle(spark, data_dir)
    return encode_model_inputs(training_data(spark, data_dir), bundle), bundle.forest


def _compute_contributions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Forest]:
    encoded, forest = _load_model_inputs(spark, data_dir)
    return explanation.with_contributions(encoded, forest), forest


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the log-odds of each training row."""
    return explanation.shapley_values(*_load_model_inputs(spark, data_dir))


def shapley_additivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the base value and contributions sum to the margin for every row."""
    return explanation.additivity(*_compute_contributions(spark, data_dir)).drop(
        "mean_margin"
    )


def shapley_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write features ranked by mean absolute contribution, with range and direction."""
    importance = explanation.importance(*_compute_contributions(spark, data_dir))
    return write_table(importance, output or scratch_folder(spark, "importance"))


def shapley_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate percentiles of each feature's contributions."""
    return explanation.percentiles(*_compute_contributions(spark, data_dir))


def shapley_beeswarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution distribution and the associated feature values."""
    return explanation.beeswarm(*_compute_contributions(spark, data_dir))


def approximate_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature importance from a sample sized to keep each error within 5% + 0.005."""
    return explanation.approximate_importance(*_load_model_inputs(spark, data_dir))


def explain_flagged_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three reasons for each open finding predicted to be a false alarm."""
    return flagged_reasons(
        load_scanner_tables(spark, data_dir), load_saved_bundle(spark, data_dir), AS_OF
    )
