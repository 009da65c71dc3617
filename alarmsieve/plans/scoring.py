"""Queries that load the saved model and score rows with it."""

from pyspark.sql import DataFrame, SparkSession

from alarmsieve.jobs import score as jobs
from alarmsieve.model.bundle import (
    DEFAULT_MODEL_NAME,
    describe_bundle_table,
    read_trees,
    save_bundle_table,
)
from alarmsieve.operators.scoring import MARGIN, PREDICTION, PROBABILITY, score
from alarmsieve.operators.splitting import take_first_rows, sample_rows
from alarmsieve.plans.inputs import (
    AS_OF,
    load_saved_bundle,
    load_scanner_tables,
    training_data,
)
from alarmsieve.runtime import scratch_folder
from alarmsieve.schemas import LABEL, ROW_ID
from alarmsieve.settings import DEFAULT_SEED
from alarmsieve.sources.tables import read_table


def load_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved model's ordered features, category codes and decision threshold."""
    return describe_bundle_table(read_table(spark, data_dir, "saved_model"))


def save_bundle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Save the model bundle to a directory and return the tree nodes read back from it."""
    output = output or scratch_folder(spark, "bundle")
    save_bundle_table(read_table(spark, data_dir, "saved_model"), output, model_name)
    return read_trees(spark, output)


def score_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a false-alarm probability and prediction for every training row."""
    training_df = training_data(spark, data_dir)
    bundle = load_saved_bundle(spark, data_dir)
    return jobs.score_rows(
        training_df, bundle, output or scratch_folder(spark, "scores")
    )


def score_open_findings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score unlabelled findings and write the results."""
    tables = load_scanner_tables(spark, data_dir)
    bundle = load_saved_bundle(spark, data_dir)
    output = output or scratch_folder(spark, "scores")
    return jobs.score_open_findings(tables, bundle, output, AS_OF)


def predict_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw margin (false-alarm log-odds) for every training row."""
    scored_df = score(
        training_data(spark, data_dir), load_saved_bundle(spark, data_dir)
    )
    return scored_df.select(ROW_ID, MARGIN)


def score_first_rows(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Score the first ``size`` training rows with the saved model."""
    scored_df = score(
        take_first_rows(training_data(spark, data_dir), size),
        load_saved_bundle(spark, data_dir),
    )
    return scored_df.select("position", ROW_ID, LABEL, PROBABILITY, PREDICTION)


def score_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score a reproducible random sample of the training data with the saved model."""
    sample_df = sample_rows(training_data(spark, data_dir), size, seed)
    scored_df = score(sample_df, load_saved_bundle(spark, data_dir))
    return scored_df.select("draw", ROW_ID, LABEL, PROBABILITY, PREDICTION)
