"""Queries that evaluate the saved model on labelled data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from alarmsieve.jobs import evaluate
from alarmsieve.operators import evaluation
from alarmsieve.operators.evaluation import CONFUSION_CELLS
from alarmsieve.operators.features import training_rows
from alarmsieve.operators.scoring import encode_model_inputs, score
from alarmsieve.plans.inputs import (
    AS_OF,
    load_saved_bundle,
    load_scanner_tables,
    training_data,
)
from alarmsieve.runtime import scratch_folder


def _score_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(training_data(spark, data_dir), load_saved_bundle(spark, data_dir))


def _aggregate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.aggregate_scores(_score_training_data(spark, data_dir))


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confusion counts, accuracy, precision, recall, F1 and log-loss on training data."""
    return evaluate.evaluate(
        training_data(spark, data_dir), load_saved_bundle(spark, data_dir)
    ).summary


def check_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release check on the training data, returning the result row even if it fails."""
    return evaluation.release_check(_score_training_data(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with macro and weighted averages."""
    return evaluation.classification_report(_aggregate_scores(spark, data_dir))


def confusion_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix with row, column and grand totals."""
    return evaluation.confusion_totals(_aggregate_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics for the false-alarm class at each threshold from 0.10 to 0.89."""
    return evaluation.threshold_sweep(_aggregate_scores(spark, data_dir)).drop(
        "accuracy"
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold with the highest F1 and the number of rows it flags."""
    best = evaluation.best_threshold(_aggregate_scores(spark, data_dir))
    return best.select("threshold", "f1", (col("tp") + col("fp")).alias("flagged"))


def staged_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-loss after each boosting round to show how many trees help on this data."""
    bundle = load_saved_bundle(spark, data_dir)
    encoded = encode_model_inputs(training_data(spark, data_dir), bundle)
    return evaluation.staged_log_loss(encoded, bundle.forest)


def evaluate_by_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model against the current verdicts, grouped by scanner."""
    scored = score(
        training_rows(load_scanner_tables(spark, data_dir), AS_OF),
        load_saved_bundle(spark, data_dir),
    )
    metrics = evaluation.quality(evaluation.aggregate_scores(scored, "tool"), "tool")
    return metrics.select(
        "tool", "n_rows", *CONFUSION_CELLS, "accuracy", "f1", "log_loss"
    )


def retune_threshold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retune the threshold on the current verdicts, save the bundle, and compare old and new."""
    df = training_rows(load_scanner_tables(spark, data_dir), AS_OF)
    bundle = load_saved_bundle(spark, data_dir)
    return evaluate.retune_threshold(
        df, bundle, output or scratch_folder(spark, "bundle")
    )
