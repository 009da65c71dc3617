"""Evaluation metrics and decision threshold selection for scored rows.

A single pass aggregates the scores to at most 324 rows, from which the reports are derived.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    nanvl,
    raise_error,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from alarmsieve.functions.metrics import (
    MIN_PROBABILITY,
    log_loss,
    precision_recall_f1,
    safe_divide,
)
from alarmsieve.model.forest import Forest, feature_matrix
from alarmsieve.operators.scoring import PREDICTION, PROBABILITY, feature_values
from alarmsieve.runtime import materialize_bounded, create_local_dataframe
from alarmsieve.schemas import LABEL

# Candidate threshold range in percent, and the fallback used when none detects a false alarm.
LOWEST_PERCENT = 10
HIGHEST_PERCENT = 89
FALLBACK_PERCENT = 50

# A mean probability outside these bounds indicates a model that predicts only one class.
PLAUSIBLE_MEAN_RANGE = (0.01, 0.99)

# The (label, prediction) pair for each cell of the confusion matrix.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

_MAX_AGGREGATE_ROWS = len(CONFUSION_CELLS) * (HIGHEST_PERCENT - LOWEST_PERCENT + 2)


def aggregate_scores(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows and sum their loss by label, prediction and the highest threshold they exceed."""
    probability = col(PROBABILITY)
    nearest_percent = rint(probability * 100).cast("int")
    exceeded_percent = nearest_percent - (probability <= nearest_percent / 100).cast(
        "int"
    )
    bucket = greatest(
        least(exceeded_percent, lit(HIGHEST_PERCENT)), lit(LOWEST_PERCENT - 1)
    )
    label_error = raise_error("only rows with the label 0 or 1 can be evaluated")
    label = when(col(LABEL).isin(0, 1), col(LABEL).cast("int")).otherwise(label_error)
    return scored_df.groupBy(
        *group_cols, label.alias(LABEL), PREDICTION, bucket.alias("exceeded")
    ).agg(
        count("*").alias("n_rows"),
        F.sum(log_loss(col(LABEL), probability)).alias("loss"),
    )


def materialize_score_aggregates(scored_df: DataFrame) -> DataFrame:
    """Materialize the score aggregates so that several reports can share one scan."""
    return materialize_bounded(aggregate_scores(scored_df), _MAX_AGGREGATE_ROWS)


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("n_rows"))), lit(0))


def _confusion_counts(prediction: Column) -> list[Column]:
    return [
        _count_rows_where((col(LABEL) == actual) & (prediction == predicted)).alias(
            name
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def _with_metrics(counts_df: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    accuracy = safe_divide(tp + tn, tp + fp + fn + tn)
    return counts_df.withColumns(
        {"accuracy": accuracy, **precision_recall_f1(tp, fp, fn)}
    )


def quality(aggregates_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the confusion counts, accuracy, precision, recall, F1 and log-loss of each group."""
    totals_df = aggregates_df.groupBy(*group_cols).agg(
        _count_rows_where(lit(True)).alias("n_rows"),
        *_confusion_counts(col(PREDICTION)),
        F.sum("loss").alias("loss"),
    )
    return (
        _with_metrics(totals_df)
        .withColumn("log_loss", try_divide("loss", "n_rows"))
        .drop("loss")
    )


def classification_report(aggregates_df: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support for each observed class, and their averages."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)

    def class_metrics(
        name: str, true_pos: Column, false_pos: Column, false_neg: Column
    ) -> Column:
        metrics = precision_recall_f1(true_pos, false_pos, false_neg)
        return struct(
            lit(name).alias("class"),
            *(metric.alias(metric_name) for metric_name, metric in metrics.items()),
            (true_pos + false_neg).alias("support"),
            (true_pos + false_neg + false_pos > 0).cast("int").alias("occurs"),
        )

    def weighted_mean(metric: str) -> Column:
        return safe_divide(F.sum(col(metric) * col("weight")), F.sum("weight")).alias(
            metric
        )

    # Each class contributes to its own report row and to both averages, with a weight for each.
    row_names = array("class", lit("macro avg"), lit("weighted avg"))
    weights = map_from_arrays(row_names, array("occurs", "occurs", "support"))
    return (
        aggregates_df.agg(*_confusion_counts(col(PREDICTION)))
        .select(
            inline(
                array(class_metrics("0", tn, fn, fp), class_metrics("1", tp, fp, fn))
            )
        )
        .select("*", explode(weights).alias("line", "weight"))
        .filter("occurs = 1 OR line != class")
        .groupBy("line")
        .agg(
            *map(weighted_mean, ("precision", "recall", "f1")),
            F.sum("support").alias("support"),
        )
    )


def confusion_totals(aggregates_df: DataFrame) -> DataFrame:
    """Return the confusion matrix and its marginal totals as nine rows, including zero counts."""
    class_groups = {"0": [0], "1": [1], "total": [0, 1]}
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            _count_rows_where(
                col(LABEL).isin(labels) & col(PREDICTION).isin(predictions)
            ).alias("n_rows"),
        )
        for actual, labels in class_groups.items()
        for predicted, predictions in class_groups.items()
    ]
    return aggregates_df.agg(array(*cells).alias("cells")).select(inline("cells"))


def threshold_sweep(aggregates_df: DataFrame) -> DataFrame:
    """Return the confusion counts and metrics at each of the 80 candidate thresholds."""
    counts_df = aggregates_df.select(LABEL, "exceeded", "n_rows")
    # A zero-count row keeps every threshold in the result when the input is empty.
    zero_count_df = create_local_dataframe(
        aggregates_df.sparkSession, [(0, 0, 0)], "label int, exceeded int, n_rows long"
    )
    percents = sequence(lit(LOWEST_PERCENT), lit(HIGHEST_PERCENT))
    return _with_metrics(
        counts_df.union(zero_count_df)
        .withColumn("percent", explode(percents))
        .groupBy("percent", (col("percent") / 100).alias("threshold"))
        .agg(*_confusion_counts((col("exceeded") >= col("percent")).cast("int")))
    )


def best_threshold(aggregates_df: DataFrame) -> DataFrame:
    """Return the sweep row for the lowest threshold that maximizes F1, or 0.5 if every F1 is 0."""
    is_candidate = (col("f1") > 0) | (col("percent") == FALLBACK_PERCENT)
    return (
        threshold_sweep(aggregates_df)
        .filter(is_candidate)
        .orderBy(desc("f1"), "percent")
        .limit(1)
    )


def release_check(scored_df: DataFrame) -> DataFrame:
    """Return a one-row report of whether all scores are valid and their mean is plausible."""
    probability = nanvl(PROBABILITY, lit(None))
    stats_df = scored_df.agg(
        count("*").alias("input_rows"),
        count(probability).alias("scored_rows"),
        F.min(probability).alias("min_probability"),
        F.max(probability).alias("max_probability"),
        avg(probability).alias("mean_probability"),
        count_if(~probability.between(0, 1)).alias("out_of_range"),
        count_if(col(PREDICTION) == 1).alias("flagged"),
        count_if(col(PREDICTION) == 0).alias("cleared"),
    )
    lower_bound, upper_bound = PLAUSIBLE_MEAN_RANGE
    passed = (
        (col("scored_rows") == col("input_rows"))
        & (col("out_of_range") == 0)
        & (col("flagged") + col("cleared") == col("input_rows"))
        & (col("mean_probability") > lower_bound)
        & (col("mean_probability") < upper_bound)
    )
    return stats_df.withColumn("passed", coalesce(passed, lit(False)))


def staged_log_loss(encoded_df: DataFrame, forest: Forest) -> DataFrame:
    """Return the log-loss after each boosting round.

    Each Arrow batch is pre-aggregated to one row per tree within its task.
    """

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = feature_matrix(batch.columns)
            is_positive = columns[0] == 1
            margins = 0.0
            losses = []
            for leaf_values in forest.leaf_values(columns[1:]):
                margins = margins + leaf_values
                with np.errstate(over="ignore"):
                    probability = 1 / (1 + np.exp(-margins))
                true_class_probability = np.where(
                    is_positive, probability, 1 - probability
                )
                losses.append(
                    -np.log(true_class_probability.clip(min=MIN_PROBABILITY)).sum()
                )
            rounds = np.arange(1, len(forest) + 1, dtype=np.int32)
            row_counts = np.full(len(forest), len(batch))
            yield pa.record_batch(
                {"round": rounds, "n_rows": row_counts, "loss": losses}
            )

    return (
        encoded_df.select(col(LABEL).cast("double"), *feature_values(forest))
        .mapInArrow(sum_losses, "round int, n_rows bigint, loss double")
        .groupBy("round")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("loss") / F.sum("n_rows")).alias("log_loss"),
        )
    )
