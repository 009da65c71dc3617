"""Column expressions for probabilities and binary classification metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exp, greatest, lit, log, try_divide, when

# Probabilities are clipped to this minimum before taking the log, which keeps the loss finite.
MIN_PROBABILITY = 1e-16


def logistic(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))


def predict_label(probability: Column, threshold: float) -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0."""
    return (probability > threshold).cast("int")


def log_loss(label: Column, probability: Column) -> Column:
    """Compute per-row log loss: the negative natural log of the true class's probability."""
    true_class_probability = when(label == 1, probability).otherwise(1 - probability)
    return -log(greatest(true_class_probability, lit(MIN_PROBABILITY)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 where the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Compute a class's precision, recall and F1 from its confusion matrix counts."""
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
