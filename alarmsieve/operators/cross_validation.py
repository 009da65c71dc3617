"""Cross-validation for gradient-boosted trees. Folds are fitted concurrently as distributed jobs."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import itemgetter
from statistics import fmean, pstdev
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from alarmsieve.model.forest import MAX_NODES, merge_forests
from alarmsieve.operators.boosting import TrainingSet, content_hash, fit_trees
from alarmsieve.operators.oversampling import (
    MISSING_FILL_VALUE,
    SYNTHETIC,
    OversamplingResult,
    oversample,
)
from alarmsieve.operators.scoring import DEFAULT_THRESHOLD, PROBABILITY, with_scores
from alarmsieve.operators.splitting import FOLD, assign_folds, fold_sizes
from alarmsieve.runtime import create_local_dataframe, run_concurrently
from alarmsieve.schemas import LABEL, ROW_ID
from alarmsieve.settings import (
    DEFAULT_SEED,
    EXACT,
    Approximation,
    FixedFit,
    Search,
    TreeParams,
    require,
)

# The loss tends to plateau before rounds * learning rate reaches this value.
DEFAULT_HORIZON_SCALE = 10.0
_HORIZON_GROWTH = 4


class Fold(NamedTuple):
    """The training set and packed held-out rows of one cross-validation fold."""

    train: TrainingSet
    held_out: DataFrame
    held_out_rows: int


class EarlyStoppingResult(NamedTuple):
    """A held-out loss curve truncated by early stopping. Boosting rounds are 1-based."""

    curve: list[float]
    stopped: bool
    best_round: int
    rounds: int
    """Rounds for the final fit: ``best_round`` if boosting stopped early, otherwise all rounds."""
    loss: float


class History(NamedTuple):
    """Training and held-out log-losses, indexed by boosting round and then by fold."""

    train: list[list[float]]
    test: list[list[float]]

    def first(self, rounds: int) -> "History":
        """Return the history of the first ``rounds`` boosting rounds."""
        return History(self.train[:rounds], self.test[:rounds])

    def records(self) -> list[dict]:
        """Return one record per round with the fold losses, their mean and standard deviation."""
        return [
            {"round": round_number, "train_losses": train, "test_losses": test}
            | {"train_mean": fmean(train), "train_std": pstdev(train)}
            | {"test_mean": fmean(test), "test_std": pstdev(test)}
            for round_number, (train, test) in enumerate(zip(*self), start=1)
        ]


def history_table(
    spark: SparkSession, records: Sequence[dict], *constant_cols: Column
) -> DataFrame:
    """Convert history records to a DataFrame, inserting constant columns after ``round``."""
    schema = StructType.fromDDL(
        "round int, train_losses array<double>, test_losses array<double>, "
        "train_mean double, train_std double, test_mean double, test_std double"
    )
    history_df = create_local_dataframe(
        spark, map(itemgetter(*schema.names), records), schema
    )
    return history_df.select("round", *constant_cols, *schema.names[1:])


def make_balanced_set(
    oversampled: OversamplingResult, features: Sequence[str]
) -> TrainingSet:
    """Build a training set from oversampled rows, imputing missing values as oversampling did."""
    return TrainingSet.of(
        oversampled.rows,
        features,
        key=(SYNTHETIC, ROW_ID),
        missing_as=MISSING_FILL_VALUE,
        n_rows=sum(oversampled.sizes_after.values()),
        keys=oversampled.keys,
    )


def make_folds(
    training_set: TrainingSet, folds: int = 5, seed: int = DEFAULT_SEED
) -> list[Fold]:
    """Split a training set into folds that all share its checkpoint."""
    require(
        training_set.n_rows >= folds,
        f"{training_set.n_rows} rows cannot fill {folds} folds",
    )
    assigned = replace(
        training_set,
        rows=assign_folds(
            training_set.rows, folds, seed, key=training_set.key, keys=training_set.keys
        ),
    )
    sizes = fold_sizes(training_set.n_rows, folds)
    train_sets = assigned.without_each(
        [(col(FOLD) == fold, size) for fold, size in enumerate(sizes)]
    )
    return [
        Fold(train, train.held_out.rows, train.held_out.n_rows) for train in train_sets
    ]


def make_oversampled_folds(
    encoded_df: DataFrame,
    features: Sequence[str],
    folds: int = 5,
    seed: int = DEFAULT_SEED,
    leeway: Approximation = EXACT,
) -> list[Fold]:
    """Split rows into folds, then oversample each fold's training rows.

    Splitting first prevents leakage: a held-out row is never used as a base sample or a neighbour,
    and the held-out loss is measured on real data only.
    """
    assigned_df = assign_folds(encoded_df, folds, seed)
    n_rows = encoded_df.count()

    def build_fold(fold: int) -> Fold:
        oversampled = oversample(
            assigned_df.filter(col(FOLD) != fold), features, seed, leeway
        )
        train = make_balanced_set(oversampled, features)
        held_out_df = train.pack(assigned_df.filter(col(FOLD) == fold))
        return Fold(train, held_out_df, n_rows - sum(oversampled.sizes_before.values()))

    return run_concurrently(encoded_df.sparkSession, build_fold, range(folds))


def row_count(folds: Sequence[Fold]) -> int:
    """Return the total number of held-out rows across the folds."""
    return sum(fold.held_out_rows for fold in folds)


def rows_hash(folds: Sequence[Fold]) -> int:
    """Return a content hash of the held-out rows across the folds."""
    if (source_df := _shared_source_df(folds)) is not None:
        return content_hash(source_df)
    return content_hash(reduce(DataFrame.union, (fold.held_out for fold in folds)))


def _shared_source_df(folds: Sequence[Fold]) -> DataFrame | None:
    """Return the folds' shared source DataFrame if their held-out rows cover it, else None."""
    splits = [fold.train.held_out for fold in folds]
    same_source = all(split and split.whole is splits[0].whole for split in splits)
    covers_source = row_count(folds) == folds[0].train.n_rows + folds[0].held_out_rows
    return splits[0].whole if same_source and covers_source else None


def get_spark_session(folds: Sequence[Fold]) -> SparkSession:
    """Return the SparkSession that the folds belong to."""
    return folds[0].held_out.sparkSession


def out_of_fold_scores(
    folds: Sequence[Fold], fit: FixedFit, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict each row's ``probability`` with the model that was fitted without its fold."""
    spark = get_spark_session(folds)
    train = folds[0].train
    source_df = _shared_source_df(folds)
    models = run_concurrently(
        spark, lambda fold: fit_trees(fold.train, fit, seed), folds
    )
    if train.blocked and source_df is not None:
        sorted_models = sorted(models, key=lambda model: model.data.held_out.number)
        forests = [model.to_forest() for model in sorted_models]
        # Merge the forests to score all rows in a single scan instead of one scan per fold.
        if sum(len(forest.nodes) + len(forest) for forest in forests) <= MAX_NODES:
            scored_df = with_scores(
                train.unpack(source_df), merge_forests(FOLD, forests), DEFAULT_THRESHOLD
            )
            return scored_df.select(*train.key, LABEL, FOLD, PROBABILITY)
    scored_dfs = (
        model.with_probability(fold.held_out) for model, fold in zip(models, folds)
    )
    return reduce(DataFrame.union, scored_dfs)


def cross_validate(
    folds: Sequence[Fold], fit: FixedFit, seed: int = DEFAULT_SEED
) -> History:
    """Fit every fold and record its training and held-out log-loss per boosting round."""

    def evaluate_fold(fold: Fold) -> tuple[list[float], list[float]]:
        model = fit_trees(fold.train, fit, seed)
        return model.losses(fold.train.rows), model.losses(fold.held_out)

    train_test_curves = zip(
        *run_concurrently(get_spark_session(folds), evaluate_fold, folds)
    )
    return History(*(list(map(list, zip(*curves))) for curves in train_test_curves))


def loss_curves(
    folds: Sequence[Fold], fit: FixedFit, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each fold's training and held-out log-loss per round, with their mean and stddev."""
    n_rows = lit(row_count(folds)).cast("bigint").alias("n_rows")
    return history_table(
        get_spark_session(folds), cross_validate(folds, fit, seed).records(), n_rows
    )


def fold_report(
    folds: Sequence[Fold], fit: FixedFit, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each fold's real and synthetic row counts and final held-out log-loss."""

    def summarize_fold(fold_index: int) -> tuple:
        train, held_out_df, held_out_rows = folds[fold_index]
        n_positives = held_out_df.filter(col(LABEL) == 1).count()
        n_real = row_count(folds) - held_out_rows
        loss = fit_trees(train, fit, seed).losses(held_out_df)[-1]
        return (
            fold_index,
            held_out_rows,
            n_positives,
            n_real,
            train.n_rows - n_real,
            loss,
        )

    schema = (
        "fold int, held_out_rows bigint, held_out_positives bigint, train_rows bigint, "
        "synthetic_rows bigint, log_loss double"
    )
    spark = get_spark_session(folds)
    return create_local_dataframe(
        spark, run_concurrently(spark, summarize_fold, range(len(folds))), schema
    )


def apply_early_stopping(curve: Sequence[float], patience: int) -> EarlyStoppingResult:
    """Truncate a loss curve after ``patience`` consecutive rounds without strict improvement."""
    best = 0
    for index, loss in enumerate(curve):
        if loss < curve[best]:
            best = index
        elif index - best >= patience:
            return EarlyStoppingResult(
                list(curve[: index + 1]), True, best + 1, best + 1, curve[best]
            )
    return EarlyStoppingResult(list(curve), False, best + 1, len(curve), curve[best])


def boost_with_early_stopping(
    folds: Sequence[Fold],
    params: TreeParams,
    search: Search,
    seed: int = DEFAULT_SEED,
    horizon_scale: float = DEFAULT_HORIZON_SCALE,
) -> tuple[EarlyStoppingResult, History]:
    """Boost until the mean held-out loss stops improving. All folds stop at the same round.

    MLlib cannot resume training, so the folds are fitted up to a horizon of
    ``horizon_scale / learning_rate`` rounds plus the patience. If early stopping has not triggered
    by then, they are refitted with a much longer horizon, which reproduces the same initial trees.
    The horizon affects only the cost, never the result, and the total number of rounds across
    attempts stays below 5/3 of ``max_rounds``.
    """
    horizon = math.ceil(horizon_scale / params.learning_rate) + search.patience
    while True:
        if 2 * horizon >= search.max_rounds:
            horizon = search.max_rounds
        history = cross_validate(folds, FixedFit(horizon, params), seed)
        result = apply_early_stopping(list(map(fmean, history.test)), search.patience)
        if result.stopped or horizon == search.max_rounds:
            return result, history.first(len(result.curve))
        horizon *= _HORIZON_GROWTH
