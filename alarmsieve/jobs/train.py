"""Training: encode, split, oversample, tune, fit, choose a threshold, save and report."""

import logging
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from alarmsieve.functions.columns import named
from alarmsieve.jobs.evaluate import (
    quality_report,
    write_confusion_totals,
    write_importance,
)
from alarmsieve.jobs.explain import write_beeswarm
from alarmsieve.model.bundle import DEFAULT_MODEL_NAME, Bundle, check_model_name
from alarmsieve.operators import evaluation
from alarmsieve.operators.boosting import BoostedTrees, TrainingSet, fit_trees
from alarmsieve.operators.cross_validation import (
    make_balanced_set,
    make_folds,
    make_oversampled_folds,
)
from alarmsieve.operators.encoding import Dataset, feature_columns, prepare_dataset
from alarmsieve.operators.numbering import require_unique_ids, with_row_ids
from alarmsieve.operators.oversampling import (
    MISSING_FILL_VALUE,
    LINEAGE_COLUMNS,
    SYNTHETIC,
    fill_missing_features,
    oversample,
)
from alarmsieve.operators.scoring import (
    DEFAULT_THRESHOLD,
    MARGIN,
    PREDICTION,
    PROBABILITY,
    score,
    with_scores,
)
from alarmsieve.operators.splitting import FOLD, SPLIT, TEST, TRAIN, stratified_split
from alarmsieve.operators.tuning import Trial, best_trial, tune
from alarmsieve.runtime import create_local_dataframe, scratch_folder
from alarmsieve.schemas import LABEL, ROW_ID
from alarmsieve.settings import FixedFit, TrainingSettings, require
from alarmsieve.sources import storage
from alarmsieve.sources.tables import write_and_read
from alarmsieve.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

VALIDATION = "validation"

# Columns added during training; features cannot use these names.
_RESERVED_COLUMNS = (
    SPLIT,
    FOLD,
    SYNTHETIC,
    *LINEAGE_COLUMNS,
    MARGIN,
    PROBABILITY,
    PREDICTION,
)


@dataclass(frozen=True)
class SplitData:
    """A labelled table with ``row_id`` and ``split`` columns, in raw and encoded form."""

    raw: DataFrame
    dataset: Dataset

    def encoded(self, split: str) -> DataFrame:
        """Return the encoded rows of one split."""
        return self.dataset.rows.filter(col(SPLIT) == split)


@dataclass(frozen=True)
class FittedModel:
    """Boosted trees fitted on a table's training split."""

    data: SplitData
    settings: TrainingSettings
    trees: BoostedTrees
    fit: FixedFit
    class_sizes: dict[str, dict]
    """Class counts for the full table and, if oversampled, the training split before and after."""
    trials: list[Trial]
    """Hyperparameter search trials; empty if the hyperparameters were fixed."""

    def search_report(self) -> dict[str, Any] | None:
        """Summarise the hyperparameter search: each trial's loss and the best trial's history."""
        if not self.trials:
            return None
        best = best_trial(self.trials)
        return {
            "trial": best.number,
            "n_rows": best.conditions["n_rows"],
            **asdict(best.params),
            "rounds": best.rounds,
            "trial_losses": [trial.loss for trial in self.trials],
            "history": best.history.first(best.rounds).records(),
        }

    def learning_curve(self) -> DataFrame:
        """Return the log loss on the training and test sets after each boosting round."""
        train_set = self.trees.data
        test_df = train_set.pack(self.data.encoded(TEST))
        eval_sets = (
            (TRAIN, train_set.rows, train_set.n_rows),
            (VALIDATION, test_df, test_df.count()),
        )
        rows = [
            (split, round_number, n_rows, loss)
            for split, packed_df, n_rows in eval_sets
            for round_number, loss in enumerate(self.trees.losses(packed_df), start=1)
        ]
        schema = "split string, round int, n_rows bigint, log_loss double"
        return create_local_dataframe(test_df.sparkSession, rows, schema)


@dataclass(frozen=True)
class TrainingRun:
    """Outputs of the training job."""

    model: FittedModel
    bundle: Bundle
    """The bundle, reloaded from its saved files."""
    scores: DataFrame
    """Every input row's keys, label and split, with its score from the reloaded bundle."""
    report: dict[str, Any]


def ensure_row_id(df: DataFrame) -> DataFrame:
    """Validate a table's columns for training, and add a unique ``row_id`` if it is missing."""
    require(LABEL in df.columns, f"the rows have no column named {LABEL}")
    features = feature_columns(df)
    require(bool(features), "the rows have no features")
    conflicts = [name for name in features if name.lower() in _RESERVED_COLUMNS]
    require(
        not conflicts,
        f"rename the features {conflicts}: training adds columns of those names",
    )
    if ROW_ID not in df.columns:
        return write_and_read(
            with_row_ids(df, ROW_ID), scratch_folder(df.sparkSession, "rows")
        )
    require_unique_ids(df, ROW_ID)
    return df


def split_and_encode(df: DataFrame, settings: TrainingSettings) -> SplitData:
    """Split and encode any table that has a binary ``label`` column."""
    df = ensure_row_id(df)
    columns = [*map(named, df.columns), SPLIT]
    split_df = stratified_split(df, settings.test_share, settings.seed).select(*columns)
    if settings.validation_share:
        split_df = _with_validation_rows(split_df, settings).select(*columns)
    dataset = prepare_dataset(split_df, feature_columns(df))
    dataset.require_two_classes()
    return SplitData(split_df, dataset)


def _with_validation_rows(split_df: DataFrame, settings: TrainingSettings) -> DataFrame:
    is_test = col(SPLIT) == TEST
    resplit_df = stratified_split(
        split_df.filter(~is_test), settings.validation_share, settings.seed + 1
    )
    train_val_df = resplit_df.withColumn(
        SPLIT, when(is_test, VALIDATION).otherwise(TRAIN)
    )
    return split_df.filter(is_test).unionByName(train_val_df, allowMissingColumns=True)


def fit_model(
    df: DataFrame, settings: TrainingSettings, trials: str | None = None
) -> FittedModel:
    """Fit trees on the training split. Search trials are saved to ``trials``, if given."""
    data = split_and_encode(df, settings)
    features = data.dataset.features
    train_df = data.encoded(TRAIN)
    class_sizes = {"all_rows": dict(enumerate(data.dataset.class_sizes.values()))}
    if settings.oversample:
        oversampled = oversample(train_df, features, settings.seed, settings.neighbours)
        class_sizes["before_oversampling"] = oversampled.sizes_before
        class_sizes["after_oversampling"] = oversampled.sizes_after
        train_set = make_balanced_set(oversampled, features)
    else:
        train_set = TrainingSet.of(train_df, features, keys=train_df.select(ROW_ID))
    trial_results = _search_hyperparameters(train_df, train_set, settings, trials)
    fit = best_trial(trial_results).final_fit if trial_results else settings.fit
    log.info("Fitting %s", fit.as_config())
    trees = fit_trees(train_set, fit, settings.seed)
    return FittedModel(data, settings, trees, fit, class_sizes, trial_results)


def _search_hyperparameters(
    train_df: DataFrame,
    train_set: TrainingSet,
    settings: TrainingSettings,
    trials: str | None,
) -> list[Trial]:
    if isinstance(settings.fit, FixedFit):
        return []
    search, seed = settings.fit, settings.seed
    if settings.oversample and settings.oversample_within_folds:
        neighbours = settings.neighbours
        folds = make_oversampled_folds(
            train_df, train_set.features, search.folds, seed, neighbours
        )
    else:
        folds = make_folds(train_set, search.folds, seed)
    return tune(folds, search, seed, trials)


def make_bundle(model: FittedModel, name: str = DEFAULT_MODEL_NAME) -> Bundle:
    """Export the trees as a bundle, with the threshold that maximises F1 on holdout data."""
    forest = model.trees.to_forest()
    dataset = model.data.dataset
    settings = model.settings
    holdout_df = model.data.encoded(VALIDATION if settings.validation_share else TEST)
    score_aggregates = evaluation.aggregate_scores(
        with_scores(holdout_df, forest, DEFAULT_THRESHOLD)
    )
    best = evaluation.best_threshold(score_aggregates).first()
    log.info("Threshold %.2f has the best F1, %.4f", best.threshold, best.f1)
    config = model.fit.as_config() | {
        "seed": settings.seed,
        "classes": list(dataset.class_sizes),
    }
    return Bundle(forest, dataset.categories, best.threshold, config, name)


def train(
    df: DataFrame,
    output_path: str,
    settings: TrainingSettings = TrainingSettings(),
    *,
    model_name: str = DEFAULT_MODEL_NAME,
    trials: str | None = None,
    confusion_output: str | None = None,
    importance_output: str | None = None,
    beeswarm_output: str | None = None,
) -> TrainingRun:
    """Train a classifier and replace the bundle in ``output_path``.

    Also writes ``scores``, a table of all input rows, and ``report.json``, with the class counts,
    search results, hyperparameters, learning curve and test metrics.
    """
    check_model_name(model_name)
    spark = df.sparkSession
    model = fit_model(df, settings, trials)
    with VersionedFolder(spark, output_path).new_version() as path:
        make_bundle(model, model_name).write(spark, path)
        bundle = Bundle.load(spark, path)
        scored_df = score(model.data.raw, bundle).drop(*bundle.features, MARGIN)
        scored_df = scored_df.withColumn("threshold", lit(bundle.threshold))
        saved_scores_df = write_and_read(scored_df, f"{path}/scores")
        test_scores_df = bundle.encode_label(saved_scores_df.filter(col(SPLIT) == TEST))
        score_aggregates = evaluation.materialize_score_aggregates(test_scores_df)
        report = {
            "class_sizes": model.class_sizes,
            "search": model.search_report(),
            "fit": model.fit.as_config(),
            "learning_curve": [
                row.asDict() for row in model.learning_curve().collect()
            ],
            **quality_report(score_aggregates, bundle),
        }
        storage.write_json(spark, f"{path}/report.json", report)
    if confusion_output:
        write_confusion_totals(score_aggregates, confusion_output)
    if importance_output:
        write_importance(model.data.encoded(TEST), bundle.forest, importance_output)
    if beeswarm_output:
        write_beeswarm(model.data.encoded(TEST), bundle.forest, beeswarm_output)
    return TrainingRun(model, bundle, saved_scores_df, report)


def write_balanced_sets(
    df: DataFrame, output_path: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Write an oversampled ``train`` table, a ``test`` table and category mappings for any model.

    Both tables have ``row_id``, ``label`` and the features, with missing numeric values imputed as
    recorded in ``missing_values.json``. Row ids are hashed to avoid leakage. A separate ``lineage``
    table lists the synthetic rows and their parent rows.

    Returns original and synthetic row counts per split and label, computed from the written tables.
    """
    spark = df.sparkSession
    data = split_and_encode(df, settings)
    features = data.dataset.features
    oversampled = oversample(
        data.encoded(TRAIN), features, settings.seed, settings.neighbours
    )
    imputed_test_df = fill_missing_features(data.encoded(TEST), features).withColumn(
        ROW_ID, _hashed_id(ROW_ID)
    )
    hashed_ids = {name: _hashed_id(name) for name in ("base_id", "neighbour_id")}
    hashed_ids[ROW_ID] = _hashed_id(ROW_ID, col(SYNTHETIC))
    balanced_df = write_and_read(
        oversampled.rows.withColumns(hashed_ids), scratch_folder(spark, "balanced")
    )
    with VersionedFolder(spark, output_path).new_version() as path:
        data.dataset.categories.write(spark, path)
        storage.write_json(
            spark, f"{path}/missing_values.json", {"filled_with": MISSING_FILL_VALUE}
        )
        train_df = write_and_read(
            balanced_df.select(*map(named, imputed_test_df.columns)), f"{path}/{TRAIN}"
        )
        test_df = write_and_read(imputed_test_df, f"{path}/{TEST}")
        synthetic_df = balanced_df.filter(SYNTHETIC).select(
            ROW_ID, LABEL, *LINEAGE_COLUMNS
        )
        lineage_df = write_and_read(synthetic_df, f"{path}/lineage")
    test_counts_df = _row_counts(test_df, lineage_df.limit(0), TEST)
    return _row_counts(train_df, lineage_df, TRAIN).union(test_counts_df)


def _hashed_id(id_col: str, is_synthetic: Column | bool = False) -> Column:
    return xxhash64(lit(is_synthetic), col(id_col).cast("bigint"))


def _row_counts(df: DataFrame, lineage_df: DataFrame, split: str) -> DataFrame:
    """Count original and synthetic rows for both labels, including a label with no rows."""

    def count_label_rows(label: int) -> Column:
        n_total = count_if((col(LABEL) == label) & ~col("listed"))
        n_synthetic = count_if((col(LABEL) == label) & col("listed"))
        return struct(
            lit(label).alias(LABEL),
            (n_total - n_synthetic).alias("original_rows"),
            n_synthetic.alias("synthetic_rows"),
            n_total.alias("n_rows"),
        )

    combined_df = df.selectExpr(LABEL, "false AS listed").union(
        lineage_df.selectExpr(LABEL, "true")
    )
    counts_df = combined_df.agg(
        array(count_label_rows(0), count_label_rows(1)).alias("counts")
    )
    return counts_df.select(lit(split).alias(SPLIT), inline("counts"))
