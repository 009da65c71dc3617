"""Tests that block-based histogram boosting for large training sets produces the same trees as MLlib."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col

from alarmsieve.operators import binning, boosting, cross_validation, histogram_boosting
from alarmsieve.operators.boosting import TrainingSet, fit_trees
from alarmsieve.settings import FixedFit, TreeParams
from tests.helpers import assert_same_rows, with_read_counter, log_loss

FEATURES = ["fine", "coarse", "gappy", "constant"]


def make_noisy_rows(spark, n_rows):
    """Generate rows with a noisy label based on high-cardinality, low-cardinality and nullable features."""
    features_df = spark.range(n_rows).selectExpr(
        "id AS row_id",
        "pmod(hash(id, 1), 5000) / 50 - 20 AS fine",
        "pmod(hash(id, 2), 7) AS coarse",
        "nullif(pmod(hash(id, 3), 9), 4) AS gappy",
        "0 AS constant",
    )
    label_expr = "int(pmod(hash(row_id, 4), 200) < fine + 8 * coarse + 6 * nvl(gappy, 10)) AS label"
    return features_df.selectExpr("*", label_expr)


@pytest.fixture
def blocked(monkeypatch):
    """Return a factory for training sets that use block-based boosting regardless of row count."""

    def make_training_set(df):
        with monkeypatch.context() as patch:
            patch.setattr(boosting, "_MIN_BLOCKED_ROWS", 0)
            return TrainingSet.of(df, FEATURES)

    return make_training_set


def test_large_dataset_trains_on_all_rows_without_mllib_fit(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("fitted row by row")
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    data = TrainingSet.of(make_noisy_rows(spark, 300_000), FEATURES)
    forest = fit_trees(data, FixedFit(2, TreeParams(max_depth=2))).to_forest()
    assert (
        forest.cover[forest.roots].tolist() == [300_000] * 2 and len(forest.nodes) == 14
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize(
    ("n_rows", "fit"),
    [
        (90_000, FixedFit(2, TreeParams(max_depth=4))),
        (4000, FixedFit(2, TreeParams(max_depth=5, gamma=3.0, min_child_weight=10))),
        (4000, FixedFit(12, TreeParams(max_depth=1))),
        (4000, FixedFit(2, TreeParams(gamma=1e6))),
    ],
)
def test_histogram_boosting_matches_mllib_trees(spark, blocked, n_rows, fit):
    df = make_noisy_rows(spark, n_rows)
    model = fit_trees(blocked(df), fit)
    mllib_model = fit_trees(TrainingSet.of(df, FEATURES), fit)
    forests = model.to_forest(), mllib_model.to_forest()
    # Missing values can be routed to either child, so equivalent trees may be mirrored.
    nodes, mllib_nodes = (
        sorted(zip(forest.feature, forest.cover)) for forest in forests
    )
    assert nodes == mllib_nodes
    np.testing.assert_array_equal(
        *(np.sort(forest.threshold[forest.feature == 0]) for forest in forests)
    )
    feature_matrix = df.select(FEATURES).toPandas().to_numpy(float).T
    np.testing.assert_allclose(
        *(list(forest.leaf_values(feature_matrix)) for forest in forests), atol=1e-9
    )
    assert model.losses(model.data.rows) == pytest.approx(
        mllib_model.losses(mllib_model.data.rows), abs=1e-9
    )


def test_subsampled_trees_are_independent_of_task_count_block_size_and_shuffles(
    spark, blocked, monkeypatch, configure
):
    data = blocked(make_noisy_rows(spark, 4000))
    fit = FixedFit(2, TreeParams(max_depth=3, subsample=0.5, colsample_bytree=0.6))
    forest = fit_trees(data, fit).to_forest()
    first_cover, second_cover = forest.cover[forest.roots]
    assert first_cover != second_cover and (first_cover, second_cover) == pytest.approx(
        (2000, 2000), abs=150
    )
    monkeypatch.setattr(binning, "_MIN_TASKS", 1)
    monkeypatch.setattr(histogram_boosting, "_MAX_COLLECTED_CELLS", 0)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "77"})
    assert_same_rows(fit_trees(data, fit).to_forest().nodes, forest.nodes)


@pytest.mark.parametrize("max_depth", [3, 30])
def test_blocked_dataset_is_scored_at_any_tree_depth(spark, blocked, max_depth):
    data = blocked(make_noisy_rows(spark, 400))
    model = fit_trees(
        data, FixedFit(1, TreeParams(max_depth=max_depth, min_child_weight=10))
    )
    scores = model.with_probability(data.rows).toPandas()
    assert list(scores) == ["row_id", "label", "probability"] and len(scores) == 400
    assert model.losses(data.rows) == pytest.approx(
        [log_loss(scores.label, scores.probability)]
    )


def test_low_cardinality_features_share_a_byte_and_keep_separate_histograms():
    bin_counts = [2, 100, 1, 258, 5, 17, 256]
    bins = [
        np.random.default_rng(n_bins).integers(n_bins, size=5000)
        for n_bins in bin_counts
    ]
    packing = binning.FeaturePacking([np.arange(n_bins - 1) for n_bins in bin_counts])
    columns = packing.pack(bins)
    assert [column.itemsize for column in columns] == [2, 1, 1, 1]
    packed_counts = [
        np.bincount(column, minlength=n_codes)
        for column, n_codes in zip(columns, packing.codes)
    ]
    for feature_bins, n_bins, histogram in zip(
        bins, bin_counts, packing.histograms(packed_counts), strict=True
    ):
        np.testing.assert_array_equal(
            histogram, [np.bincount(feature_bins, minlength=n_bins)]
        )


def test_deep_tree_routes_rows_to_correct_leaves(spark, blocked):
    df = make_noisy_rows(spark, 20_000)
    model = fit_trees(blocked(df), FixedFit(2, TreeParams(max_depth=12)))
    forest = model.to_forest()
    assert (
        forest.cover[~forest.is_leaf].min()
        < histogram_boosting._MIN_BUSY_SHARE * 20_000 / 10
    )
    scores = model.with_probability(model.data.rows).toPandas()
    loss = log_loss(scores.label, scores.probability)
    assert model.losses(model.data.rows)[-1] == pytest.approx(loss, abs=1e-9)
    forest.value = np.arange(len(forest.nodes))
    leaf_indices = np.concatenate(
        list(forest.leaf_values(df.toPandas()[FEATURES].to_numpy(float).T))
    )
    np.testing.assert_array_equal(
        np.bincount(leaf_indices), forest.cover * forest.is_leaf
    )


def test_folds_and_trials_reuse_binning_and_match_independent_training(
    spark, blocked, monkeypatch, configure
):
    folds = cross_validation.make_folds(blocked(make_noisy_rows(spark, 4000)), 2)
    fit = FixedFit(
        2, TreeParams(max_depth=3, subsample=0.6, colsample_bytree=0.8, gamma=2.0)
    )
    independent_folds = [
        fold._replace(train=replace(fold.train, held_out=None)) for fold in folds
    ]
    expected = cross_validation.cross_validate(independent_folds, fit)

    checkpoint_calls = []
    original_checkpoint = binning.checkpoint
    monkeypatch.setattr(
        binning,
        "checkpoint",
        lambda df: checkpoint_calls.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        boosting, "staged_log_loss", lambda *_: pytest.fail("read the rows again")
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "31"})
    cross_validation.cross_validate(folds, FixedFit(1, TreeParams(max_depth=1)))
    np.testing.assert_allclose(
        cross_validation.cross_validate(folds, fit), expected, rtol=1e-12
    )
    assert len(checkpoint_calls) == 1


def random_block(bin_counts, n_rows):
    """Return random bin indices per feature, their packing layout and the packed block."""
    rng = np.random.default_rng(0)
    bins = [rng.integers(n_bins, size=n_rows) for n_bins in bin_counts]
    packing = binning.FeaturePacking([np.arange(n_bins - 1) for n_bins in bin_counts])
    signs = rng.choice(np.int8([-1, 1]), n_rows)
    return (
        bins,
        packing,
        binning.Block(0, packing.pack(bins), signs, rng.normal(size=n_rows)),
    )


def test_block_histograms_cover_all_rows_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(histogram_boosting, "_freeze_imports", lambda: None)
    n_rows = 300_000
    bins, packing, block = random_block([256, 100, 2, 258, 5], n_rows)
    booster = histogram_boosting.HistogramBooster(
        FixedFit(2), 0, n_rows, packing, 1, 0.0
    )
    root = np.arange(1)
    tree = histogram_boosting.Tree(histogram_boosting._make_leaf_nodes(root, 0), 0, 1.0)
    list(booster._count(1, tree, root, []))
    tracemalloc.start()
    histograms = list(booster._count(1, tree, root, [block]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 32 * n_rows
    residuals = 4 * block.signs / (1 + np.exp(2 * block.signs * block.scores))
    for feature_bins, (_, histogram) in zip(bins, histograms, strict=True):
        np.testing.assert_array_equal(histogram[0].real, np.bincount(feature_bins))
        np.testing.assert_allclose(
            histogram[0].imag, np.bincount(feature_bins, residuals), atol=1e-6
        )


def test_fold_bin_edges_are_computed_in_one_pass_and_match_mllib(spark, blocked):
    df = make_noisy_rows(spark, 120_000)
    fit = FixedFit(1, TreeParams(max_depth=4))
    data = blocked(df)
    instrumented_df, read_counter = with_read_counter(data.rows)
    holdouts = [(col("row_id") % 3 == fold_index, 40_000) for fold_index in range(3)]
    actual = fit_trees(
        replace(data, rows=instrumented_df).without_each(holdouts)[1], fit
    ).to_forest()
    assert read_counter.value == 120_000
    expected = fit_trees(
        TrainingSet.of(df, FEATURES).without_each(holdouts)[1], fit
    ).to_forest()
    thresholds, mllib_thresholds = (
        sorted(forest.threshold[forest.feature == 0]) for forest in (actual, expected)
    )
    assert thresholds == mllib_thresholds != []


def test_out_of_fold_scoring_uses_per_fold_models_in_one_pass(spark, blocked):
    data = blocked(make_noisy_rows(spark, 3000))
    fit = FixedFit(2, TreeParams(max_depth=2))
    instrumented_df, read_counter = with_read_counter(data.rows)
    folds = cross_validation.make_folds(replace(data, rows=instrumented_df), 5)
    scores = cross_validation.out_of_fold_scores(folds[::-1], fit)
    read_counter.value = 0
    actual = scores.toArrow()
    assert read_counter.value == 3000
    head_scores, tail_scores = (
        cross_validation.out_of_fold_scores(subset, fit)
        for subset in (folds[:2], folds[2:])
    )
    assert_same_rows(actual, head_scores.union(tail_scores))
