"""Tests for boosted tree training and scoring parity between exported forests and MLlib."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import desc
from alarmsieve.operators import boosting
from alarmsieve.operators.boosting import TrainingSet, fit_trees
from alarmsieve.operators.scoring import with_scores
from alarmsieve.plans.inputs import encode_training_data
from alarmsieve.settings import FixedFit, TreeParams
from tests.helpers import assert_same_rows, final_plan, log_loss

FEATURES = ["x", "y"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with label 1 where x is high or missing, plus label noise correlated with y."""
    return spark.range(600).selectExpr(
        "id AS row_id",
        "CASE id % 12 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE id % 12 - 6 END AS x",
        "nullif(id % 7, 3) AS y",
        "int(id % 12 NOT BETWEEN 2 AND 8 OR id % 35 = 0) AS label",
    )


@pytest.mark.parametrize(("missing_as", "gamma"), [(None, 0.0), (-1, 0.0), (None, 5.0)])
def test_exported_forest_scores_match_mllib(rows, missing_as, gamma):
    training_set = TrainingSet.of(rows, FEATURES, missing_as=missing_as)
    trees = fit_trees(
        training_set, FixedFit(3, TreeParams(max_depth=3, subsample=0.8, gamma=gamma))
    )
    assert_same_rows(
        with_scores(rows, trees.to_forest(), 0.5).select(
            "row_id", "label", "probability"
        ),
        scores_df := trees.with_probability(training_set.rows),
    )
    labels, probabilities = zip(*scores_df.select("label", "probability").collect())
    assert trees.losses(training_set.rows)[-1] == pytest.approx(
        log_loss(labels, probabilities)
    )


def test_split_learns_default_direction_for_missing_values(rows):
    stump = fit_trees(
        TrainingSet.of(rows, FEATURES), FixedFit(1, TreeParams(max_depth=1))
    )
    root, *leaves = stump.to_forest().nodes.to_pylist()
    assert (root["feature"], root["threshold"], root["missing_left"]) == (
        "x",
        2.5,
        False,
    )
    assert [node["cover"] for node in (root, *leaves)] == [600, 350, 250]


def test_fit_is_independent_of_row_order_and_partitioning(rows):
    fit_config = FixedFit(
        2, TreeParams(max_depth=2, subsample=0.5, colsample_bytree=0.5)
    )
    original_nodes, shuffled_nodes = (
        fit_trees(TrainingSet.of(df, FEATURES), fit_config).to_forest().nodes
        for df in (rows, rows.orderBy(desc("row_id")).repartition(3))
    )
    assert_same_rows(original_nodes, shuffled_nodes)


def test_feature_vectors_are_assembled_after_shuffle(rows, monkeypatch):
    monkeypatch.setattr(boosting, "checkpoint", lambda df: df)
    post_shuffle, _, pre_shuffle = final_plan(
        TrainingSet.of(rows, FEATURES).rows
    ).partition("Exchange")
    assert (
        "_vector" in post_shuffle
        and "Range" in pre_shuffle
        and "_vector" not in pre_shuffle
    )


def test_fit_is_independent_of_default_parallelism(spark, monkeypatch):
    large_df = spark.range(130_000).selectExpr(
        "id AS row_id",
        "id % 97 AS x",
        "id % 89 AS y",
        "int(hash(id) % 97 > id % 97) AS label",
    )

    def fit_with_parallelism(parallelism):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        fit_config = FixedFit(1, TreeParams(max_depth=2, subsample=0.5))
        return (
            fit_trees(TrainingSet.of(large_df, FEATURES), fit_config).to_forest().nodes
        )

    assert_same_rows(fit_with_parallelism(2), fit_with_parallelism(64))


def test_prunes_terminal_splits_with_gain_below_gamma(spark, medium_dir):
    dataset = encode_training_data(spark, medium_dir)
    training_set = TrainingSet.of(dataset.rows, dataset.features)
    trees = fit_trees(training_set, FixedFit(1, TreeParams(max_depth=8, gamma=5.0)))
    forest = trees.to_forest()
    is_terminal_split = (
        ~forest.is_leaf & forest.is_leaf[forest.left] & forest.is_leaf[forest.right]
    )
    left = forest.left[is_terminal_split]
    right = forest.right[is_terminal_split]
    # Gain is the squared-error reduction, weighted 1/4 per row; leaves store twice the fitted values.
    weights = forest.cover[left] * forest.cover[right] / forest.cover[is_terminal_split]
    gains = weights * ((forest.value[left] - forest.value[right]) / 2) ** 2 / 4
    assert gains.min() >= 5 and forest.depths[0] > 3
    assert len(forest.nodes) < trees.model.totalNumNodes / 2


@pytest.mark.parametrize(
    "params", [TreeParams(gamma=1000.0), TreeParams(min_child_weight=100)]
)
def test_high_gamma_or_min_child_weight_prevents_all_splits(rows, params):
    assert (
        fit_trees(
            TrainingSet.of(rows, FEATURES), FixedFit(1, params)
        ).model.totalNumNodes
        == 1
    )
