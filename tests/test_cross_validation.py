"""Tests for data leakage between folds and for early stopping on the mean loss across folds."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr
from alarmsieve.operators import cross_validation
from alarmsieve.operators.boosting import TrainingSet
from alarmsieve.operators.oversampling import oversample
from alarmsieve.operators.splitting import assign_folds
from alarmsieve.plans.inputs import encode_training_data
from alarmsieve.settings import FixedFit, Search, TreeParams
from tests.helpers import assert_same_rows, with_read_counter, log_loss

TINY_FIT = FixedFit(2, TreeParams(max_depth=2))


def test_held_out_labels_do_not_leak_into_out_of_fold_scores(spark, odd_dir):
    dataset = encode_training_data(spark, odd_dir)
    folds_df = assign_folds(dataset.rows, 2)
    flipped_df = folds_df.withColumn("label", expr("if(fold = 0, 1 - label, label)"))

    def score_first_fold(df):
        folds = cross_validation.make_folds(TrainingSet.of(df, dataset.features), 2)
        return (
            cross_validation.out_of_fold_scores(folds, TINY_FIT)
            .filter("fold = 0")
            .drop("label")
        )

    assert_same_rows(score_first_fold(flipped_df), score_first_fold(folds_df))


def test_oversampling_excludes_held_out_rows(spark):
    folds_df = assign_folds(
        spark.range(200).selectExpr("id AS row_id", "int(id < 40) AS label"), 2
    )
    df = folds_df.selectExpr("row_id", "label", "double(fold) AS origin")
    for fold_index, fold in enumerate(
        cross_validation.make_oversampled_folds(df, ["origin"], 2)
    ):
        origins = {row[-1][0] for row in fold.train.rows.collect()}
        assert fold.train.n_rows > 100 and origins == {1 - fold_index}


@pytest.mark.parametrize(
    ("curve", "expected"),
    [
        ([0.6, 0.5, 0.4, 0.4, 0.45, 0.1], (5, True, 3, 3, 0.4)),
        ([0.6, 0.5, 0.4, 0.35, 0.3, 0.32], (6, False, 5, 6, 0.3)),
        ([0.6, 0.5, 0.4, 0.3, 0.31, 0.32], (6, True, 4, 4, 0.3)),
    ],
)
def test_early_stopping_triggers_without_strict_improvement(curve, expected):
    truncated_curve, *rest = cross_validation.apply_early_stopping(curve, patience=2)
    assert (len(truncated_curve), *rest) == expected


@pytest.mark.parametrize(
    ("learning_rate", "best_round", "fitted"),
    [
        (0.3, 25, [54]),
        (0.02, 1000, [1000]),
        (0.1, 300, [120, 480]),
        (0.3, 1000, [54, 216, 1000]),
    ],
)
def test_early_stopping_limits_refitted_rounds(
    monkeypatch, learning_rate, best_round, fitted
):
    requested_rounds = []

    def fake_cross_validate(_folds, fit, _seed):
        requested_rounds.append(fit.rounds)
        losses = [
            [abs(round_number - best_round)]
            for round_number in range(1, fit.rounds + 1)
        ]
        return cross_validation.History(losses, losses)

    monkeypatch.setattr(cross_validation, "cross_validate", fake_cross_validate)
    result, _ = cross_validation.boost_with_early_stopping(
        [], TreeParams(learning_rate), Search()
    )
    assert (requested_rounds, result.rounds) == (fitted, best_round)


def test_fold_assignment_does_not_scan_assembled_rows(spark):
    df = spark.range(200).selectExpr(
        "int(id) AS row_id", "int(id < 40) AS label", "id % 9 AS x"
    )
    training_set = cross_validation.make_balanced_set(oversample(df, ["x"]), ["x"])
    instrumented_df, rows_read = with_read_counter(
        training_set.rows.select(*training_set.key)
    )
    folds = cross_validation.make_folds(replace(training_set, rows=instrumented_df), 3)
    assert rows_read.value == 0
    expected = assign_folds(
        training_set.rows.select(*training_set.key), 3, key=training_set.key
    )
    for fold_index, fold in enumerate(folds):
        assert_same_rows(fold.held_out, expected.filter(col("fold") == fold_index))


def test_all_folds_are_hashed_in_single_scan(spark):
    df = spark.range(90).selectExpr("id AS row_id", "int(id % 2) AS label", "id AS x")
    instrumented_df, rows_read = with_read_counter(
        df.selectExpr("row_id", "label", "array(x / 1) AS _vector")
    )
    training_set = replace(TrainingSet.of(df, ["x"], keys=df), rows=instrumented_df)
    folds = cross_validation.make_folds(training_set, 3)
    combined_hash = cross_validation.rows_hash(folds)
    assert rows_read.value == 90
    assert combined_hash == cross_validation.rows_hash(
        folds[:1]
    ) ^ cross_validation.rows_hash(folds[1:])
