"""Tests for hyperparameter search."""

from dataclasses import replace
from pathlib import Path

import pytest
from alarmsieve.operators.boosting import TrainingSet
from alarmsieve.operators.cross_validation import (
    History,
    make_folds,
    apply_early_stopping,
)
from alarmsieve.settings import Search, TrainingSettings

TINY_SEARCH = Search(trials=2, folds=2, max_rounds=2, patience=1)


def synthetic_loss(params):
    """Return a quadratic loss with its minimum at learning_rate=0.2 and max_depth=5."""
    return (10 * params.learning_rate - 2) ** 2 + ((params.max_depth - 5) / 3) ** 2


@pytest.fixture(scope="module")
def folds(spark):
    df = spark.range(20).selectExpr("id AS row_id", "int(id % 2) AS label", "id AS x")
    return make_folds(TrainingSet.of(df, ["x"]), 2)


def test_default_search_settings():
    search = TrainingSettings().fit
    assert (search.trials, search.folds, search.max_rounds, search.patience) == (
        1000,
        5,
        1000,
        20,
    )
