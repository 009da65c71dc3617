"""Tests for the training job: test set isolation, oversampling and input validation."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr
from alarmsieve.jobs.train import fit_model, split_and_encode, train
from alarmsieve.operators.scoring import score
from alarmsieve.operators.splitting import stratified_split
from alarmsieve.plans.inputs import training_data
from alarmsieve.settings import FixedFit, TrainingSettings, TreeParams
from alarmsieve.sources.versions import resolve_data_path
from tests.helpers import assert_same_rows, log_loss

TINY_SETTINGS = TrainingSettings(FixedFit(2, TreeParams(max_depth=3)))


def test_no_data_leakage_from_test_split(spark, small_dir):
    original_df = training_data(spark, small_dir)
    leaky_score = expr("if(split = 'test', 99 * label, base_score)")
    leaky_df = (
        stratified_split(original_df)
        .withColumn("base_score", leaky_score)
        .select(original_df.columns)
    )
    assert_same_rows(
        *(
            fit_model(df, TINY_SETTINGS).trees.to_forest().nodes
            for df in (original_df, leaky_df)
        )
    )


def test_fit_without_oversampling_uses_only_train_rows(spark, odd_dir):
    model = fit_model(
        training_data(spark, odd_dir), replace(TINY_SETTINGS, oversample=False)
    )
    assert model.trees.to_forest().cover[0] == 187


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (["id AS x"], "no column named label"),
        (["id % 2 AS label"], "no features"),
        (["id AS split", "id % 2 AS label"], "rename the features"),
        (["id AS x", "id % 3 AS label"], "expected two labels"),
        (["id AS x", "nullif(id % 2, 0) AS label"], "expected two labels"),
    ],
)
def test_rejects_invalid_training_data(spark, columns, message):
    with pytest.raises(ValueError, match=message):
        split_and_encode(
            spark.range(30).selectExpr("id AS row_id", *columns), TINY_SETTINGS
        )


@pytest.mark.parametrize("row_id", ["id DIV 2", "nullif(id, 3)", "string(id)"])
def test_row_ids_must_be_unique_non_null_integers(spark, row_id):
    df = spark.range(30).selectExpr(f"{row_id} AS row_id", "id AS x", "id % 2 AS label")
    with pytest.raises(ValueError, match="row_id must be"):
        split_and_encode(df, TINY_SETTINGS)
