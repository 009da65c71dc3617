"""Tests for tree scoring on both the compiled and Arrow batch execution paths."""

from itertools import product

import numpy as np
import pytest
from alarmsieve.operators import scoring
from alarmsieve.plans.inputs import training_data
from alarmsieve.streaming.io import StreamOutput
from tests import brute_force
from tests.brute_force import build_forest, make_leaf, random_forest
from tests.helpers import assert_same_rows, final_plan

SPLIT = (0, 0, "x", 0.5, 1, 2, True, None, 2.0)
LEAVES = [make_leaf(0, 1, -1.0, 1.0), make_leaf(0, 2, 1.0, 1.0)]


@pytest.mark.parametrize("compiled", [False, True])
def test_margins_match_brute_force_traversal(table, compiled):
    features = ["x", "odd.`name"]
    forest = random_forest(np.random.default_rng(1), features, n_trees=12, depth=6)
    assert 0 in forest.depths
    values = [None, np.nan, -np.inf, np.inf, -0.0, 1.0, np.nextafter(1, 2), 2.5, 3.0]
    df = table("x double, y double", product(values, values)).toDF(*features)
    trees = brute_force.group_nodes_by_tree(forest.nodes.to_pylist())
    for *feature_values, margin in scoring.with_margin(
        df.repartition(2), forest, compiled
    ).collect():
        expected = brute_force.margin(trees, dict(zip(features, feature_values)))
        assert margin == pytest.approx(expected, abs=1e-12)


def test_large_input_is_scored_in_jvm_and_matches_arrow(
    spark, odd_dir, bundle, monkeypatch
):
    df = training_data(spark, odd_dir)
    arrow_df = scoring.score(df, bundle)
    monkeypatch.setattr(scoring, "_MIN_COMPILED_BYTES_PER_CORE", 1)
    compiled_df = scoring.score(df, bundle)
    assert "Python" in final_plan(arrow_df) and "Python" not in final_plan(compiled_df)
    assert compiled_df.collect() == arrow_df.collect()


@pytest.mark.parametrize("compiled", [False, True])
def test_scoring_preserves_feature_types_and_precision(table, compiled):
    df = table("x bigint", [(2**53 + 1,)])
    scored_df = scoring.with_margin(df, build_forest([SPLIT, *LEAVES], ["x"]), compiled)
    assert scored_df.dtypes == [("x", "bigint"), ("margin", "double")]
    assert tuple(scored_df.first()) == (2**53 + 1, 1.0)


def test_stream_is_scored_in_jvm_with_large_forest(spark, table, tmp_path):
    forest = random_forest(np.random.default_rng(2), ["x"], n_trees=500, depth=2)
    batch_df = table("x double", [(None,), (0.5,), (2.5,)])
    batch_df.write.parquet(f"{tmp_path}/rows")
    stream_df = spark.readStream.schema(batch_df.schema).parquet(f"{tmp_path}/rows")
    job = StreamOutput(f"{tmp_path}/scores").append(
        scoring.with_margin(stream_df, forest)
    )
    assert_same_rows(
        job.result(), scoring.with_margin(batch_df, forest, compiled=False)
    )
    plan = job.query._jsq.explainInternal(False)
    assert "Generate" in plan and "Python" not in plan


def test_scoring_preserves_input_columns_without_shuffle(spark, odd_dir, bundle):
    df = training_data(spark, odd_dir)
    scored_df = scoring.score(df, bundle)
    assert "Exchange" not in final_plan(scored_df)
    assert_same_rows(scored_df.select(df.columns), df)


def test_error_lists_missing_feature_columns(spark, odd_dir, bundle):
    with pytest.raises(ValueError, match="tool, num_cwes"):
        scoring.score(training_data(spark, odd_dir).drop("num_cwes", "tool"), bundle)


def test_probability_equal_to_threshold_predicts_negative(table):
    zero_margin_forest = build_forest([make_leaf(0, 0, 0.0, 1.0)], ["x"])
    scored_row = scoring.with_scores(
        table("x int", [(1,)]), zero_margin_forest, threshold=0.5
    ).first()
    assert (scored_row.probability, scored_row.prediction) == (0.5, 0)


@pytest.mark.parametrize(
    ("nodes", "message"),
    [
        ([], "needs 1 to"),
        (LEAVES, "no node 0"),
        ([SPLIT, LEAVES[0]], "does not exist"),
        ([SPLIT, *LEAVES, LEAVES[0]], "two nodes"),
        ([SPLIT, *LEAVES, make_leaf(0, 3, 1.0, 1.0)], "cannot be reached"),
        ([(0, 0, "x", 0.5, 0, 1, True, None, 2.0), LEAVES[0]], "two ways"),
        ([(0, 0, "y", 0.5, 1, 2, True, None, 2.0), *LEAVES], "not listed"),
        ([SPLIT, LEAVES[0], make_leaf(0, 2, None, 1.0)], "finite value"),
        ([SPLIT, LEAVES[0], make_leaf(0, 2, 1.0, 0.0)], "positive cover"),
    ],
)
def test_rejects_malformed_trees(nodes, message):
    with pytest.raises(ValueError, match=message):
        build_forest(nodes, ["x"])
