"""Tests for Shapley values against a brute-force reference, and for their summary statistics."""

import numpy as np
import pytest
from hypothesis import given, settings
from alarmsieve.plans import explanation as plans
from alarmsieve.plans import scoring
from alarmsieve.plans.inputs import training_data
from alarmsieve.sources.tables import read_parquet
from tests import brute_force
from tests.helpers import assert_same_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def contributions(spark, small_dir):
    return plans.shapley_values(spark, small_dir).toPandas()


def test_saved_model_shapley_values_match_brute_force(
    spark, small_dir, bundle, contributions
):
    assert len(contributions) == 15 * training_data(spark, small_dir).count()
    row = training_data(spark, small_dir).where("license_id IS NULL").first()
    feature_values = brute_force.encoded(row, bundle)
    actual = contributions[contributions.row_id == row.row_id].set_index("feature")
    trees = brute_force.group_nodes_by_tree(bundle.forest.nodes.to_pylist())
    expected = brute_force.shapley_values(trees, feature_values)
    assert actual.contribution.to_dict() == pytest.approx(expected, abs=1e-10)
    assert actual.value.replace(np.nan, None).to_dict() == feature_values


def test_contributions_sum_to_margins(spark, odd_dir):
    additivity = plans.shapley_additivity(spark, odd_dir).first()
    margins = scoring.predict_margin(spark, odd_dir).toPandas().margin
    assert (additivity.n_rows, additivity.rows_off) == (
        len(margins),
        0,
    ) and additivity.max_error < 1e-12
    assert (
        additivity.min_explained,
        additivity.mean_explained,
        additivity.max_explained,
    ) == pytest.approx((margins.min(), margins.mean(), margins.max()))


def test_summary_ranks_by_mean_absolute_contribution(
    spark, small_dir, contributions, folder
):
    summary = plans.shapley_summary(spark, small_dir, folder)
    assert_same_rows(read_parquet(spark, folder), summary)
    ranked = summary.orderBy("rank").collect()
    assert (
        ranked == sorted(ranked, key=lambda row: -row.importance) and len(ranked) == 15
    )
    for row in ranked:
        feature_pdf = contributions[contributions.feature == row.feature]
        shap_values = feature_pdf.contribution
        non_null_pdf = feature_pdf.dropna()
        covariance = np.cov(non_null_pdf.value, non_null_pdf.contribution, bias=True)[
            0, 1
        ]
        expected = (
            shap_values.abs().mean(),
            shap_values.mean(),
            shap_values.min(),
            shap_values.max(),
            covariance,
        )
        assert row[2:] == pytest.approx(expected, abs=1e-9)


def test_percentile_rank_error_is_within_one_percent(spark, small_dir, contributions):
    percentiles = plans.shapley_spread(spark, small_dir).collect()
    assert len(percentiles) == 15 * 5
    for feature, percent, n_rows, estimate in percentiles:
        shap_values = contributions.contribution[contributions.feature == feature]
        assert n_rows == len(shap_values)
        assert 100 * (shap_values < estimate - 1e-9).mean() <= percent + 1
        assert 100 * (shap_values <= estimate + 1e-9).mean() >= percent - 1


def test_beeswarm_counts_every_contribution(spark, small_dir, contributions):
    bin_centres = np.rint(contributions.contribution / 0.05) * 0.05
    expected = contributions.groupby(["feature", bin_centres]).value.agg(
        ["size", "count", "mean"]
    )
    actual = (
        plans.shapley_beeswarm(spark, small_dir)
        .orderBy("feature", "contribution")
        .toPandas()
    )
    assert list(zip(actual.feature, actual.contribution)) == expected.index.tolist()
    assert actual.n_rows.tolist() == expected["size"].tolist()
    assert (actual.n_rows - actual.missing_rows).tolist() == expected["count"].tolist()
    np.testing.assert_allclose(actual.mean_value, expected["mean"])
