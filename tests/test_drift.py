"""Tests for feature drift distances, using hand-computed cases and high-cardinality data."""

import numpy as np
import pytest

from alarmsieve.operators.drift import feature_drift
from tests.helpers import collect_sorted_tuples

SCHEMA = "kind string, id bigint, score double, absent int"
LARGE_ID = 2**53


def test_distances_match_hand_computed_values(table):
    train_df = table(
        SCHEMA, [("a", LARGE_ID, 0.1 + 0.2, 1), ("Unknown", LARGE_ID, float("nan"), 2)]
    )
    current_rows = [
        ("a", LARGE_ID + 1, 0.3, None),
        ("", LARGE_ID + 1, 0.3, None),
        (None, LARGE_ID, None, None),
    ]
    current_df = table(SCHEMA, current_rows)
    assert collect_sorted_tuples(
        feature_drift(train_df, current_df, train_df.columns)
    ) == [
        ("absent", 2, 3, 0, 3, None),
        ("id", 2, 3, 0, 0, pytest.approx(2 / 3)),
        ("kind", 2, 3, 0, 1, 0.5),
        ("score", 2, 3, 1, 1, 0.0),
    ]


def test_cumulative_sums_carry_across_range_partitions(table, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(0)
    samples = [np.sort(rng.normal(mean, size=900).round(2)) for mean in (0.0, 0.4)]
    ecdfs = [
        np.searchsorted(sample, np.concatenate(samples), "right") / 900
        for sample in samples
    ]
    result = feature_drift(
        *(table("x double", zip(sample)) for sample in samples), ["x"]
    ).first()
    assert result.distance == pytest.approx(
        np.abs(ecdfs[0] - ecdfs[1]).max(), abs=1e-12
    )


def test_empty_input_still_reports_every_feature(table):
    empty_df = table(SCHEMA, [])
    assert collect_sorted_tuples(feature_drift(empty_df, empty_df, ["kind"])) == [
        ("kind", 0, 0, 0, 0, None)
    ]
