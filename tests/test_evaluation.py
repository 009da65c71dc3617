"""Tests for evaluation metrics and threshold search against hand-computed values."""

from dataclasses import replace

import numpy as np
import pytest
from alarmsieve.operators import evaluation
from tests.helpers import collect_sorted_tuples

SCORED_SCHEMA = "label int, probability double, prediction int"


@pytest.fixture
def tally(table):
    """Return a function that aggregates (label, probability) pairs using a 0.5 threshold."""
    return lambda pairs: evaluation.aggregate_scores(
        table(SCORED_SCHEMA, [(y, p, int(p > 0.5)) for y, p in pairs])
    )


def test_report_has_per_class_rows_and_macro_and_weighted_averages(tally):
    pairs = [(0, 0.1)] * 6 + [(0, 0.9)] * 2 + [(1, 0.1)] + [(1, 0.9)] * 3
    assert collect_sorted_tuples(evaluation.classification_report(tally(pairs))) == [
        pytest.approx(("0", 6 / 7, 3 / 4, 4 / 5, 8)),
        pytest.approx(("1", 3 / 5, 3 / 4, 2 / 3, 4)),
        pytest.approx(("macro avg", 51 / 70, 3 / 4, 11 / 15, 12)),
        pytest.approx(("weighted avg", 27 / 35, 3 / 4, 34 / 45, 12)),
    ]


def test_report_includes_only_classes_in_labels_or_predictions(tally):
    report = evaluation.classification_report(tally([(0, 0.1)]))
    assert [row[0] for row in collect_sorted_tuples(report)] == [
        "0",
        "macro avg",
        "weighted avg",
    ]
    report = evaluation.classification_report(tally([(0, 0.1), (0, 0.9)]))
    assert collect_sorted_tuples(report)[1] == ("1", 0.0, 0.0, 0.0, 0)


def test_confusion_matrix_includes_zero_counts(tally):
    counts = [
        row[2]
        for row in collect_sorted_tuples(
            evaluation.confusion_totals(tally([(0, 0.9), (0, 0.8)]))
        )
    ]
    assert counts == [0, 2, 2, 0, 0, 0, 0, 2, 2]


def test_threshold_sweep_uses_strict_inequality(tally):
    grid = np.arange(101) / 100
    scores = np.concatenate([grid, np.nextafter(grid, 0), np.nextafter(grid, 1)])
    sweep = evaluation.threshold_sweep(tally([(1, score) for score in scores.tolist()]))
    expected = [(percent, (scores > percent / 100).sum()) for percent in range(10, 90)]
    assert collect_sorted_tuples(sweep.select("percent", "tp")) == expected


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(0, 0.055), (0, 0.305), (1, 0.405), (0, 0.455), (1, 0.805)], (0.31, 0.8)),
        ([(0, 0.7), (1, 0.05)], (0.5, 0.0)),
        ([], (0.5, 0.0)),
    ],
)
def test_best_threshold_is_lowest_with_max_f1_or_falls_back_to_default(
    tally, pairs, expected
):
    assert collect_sorted_tuples(
        evaluation.best_threshold(tally(pairs)).select("threshold", "f1")
    ) == [expected]


def test_log_loss_is_finite_for_fully_confident_misclassification(tally):
    assert evaluation.quality(tally([(0, 1.0)])).first().log_loss == pytest.approx(
        -np.log(1e-16)
    )


@pytest.mark.parametrize("label", [None, 2])
def test_rejects_non_binary_labels(tally, label):
    with pytest.raises(Exception, match="label 0 or 1"):
        tally([(label, 0.5)]).collect()


@pytest.mark.parametrize(
    ("rows", "passed"),
    [
        ([(0, 0.2, 0), (1, 0.7, 1)], True),
        ([(0, 0.2, 0), (1, np.nan, 1)], False),
        ([(0, 0.2, 0), (1, None, 0)], False),
        ([(0, 0.2, 0), (1, 1.5, 1)], False),
        ([(0, 0.2, None)], False),
        ([(0, 0.01, 0)], False),
        ([], False),
    ],
)
def test_release_check_requires_valid_scores_and_plausible_mean(table, rows, passed):
    assert evaluation.release_check(table(SCORED_SCHEMA, rows)).first().passed is passed
