"""Tests for the cluster memory budget shared by jobs that cache data."""

import time
from threading import Barrier

import pytest
from pyspark.ml.classification import GBTClassifier

from alarmsieve import runtime
from alarmsieve.operators.boosting import FeatureSlot, TrainingSet, fit_trees
from alarmsieve.settings import FixedFit


@pytest.mark.parametrize(("n_rows", "together"), [(1000, 4), (10**10, 1)])
def test_fit_concurrency_is_limited_by_cache_capacity(
    spark, monkeypatch, n_rows, together
):
    active_fits = []
    concurrency_samples = []
    start_barrier = Barrier(together, timeout=60)

    def fake_fit(classifier, _df):
        active_fits.append(classifier)
        start_barrier.wait()
        time.sleep(0.5)
        concurrency_samples.append(len(active_fits))
        active_fits.remove(classifier)

    monkeypatch.setattr(GBTClassifier, "fit", fake_fit)
    training_set = TrainingSet(
        spark.range(n_rows), n_rows, (FeatureSlot("id", -1),), ("id",)
    )
    runtime.run_concurrently(
        spark, lambda _: fit_trees(training_set, FixedFit(1)), range(4)
    )
    assert (len(concurrency_samples), max(concurrency_samples)) == (4, together)


def test_failed_job_releases_cache_reservation(spark):
    budget = runtime.CacheBudget()
    third_of_capacity = runtime.get_cache_capacity_bytes(spark) // 3
    with pytest.raises(OSError, match="stopped"), budget.reserve(
        spark, 2 * third_of_capacity
    ):
        raise OSError("stopped")
    with budget.reserve(spark, third_of_capacity), budget.reserve(
        spark, third_of_capacity
    ):
        assert third_of_capacity > 0
