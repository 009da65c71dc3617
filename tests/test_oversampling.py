"""Tests that SMOTE balances classes by interpolating between nearest neighbours."""

import json
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest

from alarmsieve.model.categories import CategoryMaps
from alarmsieve.operators import oversampling
from alarmsieve.plans import preparation
from alarmsieve.schemas import FEATURE_TYPES, FEATURES
from alarmsieve.sources.tables import read_table
from alarmsieve.sources.versions import resolve_data_path
from tests.brute_force import nearest_distances
from tests.helpers import (
    assert_same_rows,
    final_plan,
    shuffled_columns,
    collect_sorted_tuples,
)

INTEGER_FEATURE_MASK = np.array([dtype != "double" for dtype in FEATURE_TYPES.values()])


def make_labelled_rows(spark, *class_sizes):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    rows = [
        (n, label, n * n % 17, None if n % 5 == 0 else n / 3)
        for n, label in enumerate(labels)
    ]
    return spark.createDataFrame(
        rows, "row_id bigint, label int, whole int, real double"
    )


def interpolate_parents(synthetic_pdf, vectors):
    """Return base-to-neighbour interpolations and whether each neighbour is among the exact 5 nearest."""
    matrix = vectors.to_numpy(float)
    base_indices = vectors.index.get_indexer(synthetic_pdf.base_id)
    base = matrix[base_indices]
    neighbour = vectors.loc[synthetic_pdf.neighbour_id].to_numpy(float)
    kth_distance = nearest_distances(matrix, 5)[base_indices, -1]
    assert (base_indices >= 0).all()
    assert (synthetic_pdf.base_id != synthetic_pdf.neighbour_id).all()
    assert synthetic_pdf.gap.between(0, 1, inclusive="left").all()
    in_top_k = np.sqrt(((base - neighbour) ** 2).sum(axis=1)) <= kth_distance + 1e-9
    return base + synthetic_pdf.gap.to_numpy()[:, None] * (neighbour - base), in_top_k


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_smote_balances_classes_with_interpolated_rows(spark, request, data):
    data_dir = request.getfixturevalue(data)
    encoded_df = preparation.prepare_dataset(spark, data_dir).fillna(-1)
    result = preparation.smote_oversample(spark, data_dir)
    assert_same_rows(
        result.where("NOT synthetic AND gap IS NULL").select(encoded_df.columns),
        encoded_df,
    )
    original_pdf = encoded_df.toPandas().set_index("row_id")
    synthetic_pdf = result.where("synthetic").toPandas()
    minority_pdf = original_pdf.loc[original_pdf.label == 1, list(FEATURES)]
    assert sorted(synthetic_pdf.row_id) == list(
        range(1, len(original_pdf) - 2 * len(minority_pdf) + 1)
    )
    assert (synthetic_pdf.label == 1).all()
    expected, in_top_k = interpolate_parents(synthetic_pdf, minority_pdf)
    assert in_top_k.all()
    truncated = np.where(INTEGER_FEATURE_MASK, np.trunc(expected), expected)
    np.testing.assert_array_equal(synthetic_pdf[list(FEATURES)], truncated)


def test_bases_neighbours_and_gaps_are_sampled_uniformly(spark):
    samples = oversampling.oversample(
        make_labelled_rows(spark, 20_020, 20), ["whole", "real"]
    ).rows
    samples = samples.where("synthetic").toPandas()
    pair_stats = samples.groupby(["base_id", "neighbour_id"]).gap.agg(["size", "mean"])
    assert len(pair_stats) == 20 * 5
    assert (
        pair_stats["size"].between(140, 260).all()
        and pair_stats["mean"].between(0.4, 0.6).all()
    )


def test_approximate_smote_mostly_uses_exact_nearest_neighbours(spark, medium_dir):
    original_pdf = (
        preparation.prepare_dataset(spark, medium_dir)
        .fillna(-1)
        .toPandas()
        .set_index("row_id")
    )
    minority_pdf = original_pdf.loc[original_pdf.label == 1, list(FEATURES)]
    synthetic_pdf = preparation.approximate_smote(spark, medium_dir).toPandas()
    assert sorted(synthetic_pdf.sample_no) == list(
        range(1, len(original_pdf) - 2 * len(minority_pdf) + 1)
    )
    assert interpolate_parents(synthetic_pdf, minority_pdf)[1].mean() >= 0.85


def test_multiclass_smote_oversamples_embeddings_to_majority_class_size(
    spark, small_dir
):
    embeddings_pdf = (
        read_table(spark, small_dir, "embeddings").toPandas().set_index("vec_id")
    )
    synthetic_pdf = preparation.smote_many_classes(spark, small_dir).toPandas()
    for label, class_pdf in embeddings_pdf.groupby("label"):
        class_synthetic_pdf = synthetic_pdf[synthetic_pdf.label == label]
        n_needed = embeddings_pdf.label.value_counts().max() - len(class_pdf)
        assert sorted(class_synthetic_pdf.sample_no) == list(range(1, n_needed + 1))
        if n_needed:
            vectors = class_pdf.apply(
                lambda row: row.embedding, axis=1, result_type="expand"
            )
            expected, in_top_k = interpolate_parents(class_synthetic_pdf, vectors)
            assert in_top_k.all()
            np.testing.assert_array_equal(
                np.stack(class_synthetic_pdf.embedding.tolist()), expected
            )


def test_invalid_vectors_are_filtered_out(table):
    vectors = [
        [1.0, 2.0],
        [1.0],
        None,
        [1.0, None],
        [np.nan, 0.0],
        [0.0, -np.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *((n, 0, vector) for n, vector in enumerate(vectors)),
        (9, None, [1.0, 2.0]),
    ]
    df = table("id bigint, label int, vector array<float>", rows)
    assert collect_sorted_tuples(oversampling.filter_valid_vectors(df, 2)) == [
        (0, 0, [1.0, 2.0])
    ]


def test_oversampling_depends_on_seed_but_not_row_order(spark):
    df = make_labelled_rows(spark, 72, 8, 30)
    features = ["whole", "real"]
    baseline = oversampling.oversample(df, features)
    assert baseline.sizes_before == {0: 72, 1: 8, 2: 30}
    assert (
        dict(baseline.rows.groupBy("label").count().collect()) == baseline.sizes_after
    )
    assert_same_rows(
        oversampling.oversample(df.repartition(5), features).rows, baseline.rows
    )
    assert collect_sorted_tuples(
        oversampling.oversample(df, features, seed=1).rows
    ) != collect_sorted_tuples(baseline.rows)


def test_parent_join_respects_broadcast_threshold(spark, configure):
    df = make_labelled_rows(spark, 300, 20)
    features = ["whole", "real"]
    broadcast_df = oversampling.oversample(df, features).rows
    assert "BroadcastHashJoin [label" in final_plan(broadcast_df)
    configure({"spark.sql.autoBroadcastJoinThreshold": "5000"})
    sort_merge_df = oversampling.oversample(df, features).rows
    assert "SortMergeJoin [label" in final_plan(sort_merge_df)
    assert_same_rows(sort_merge_df, broadcast_df)


@pytest.mark.parametrize("sign", [1, -1])
def test_integers_beyond_double_precision_are_interpolated_exactly(spark, sign):
    large_int_expr = f"{sign} * ({2**53 + 1} + whole) AS x"
    df = make_labelled_rows(spark, 60, 8).selectExpr("row_id", "label", large_int_expr)
    result = oversampling.oversample(df, ["x"]).rows.collect()
    original_values = {row.row_id: row.x for row in result if not row.synthetic}
    for row in (row for row in result if row.synthetic):
        base = original_values[row.base_id]
        neighbour = original_values[row.neighbour_id]
        assert row.x == int(base + Fraction(row.gap) * (neighbour - base))


def test_balanced_classes_are_not_oversampled(spark):
    assert (
        oversampling.oversample(
            make_labelled_rows(spark, 9, 9), ["whole", "real"]
        ).rows.count()
        == 18
    )


@pytest.mark.parametrize(
    ("sizes", "message"), [((20,), "two classes"), ((20, 5), "more than 5")]
)
def test_rejects_too_few_classes_or_rows(spark, sizes, message):
    with pytest.raises(ValueError, match=message):
        oversampling.oversample(make_labelled_rows(spark, *sizes), ["whole", "real"])


def test_saved_test_split_does_not_leak_into_synthetic_rows(spark, odd_dir, folder):
    preparation.balanced_training_set(spark, odd_dir, folder)
    path = resolve_data_path(spark, folder)
    table_names = ("train", "test", "lineage")
    train, test, lineage = (
        spark.read.parquet(f"{path}/{name}").toPandas() for name in table_names
    )
    parent_ids = {*lineage.base_id, *lineage.neighbour_id}
    assert parent_ids and parent_ids <= set(train.row_id) - set(lineage.row_id) - set(
        test.row_id
    )
    assert list(train) == list(test) == ["row_id", "label", *FEATURES]
    assert train.dtypes.equals(test.dtypes) and train.row_id.is_unique
    fill_value = json.loads(Path(path, "missing_values.json").read_text())[
        "filled_with"
    ]
    assert test.notna().all(axis=None) and (test.license_id == fill_value).any()
    assert CategoryMaps.load(spark, folder).features == ["tool", "ecosystem"]


def test_shuffles_exclude_parent_pairs_and_derived_random_values(spark, configure):
    df = make_labelled_rows(spark, 300, 20, 45)
    features = ["whole", "real"]
    expected = oversampling.oversample(df, features).rows.toArrow()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    balanced_df = oversampling.oversample(df, features).rows
    shuffles = shuffled_columns(balanced_df)
    assert [columns for columns in shuffles if "serial" in columns] == [{"serial"}]
    assert not any(
        "base" in columns and columns & {"rank", "by_rank"} for columns in shuffles
    )
    assert_same_rows(balanced_df, expected)
