"""Tests for feature extraction against hand-computed values, and for joins under data skew."""

import re
from datetime import UTC, date, datetime
from itertools import permutations

import pytest
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    mode,
    repeat,
    sequence,
    when,
    xxhash64,
)

from alarmsieve.functions.advisories import deterministic_mean, version_match
from alarmsieve.operators import batches, encoding, features, findings
from alarmsieve.plans.inputs import AS_OF, load_scanner_tables
from alarmsieve.runtime import checkpoint, fits_broadcast
from alarmsieve.sources.tables import write_and_read
from tests.helpers import (
    assert_same_rows,
    final_plan,
    measure_shuffle_writes,
    collect_sorted_tuples,
)
from tests.odd_tables import LARGE_ID

# Disable broadcast joins and lower the AQE thresholds so a few kilobytes count as a large partition.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def test_cve_features_handle_nulls_and_spelling_variants(spark, odd_dir):
    rows = collect_sorted_tuples(
        features.cve_features(load_scanner_tables(spark, odd_dir), date(2025, 1, 1))
    )
    assert rows[:4] == [
        (1, 1, 9.8, 0.9, 3, 1, 0, 1, 8.0, 6.0, 1),
        (2, 0, 0.0, 0.0, 0, -1, 0, 0, 0.0, 0.0, 4),
        (3, None, 0.0, 0.5, 0, -1, 1, 0, 0.0, 0.0, 0),
        (4, 1, 4.0, 1.0, 1, 7305, 0, 0, 7.0, 3.0, 2),
    ]


def test_deterministic_mean_is_independent_of_row_order(table):
    orderings = enumerate(permutations([0.1, 0.2, 0.3, 9.7]))
    df = table(
        "id int, score double",
        [(n, score) for n, scores in orderings for score in scores],
    )
    means = df.groupBy("id").agg(deterministic_mean(df.score), avg("score")).collect()
    assert {row[1] for row in means} == {10.3 / 4} != {row[2] for row in means}


def test_cve_age_uses_current_date_by_default(spark, odd_dir):
    cve_row = (
        features.cve_features(load_scanner_tables(spark, odd_dir), None)
        .filter("cve_id = 4")
        .first()
    )
    expected = (datetime.now(UTC).date() - date(2005, 1, 1)).days
    assert expected - 1 <= cve_row.cve_age_days <= expected


def test_first_license_selects_lowest_non_null_id(spark, odd_dir):
    actual = collect_sorted_tuples(
        features.first_license(load_scanner_tables(spark, odd_dir))
    )
    assert actual == [(None, 9, 1), (1, 3, 3), (LARGE_ID, LARGE_ID, 1)]


def test_versions_are_matched_as_strings(table):
    cases = [
        ("1.2", "1.2", "<1.25", "exact"),
        ("1.2", None, "<1.25", "range"),
        ("1.5", None, ">=1.0,<2.0", "none"),
        ("", None, "", "range"),
        ("", None, None, "none"),
        (None, None, "<2", "none"),
        ("1_2", "1.2", "1.2", "none"),
        ("%", None, "1.2", "none"),
    ]
    df = table("version string, exact string, range string, expected string", cases)
    matched_df = df.select("expected", version_match(df.version, df.exact, df.range))
    assert all(expected == actual for expected, actual in matched_df.collect())


def test_extraction_runs_in_jvm_with_filter_pushdown_and_column_pruning(
    spark, small_dir
):
    plan = final_plan(
        features.training_rows(load_scanner_tables(spark, small_dir), AS_OF)
    )
    assert "Python" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    assert "PushedFilters: [IsNotNull(is_false_positive)" in plan
    assert "purl" not in plan and "labeled_at" not in plan


def test_lookup_join_respects_broadcast_threshold(spark, small_dir, configure):
    tables = load_scanner_tables(spark, small_dir)
    assert fits_broadcast(features.cve_features(tables, AS_OF))
    configure({"spark.sql.autoBroadcastJoinThreshold": "10"})
    assert not fits_broadcast(features.cve_features(tables, AS_OF))
    assert "Broadcast" not in final_plan(features.finding_features(tables, AS_OF))


def test_long_strings_are_not_broadcast_regardless_of_compression(
    spark, small_dir, folder
):
    tables = load_scanner_tables(spark, small_dir)
    long_ranges_df = tables["cves"].withColumn(
        "affects_range", repeat(lit("<1.2,"), 20_000)
    )
    tables = tables.replace(cves=write_and_read(long_ranges_df, folder))
    assert fits_broadcast(features.cve_features(tables, AS_OF))
    assert not fits_broadcast(features.cve_features(tables, AS_OF, "affects_range"))


def test_small_label_batch_avoids_full_shuffle_and_reuses_rollups(
    spark, medium_dir, configure
):
    tables = load_scanner_tables(spark, medium_dir)
    labels_df = checkpoint(tables["fp_labels"].dropna().limit(10))
    expected = features.training_rows(
        tables.replace(fp_labels=labels_df), AS_OF
    ).toArrow()
    configure(LARGE_SCALE_CONF)
    batch_tables = batches.filter_tables_to_batch(
        batches.with_materialized_rollups(tables), "fp_labels", labels_df
    )
    result = features.training_rows(batch_tables, AS_OF)
    assert_same_rows(result, expected)
    plan = spark._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", plan)
    assert (
        shuffle_row_counts
        and max(map(float, shuffle_row_counts)) <= 10
        and "Aggregate" not in plan
    )


@pytest.mark.parametrize(
    ("query", "name", "column"),
    [
        (features.finding_features, "findings", "cve_id"),
        (features.finding_features, "dependencies", "package_id"),
        (findings.finding_context, "findings", "dependency_id"),
        (findings.finding_context, "dependencies", "scan_id"),
        (findings.attach_labels, "fp_labels", "finding_id"),
    ],
)
def test_hot_key_triggers_skew_join_and_preserves_rows(
    spark, medium_dir, configure, query, name, column
):
    tables = load_scanner_tables(spark, medium_dir)
    hot_key = (
        tables[name]
        .dropna(subset=column)
        .agg(mode(column, deterministic=True))
        .first()[0]
    )
    n_copies = 40 if name == "fp_labels" else 1
    df = tables[name].withColumn("copy", explode(sequence(lit(1), lit(n_copies))))
    skewed_key = when(xxhash64(*df.columns) % 3 == 0, hot_key).otherwise(col(column))
    skewed_df = checkpoint(
        df.withColumn(column, skewed_key).drop("copy").repartition(8)
    )
    tables = tables.replace(**{name: skewed_df})
    expected = query(tables).toArrow()
    configure(LARGE_SCALE_CONF)
    result = query(tables)
    assert f"SortMergeJoin(skew=true) [{column}" in final_plan(result)
    assert_same_rows(result, expected)


def replace_third_of_values(rows, **values):
    should_replace = xxhash64("id") % 3 == 0
    replacements = {
        name: when(should_replace, value).otherwise(col(name))
        for name, value in values.items()
    }
    return checkpoint(rows.withColumns(replacements).repartition(8))


def test_null_join_keys_and_hot_composite_key_trigger_skew_joins(
    spark, medium_dir, configure
):
    tables = load_scanner_tables(spark, medium_dir)
    hot_key = (
        findings.finding_context(tables)
        .dropna()
        .select("dependency_id", "cve_id")
        .first()
    )
    configure(LARGE_SCALE_CONF)
    null_key_tables = tables.replace(
        findings=replace_third_of_values(tables["findings"], dependency_id=None)
    )
    plan = final_plan(findings.dropped_findings(null_key_tables))
    for join_key in ("dependency_id", "scan_id", "package_id"):
        assert f"SortMergeJoin(skew=true) [{join_key}" in plan
    hot_key_tables = tables.replace(
        findings=replace_third_of_values(tables["findings"], **hot_key.asDict())
    )
    assert "SortMergeJoin(skew=true) [purl" in final_plan(
        findings.flag_known_false_alarms(hot_key_tables)
    )


def test_unknown_category_in_large_vocabulary_triggers_skew_join(spark, configure):
    df = replace_third_of_values(
        spark.range(60_000).selectExpr("id", "hex(id) AS word"), word=None
    )
    maps = encoding.fit_categories(df, ["word"]).maps
    configure(LARGE_SCALE_CONF)
    assert "SortMergeJoin(skew=true)" in final_plan(maps.encode(df))


def test_package_strings_are_not_shuffled_per_finding(spark, odd_dir, configure):
    expected = findings.finding_context(load_scanner_tables(spark, odd_dir)).toArrow()
    configure(LARGE_SCALE_CONF)
    result = findings.finding_context(load_scanner_tables(spark, odd_dir))
    plan = spark._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    purl_exchanges = re.findall(r"Exchange\nInput .*purl.*", plan)
    assert purl_exchanges and not any(
        "finding_id" in exchange for exchange in purl_exchanges
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(("threshold", "is_sorted"), [("1k", False), ("1b", True)])
def test_cve_join_uses_sort_merge_only_when_too_large_for_hash_join(
    spark, odd_dir, configure, threshold, is_sorted
):
    expected = features.finding_features(
        load_scanner_tables(spark, odd_dir), AS_OF
    ).toArrow()
    configure(LARGE_SCALE_CONF | {"spark.sql.autoBroadcastJoinThreshold": threshold})
    result = features.finding_features(load_scanner_tables(spark, odd_dir), AS_OF)
    join_strategy = re.search(
        r"(\w+Join)\S* \[cve_id\S+ \S+ Inner", final_plan(result)
    )[1]
    assert join_strategy == ("SortMergeJoin" if is_sorted else "ShuffledHashJoin")
    assert_same_rows(result, expected)


def test_labelled_and_open_findings_share_one_join(spark, odd_dir, configure):
    tables = load_scanner_tables(spark, odd_dir)
    hot_finding_id = features.training_rows(tables, AS_OF).first().finding_id
    extra_labels = spark.range(20_001).select(
        lit(hot_finding_id), col("id") % 3 == 0, lit(None)
    )
    duplicated_findings = tables["findings"].union(tables["findings"])
    tables = tables.replace(
        fp_labels=tables["fp_labels"].union(extra_labels), findings=duplicated_findings
    )
    queries = features.training_rows, features.open_finding_features
    expected = [
        query(tables, AS_OF).drop("dependency_id").toArrow() for query in queries
    ]
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_tables = features.with_joined_findings(tables, AS_OF)
    actual = []
    lazy_results = (query(joined_tables, AS_OF).toArrow() for query in queries)
    assert measure_shuffle_writes(spark, lambda: actual.extend(lazy_results)) == (0, 0)
    for actual_rows, expected_rows in zip(actual, expected, strict=True):
        assert_same_rows(actual_rows, expected_rows)
