"""Tests for versioned output folders, keyed table upserts and scratch folders."""

import operator
from pathlib import Path
from types import SimpleNamespace

import pytest

from alarmsieve.runtime import collect_bounded, scratch_folder
from alarmsieve.sources.keyed_table import KeyedTable
from alarmsieve.sources.tables import read_parquet, write_table
from alarmsieve.sources.versions import VersionedFolder
from tests.helpers import inject_task_failure, collect_sorted_tuples

COUNTS_SCHEMA = "name string, n bigint"
SUM_COMBINERS = {"n": operator.add}


def test_rerun_overwrites_table_and_preserves_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("mine")
    write_table(spark.range(5), str(tmp_path))
    write_table(spark.range(2), str(tmp_path))
    assert collect_sorted_tuples(read_parquet(spark, str(tmp_path))) == [(0,), (1,)]
    assert unrelated_file.read_text() == "mine"


def test_failed_write_preserves_previous_version(spark, folder):
    write_table(spark.range(2), folder)
    with pytest.raises(Exception, match="stopped on purpose"):
        write_table(inject_task_failure(spark.range(9)), folder)
    assert read_parquet(spark, folder).count() == 2


def test_rejects_path_traversal_in_version_tag(spark, folder):
    with pytest.raises(ValueError, match="only letters"):
        with VersionedFolder(spark, folder).new_version("../elsewhere"):
            pass


@pytest.mark.parametrize(
    "broadcast_bytes", ["10MB", "-1"], ids=["small table", "large table"]
)
def test_upsert_merges_rows_with_null_safe_key_matching(
    spark, table, folder, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    counts = KeyedTable(spark, folder, ["name"])
    counts.upsert(table(COUNTS_SCHEMA, [("a", 1), (None, 2)]), "first", SUM_COMBINERS)
    counts.upsert(table(COUNTS_SCHEMA, [("b", 4), (None, 8)]), "second", SUM_COMBINERS)
    assert collect_sorted_tuples(counts.read()) == [
        (None, 10, "updated"),
        ("a", 1, "kept"),
        ("b", 4, "inserted"),
    ]


def test_upsert_is_idempotent_across_failures_and_replays(spark, table, folder):
    counts = KeyedTable(spark, folder, ["name"])
    batch_df = table(COUNTS_SCHEMA, [("a", 2)])
    counts.upsert(table(COUNTS_SCHEMA, [("a", 1)]), "first", SUM_COMBINERS)
    with pytest.raises(Exception, match="stopped on purpose"):
        counts.upsert(inject_task_failure(batch_df), "second", SUM_COMBINERS)
    assert collect_sorted_tuples(counts.read()) == [("a", 1, "inserted")]
    for batch_id in ("second", "second", "first"):
        counts.upsert(batch_df, batch_id, SUM_COMBINERS)
    assert collect_sorted_tuples(counts.read()) == [("a", 3, "updated")]


def test_upsert_writes_only_deltas_until_compaction(spark, table, folder):
    counts = KeyedTable(spark, folder, ["name"], compact_every=3)
    for batch_id in range(5):
        counts.upsert(
            table(COUNTS_SCHEMA, [("all", 1), (str(batch_id), 1)]),
            str(batch_id),
            SUM_COMBINERS,
        )
    versions = VersionedFolder(spark, folder).versions()
    assert [spark.read.parquet(version.path).count() for version in versions] == [
        2,
        2,
        2,
        5,
        2,
    ]
    assert dict(counts.read().drop("change").collect()) == {"all": 5} | dict.fromkeys(
        "01234", 1
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark, folder):
    conf = {"spark.checkpoint.dir": folder}
    session = SimpleNamespace(sparkContext=spark.sparkContext, conf=conf)
    first_path, second_path = (Path(scratch_folder(session, "test")) for _ in range(2))
    assert first_path != second_path and first_path.is_relative_to(folder)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="too many rows"):
        collect_bounded(spark.range(4), 3, "rows")
