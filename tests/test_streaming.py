"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from alarmsieve.plans import (
    evaluation_sql,
    exports,
    extraction,
    extraction_sql,
    scoring_sql,
    streams,
    streams_sql,
)
from alarmsieve.schemas import TABLES
from tests.helpers import assert_same_rows, run_sql, collect_sorted_tuples


def simulate_arrivals(source_dir, table_name, target_dir):
    """Copy a data directory, writing one table as two shuffled files and yielding after each."""
    for static_table in TABLES.keys() - {table_name}:
        if Path(source_dir, f"{static_table}.parquet").exists():
            shutil.copyfile(
                Path(source_dir, f"{static_table}.parquet"),
                target_dir / f"{static_table}.parquet",
            )
    source_table = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
    table_dir = target_dir / f"{table_name}.parquet"
    table_dir.mkdir()
    shuffled_indices = np.random.default_rng(0).permutation(len(source_table))
    for part, row_indices in enumerate(np.array_split(shuffled_indices, 2)):
        pq.write_table(
            source_table.take(row_indices), table_dir / f"part-{part}.parquet"
        )
        yield


def run_with_restarts(spark, query, source_dir, table_name, tmp_path):
    """Run the query after each new file, then delete the last commit to mimic a crash and rerun."""
    output_dir = tmp_path / "output"
    for _ in simulate_arrivals(source_dir, table_name, tmp_path):
        query(spark, str(tmp_path), str(output_dir))
    commits_dir = output_dir / "progress" / "commits"
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink(missing_ok=True)
    return query(spark, str(tmp_path), str(output_dir))


@pytest.mark.parametrize(
    ("query", "name", "sql"),
    [
        (streams.stream_training_rows, "fp_labels", extraction_sql.TRAINING_ROWS),
        (
            streams.stream_false_alarm_history,
            "fp_labels",
            extraction_sql.DATED_FALSE_ALARM_HISTORY,
        ),
        (streams.stream_class_counts, "fp_labels", streams_sql.DAILY_CLASS_COUNTS),
        (streams.stream_score_findings, "findings", scoring_sql.FINDING_SCORES),
        (
            streams.stream_confusion_matrix,
            "training_data",
            evaluation_sql.CONFUSION_MATRIX,
        ),
    ],
    ids=["training rows", "history", "class counts", "findings", "confusion matrix"],
)
def test_output_is_exactly_once_across_restarts(
    spark, odd_dir, tmp_path, query, name, sql
):
    result_df = run_with_restarts(spark, query, odd_dir, name, tmp_path)
    assert_same_rows(result_df, run_sql(odd_dir, sql))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (streams.stream_false_alarm_history, extraction_sql.DATED_FALSE_ALARM_HISTORY),
        (streams.stream_score_findings, scoring_sql.FINDING_SCORES),
        (extraction.merge_new_verdicts, extraction_sql.MERGED_TRAINING_ROWS),
    ],
    ids=["history", "findings", "merge"],
)
def test_prefiltering_large_tables_per_batch_preserves_results(
    spark, odd_dir, configure, query, sql
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, sql))


def test_streamed_csv_scores_match_batch_scores(spark, medium_dir, tmp_path):
    scores_df = run_with_restarts(
        spark, streams.stream_score_files, medium_dir, "csv_files", tmp_path
    )
    assert_same_rows(scores_df, exports.score_csv_files(spark, medium_dir))
    sink_df = spark.read.parquet(str(tmp_path / "output" / "table"))
    assert (
        sink_df.filter(
            "outcome = 'rejected' AND reason LIKE 'missing features%'"
        ).count()
        > 0
    )


def test_empty_confusion_matrix_cells_have_null_mean(spark, odd_dir, tmp_path):
    negative_rows = pq.read_table(
        f"{odd_dir}/training_data.parquet", filters=[("label", "=", 0)]
    )
    pq.write_table(negative_rows, tmp_path / "training_data.parquet")
    shutil.copyfile(f"{odd_dir}/saved_model.parquet", tmp_path / "saved_model.parquet")
    cells = collect_sorted_tuples(streams.stream_confusion_matrix(spark, str(tmp_path)))
    assert cells[2:] == [(1, 0, 0, None), (1, 1, 0, None)]
