"""Assertions, metrics and Spark inspection helpers shared across tests."""

import re
import uuid
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, spark_partition_id

from alarmsieve.schemas import TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding errors."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-11, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def log_loss(labels, probabilities) -> float:
    """Return the mean log loss."""
    true_class_probs = np.where(
        np.asarray(labels) == 1, probabilities, 1 - np.asarray(probabilities)
    )
    return float(-np.log(true_class_probs.clip(min=1e-16)).mean())


def baseline_log_loss(labels) -> float:
    """Return the log loss of always predicting the positive class rate."""
    return log_loss(labels, np.full(len(labels), np.mean(labels)))


def area_under_roc(labels, scores) -> float:
    """Return the ROC AUC: the probability that a positive row scores above a negative one."""
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positive = np.asarray(labels) == 1
    return (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame whose tasks fail when it is evaluated."""
    failing_assertion = assert_true(spark_partition_id() < 0, "stopped on purpose")
    return df.repartition(2).where(failing_assertion.isNull())


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def measure_shuffle_writes(spark, action):
    """Run an action and return its total shuffle write records and bytes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = list(
        map(store.lastStageAttempt, {stage for job in jobs for stage in job.stageIds})
    )
    n_records = sum(stage.shuffleWriteRecords() for stage in stages)
    return n_records, sum(stage.shuffleWriteBytes() for stage in stages)


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\s+Input.*", plan)
    return [set(re.findall(r"(\w+)#", line)) for line in exchange_inputs]
