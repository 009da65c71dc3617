"""Spark session utilities: scratch space, checkpoints, bounded collects and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Condition
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from alarmsieve.functions.columns import named

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression takes longer than running many queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LARGE_INPUT_BYTES_PER_CORE = 32 << 20

# Leave headroom: partitions are spread unevenly across executors, and tasks use the same memory.
_CACHE_MEMORY_FRACTION = 0.75


def session_builder(app_name: str = "alarmsieve") -> SparkSession.Builder:
    """Return a session builder; master, memory and shuffle partitions are left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_OPTIONS)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Initialize and return the checkpoint directory; only local mode defaults to a temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="alarmsieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path for this application on the cluster's shared storage."""
    app_dir = f"{_get_checkpoint_dir(spark)}/{spark.sparkContext.applicationId}"
    return f"{app_dir}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_shuffles(rows: DataFrame) -> DataFrame:
    """Run the plan's shuffle stages eagerly so later actions rerun only the final stage.

    No additional data is persisted, and Spark recomputes any lost shuffle output.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    final_stage_rdd = jdf.queryExecution().toRdd()
    result_jdf = spark._jsparkSession.internalCreateDataFrame(
        final_stage_rdd, jdf.schema(), False
    )
    return DataFrame(result_jdf, spark)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[tuple]:
    """Collect rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    table = rows.limit(limit + 1).toArrow()
    if len(table) > limit:
        raise ValueError(f"too many {description}: more than {limit:,}")
    return list(zip(*(column.to_pylist() for column in table.columns)))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_bounded(rows: DataFrame, limit: int) -> DataFrame:
    """Materialize a result on the driver to avoid recomputation; fail above ``limit`` rows."""
    collected = collect_bounded(rows, limit, "result rows")
    return create_local_dataframe(rows.sparkSession, collected, rows.schema).coalesce(1)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum Spark's size estimates for the plan's leaf nodes.

    Files use their on-disk size. Sources of unknown size, such as streams and databases, get a
    very large default estimate.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def estimate_bytes_per_core(rows: DataFrame) -> float:
    """Estimate the plan's input bytes per core.

    Uses the estimated output size instead when that is smaller, for example after a limit.
    """
    output_bytes = int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return (
        min(_estimate_input_bytes(rows), output_bytes)
        / rows.sparkSession.sparkContext.defaultParallelism
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def has_small_inputs(rows: DataFrame) -> bool:
    """Return whether the on-disk size of the plan's inputs is within the broadcast threshold."""
    return _estimate_input_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated in-memory size is within the broadcast threshold.

    A small file may contain long, highly compressible strings, so inputs that are small on disk
    are scanned to measure their uncompressed size.
    """
    if not has_small_inputs(rows):
        return False
    non_numeric_cols = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    ]
    size_exprs = [
        F.sum(octet_length(named(name).cast("string"))) for name in non_numeric_cols
    ]
    byte_counts = (
        rows.coalesce(1).agg(count("*") * 8 * len(rows.columns), *size_exprs).first()
    )
    return sum(filter(None, byte_counts)) <= get_broadcast_threshold(rows.sparkSession)


def fits_hash_join(rows: DataFrame) -> bool:
    """Return whether the input size per shuffle partition is within the broadcast threshold."""
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        _estimate_input_bytes(rows) <= get_broadcast_threshold(spark) * num_partitions
    )


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition small inputs to the default parallelism before expensive per-row work.

    Spark sizes scan tasks by bytes, so a few small files would leave most cores idle. Large inputs
    already produce enough tasks and are not shuffled.
    """
    if estimate_bytes_per_core(rows) > _LARGE_INPUT_BYTES_PER_CORE:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``action`` concurrently per item, inheriting the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return the total storage memory of the executors, or of the driver in local mode."""
    statuses = (
        spark.sparkContext._jsc.sc().env().blockManager().master().getStorageStatus()
    )
    executor_statuses = [
        status for status in statuses if not status.blockManagerId().isDriver()
    ]
    return sum(status.maxMem() for status in executor_statuses or statuses)


class CacheBudget:
    """Limits concurrent jobs so that their combined cached data fits in memory."""

    def __init__(self) -> None:
        self._freed = Condition()
        self._taken = 0

    @contextmanager
    def reserve(self, spark: SparkSession, num_bytes: int) -> Iterator[None]:
        """Reserve ``num_bytes``, blocking until available. A job over the budget runs alone."""

        def has_capacity() -> bool:
            return (
                not self._taken
                or self._taken + num_bytes
                <= _CACHE_MEMORY_FRACTION * get_cache_capacity_bytes(spark)
            )

        with self._freed:
            self._freed.wait_for(has_capacity)
            self._taken += num_bytes
        try:
            yield
        finally:
            with self._freed:
                self._taken -= num_bytes
                self._freed.notify_all()
