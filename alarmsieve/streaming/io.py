"""Sources, sinks and checkpoint locations for streaming jobs."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from alarmsieve.runtime import create_local_dataframe
from alarmsieve.schemas import TABLES, to_ddl
from alarmsieve.sources import storage
from alarmsieve.sources.keyed_table import CHANGE, Combine, KeyedTable
from alarmsieve.sources.tables import read_parquet, table_path, write_table

Transform = Callable[[DataFrame], DataFrame]


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table listed in ``TABLES`` as a Parquet file stream, using its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a folder; a glob pattern also matches a single-file table.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a function that reads its current output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamOutput:
    """A folder holding a job's output (``table``) and its restart checkpoint (``progress``).

    All write methods are idempotent when a micro-batch is replayed. Without a trigger
    ``interval``, such as ``"1 minute"``, the job processes the available data and stops.
    """

    folder: str
    interval: str | None = None

    @property
    def table(self) -> str:
        """Return the path of the output table."""
        return f"{self.folder}/table"

    def append(self, df: DataFrame, *partition_by: str) -> StreamJob:
        """Append the rows using Spark's file sink."""
        writer = df.writeStream.format("parquet").option("path", self.table)
        reader = df.sparkSession.read.schema(df.schema)
        query = self._start(writer.partitionBy(*partition_by))
        return StreamJob(query, lambda: reader.parquet(self.table))

    def append_batches(
        self, df: DataFrame, transform: Transform, schema: str
    ) -> StreamJob:
        """Transform each micro-batch and append it to the table as a new ``batch`` partition.

        Each batch is written to a hidden staging folder and then renamed, so plain Parquet readers
        never see a partial batch. Like checkpointing, this needs a file system with atomic renames.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            path = f"{self.table}/batch={batch_id}"
            if not storage.exists(spark, path):
                staging_path = f"{self.table}/_draft-{uuid.uuid4().hex}"
                transform(batch_df).to(output_schema).write.parquet(staging_path)
                storage.publish(spark, staging_path, path)

        def read_output() -> DataFrame:
            if not storage.exists(df.sparkSession, self.table):
                return create_local_dataframe(df.sparkSession, [], output_schema)
            return (
                df.sparkSession.read.schema(output_schema)
                .parquet(self.table)
                .drop("batch")
            )

        output_schema = StructType.fromDDL(schema)
        return StreamJob(
            self._start(df.writeStream.foreachBatch(write_batch)), read_output
        )

    def replace(
        self, agg_df: DataFrame, transform: Transform = lambda df: df
    ) -> StreamJob:
        """Apply ``transform`` to a small streaming aggregate and replace the table each batch."""

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            write_table(transform(batch_df).repartition(1), self.table)

        query = self._start(
            agg_df.writeStream.outputMode("complete").foreachBatch(write_batch)
        )
        return StreamJob(query, lambda: read_parquet(agg_df.sparkSession, self.table))

    def upsert(
        self,
        df: DataFrame,
        transform: Transform,
        key: Sequence[str],
        aggregations: Mapping[str, tuple[Column, Combine]],
    ) -> StreamJob:
        """Transform each micro-batch, aggregate it by key and merge it into the stored aggregates.

        Keys are stored only in the table, so the query is stateless and allows any key cardinality.
        """
        agg_exprs = [expr.alias(name) for name, (expr, _) in aggregations.items()]
        combiners = {name: combiner for name, (_, combiner) in aggregations.items()}

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            agg_df = transform(batch_df).groupBy(*key).agg(*agg_exprs)
            KeyedTable(batch_df.sparkSession, self.table, key).upsert(
                agg_df, str(batch_id), combiners
            )

        table = KeyedTable(df.sparkSession, self.table, key)
        query = self._start(df.writeStream.foreachBatch(upsert_batch))
        return StreamJob(query, lambda: table.read().drop(CHANGE))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.folder}/progress"
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )
