"""Shared streaming infrastructure: file source, checkpoint recovery and deduplication."""

from abc import ABC, abstractmethod

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotwatch.schemas import Schema, require_columns
from lotwatch.scratch import cached
from lotwatch.session import (
    INPUT_BYTES_PER_PARTITION,
    resolve_hadoop_path,
    path_exists,
    get_shuffle_partitions,
)
from lotwatch.sources.batches import BatchTable


def read_stream(
    spark: SparkSession, path: str, schema: Schema, batch_bytes: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with the given schema.

    A backlog is processed in micro-batches of ``batch_bytes``, which defaults to the target input
    size per partition times the number of shuffle partitions.
    """
    try:
        require_columns(spark.read.parquet(path), schema.required, schema.name)
    except AnalysisException as error:
        # There is no schema to validate until the first file arrives.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.isFile(hadoop_path):
        # The file source only accepts directories and glob patterns.
        path = f"{path[:-1]}[{path[-1]}]"
    max_bytes = batch_bytes or INPUT_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    return (
        spark.readStream.schema(schema.ddl)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first micro-batch. Requires update output mode.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas partial
    aggregation combines them before the shuffle. The timestamp is fixed per micro-batch and stays
    the same on replay.
    """
    is_new = F.min("_arrived") == F.max("_arrived")
    return (
        stream_df.withColumn("_arrived", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """Base class for a streaming job that maintains one table in the output directory.

    The checkpoint is stored alongside the table, and every change is committed under its
    micro-batch id. On restart, Spark replays the unfinished batch and the table skips batches it
    has already committed, giving exactly-once writes.
    """

    name: str
    keys: tuple[str, ...] = ()
    compact_every = 100
    # True if ``store`` only writes the entire micro-batch to the job's table.
    stores_in_one_pass = False

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self.table = BatchTable(spark, f"{output}/{self.name}", self.keys)

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_df, batch_id)

    def tables(self) -> list[BatchTable]:
        """Return the job's main table and any auxiliary tables."""
        return [attr for attr in vars(self).values() if isinstance(attr, BatchTable)]

    def result(self) -> DataFrame:
        """Return the job's result for all data committed so far."""
        return self.table.read()

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the job with trigger interval ``every``, or with ``availableNow`` if omitted."""
        writer = self._writer(self.changes(*streams), self.name, every).outputMode(
            "update"
        )
        return [writer.foreachBatch(self._take_batch).start()]

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the result."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _writer(
        self, stream_df: DataFrame, name: str, every: str | None
    ) -> DataStreamWriter:
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_path = f"{self.output}/checkpoints/{name}"
        spark = stream_df.sparkSession
        target_path = f"{self.output}/{name}"
        if path_exists(spark, target_path) and not path_exists(spark, checkpoint_path):
            # Batch ids would reset, so new batches would be skipped as already committed.
            raise RuntimeError(
                f"{target_path} exists, but its stream's checkpoint is gone"
            )
        return stream_df.writeStream.option(
            "checkpointLocation", checkpoint_path
        ).trigger(**trigger)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The batch must be fully evaluated to advance streaming state, even if the table skips it.
        is_single_pass = self.stores_in_one_pass and batch_id > self.table.last_batch()
        with cached(batch_df, is_single_pass):
            self.store(batch_df, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            for table in self.tables():
                table.compact()
