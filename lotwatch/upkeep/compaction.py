"""Compact the history into yearly partitions, removing duplicates left by repeated loads."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when, year

from lotwatch.functions.codes import INSPECTED_RESULTS
from lotwatch.functions.predicates import null_as_false, not_in
from lotwatch.operators.columns import column
from lotwatch.operators.joins import HotKeys
from lotwatch.session import path_exists
from lotwatch.sources.editions import locate, new_edition, split_staged_output

# A task can sort this many history rows in a few hundred MB of memory.
ROWS_PER_TASK = 400_000

_TABLE = "compacted_history"
_ARCHIVE = "history_archive"
_YEAR, _REMOVED = "inspection_year", "removed"


def compact_history(
    history_df: DataFrame, output: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Write and return ``compacted_history``, adding removed duplicates to ``history_archive``.

    Among accepted or rejected rows that differ only in ``seq``, the latest is kept, matching the
    audit's deduplication. Exempt deliveries are all kept because the audit counts each one.

    Every row is shuffled once and written once: removed rows go to an extra partition alongside the
    yearly ones, which is then moved to become the archive.
    """
    spark = history_df.sparkSession
    empty_df = history_df.limit(0)
    with new_edition(spark, output, (_TABLE, _ARCHIVE)) as staging_dir:
        _with_output_partition(history_df, rows_per_task).write.partitionBy(
            _YEAR
        ).parquet(f"{staging_dir}/{_TABLE}")
        split_staged_output(
            spark, staging_dir, f"{_TABLE}/{_YEAR}={_REMOVED}", _ARCHIVE
        )
        archive_path = f"{staging_dir}/{_ARCHIVE}"
        # An empty archive still needs a directory and a schema.
        empty_df.write.parquet(archive_path, mode="append")
        if path_exists(spark, prev_archive_path := locate(spark, output, _ARCHIVE)):
            archived_df = empty_df.unionByName(spark.read.parquet(prev_archive_path))
            removed_df = spark.read.schema(history_df.schema).parquet(archive_path)
            archived_df.subtract(removed_df).write.parquet(archive_path, mode="append")
    schema = history_df.withColumn(_YEAR, year("inspection_date")).schema
    return spark.read.schema(schema).parquet(f"{output}/{_TABLE}")


def _with_output_partition(history_df: DataFrame, rows_per_task: int) -> DataFrame:
    """Add the partition column: the inspection year, or ``removed`` for superseded duplicates.

    Range partitioning by date means each task writes to few output partitions. A hash splits skewed
    dates across tasks while colocating potential duplicates. Deduplication compares the actual
    column values, not just the hash.
    """
    dedup_cols = [column(name) for name in history_df.columns if name != "seq"]
    is_exempt = not_in(col("results"), INSPECTED_RESULTS)
    is_resolved = is_exempt | col("_outdated")
    parallelism = history_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(history_df.count() / rows_per_task), parallelism)

    dedup_window = Window.partitionBy("inspection_date", *dedup_cols, "_hash").orderBy(
        desc("seq")
    )
    is_retained = is_exempt | (
        ~col("_outdated") & (row_number().over(dedup_window) == 1)
    )
    partition_value = when(
        is_retained, year("inspection_date").cast("string")
    ).otherwise(_REMOVED)
    return (
        history_df.withColumn(
            "_outdated",
            _is_superseded_in_skewed_group(history_df.filter(~is_exempt), dedup_cols),
        )
        .withColumn(
            "_hash", when(is_resolved, F.hash("seq")).otherwise(F.hash(*dedup_cols))
        )
        .repartitionByRange(num_partitions, "inspection_date", "_hash")
        .withColumn(_YEAR, partition_value)
        .drop("_outdated", "_hash")
    )


def _is_superseded_in_skewed_group(
    inspected_df: DataFrame, dedup_cols: list[Column]
) -> Column:
    """Flag all but the latest row of each skewed duplicate group, so they need not be colocated.

    One ``seq`` per group is collected to the driver. Hot-key detection bounds the number of groups.
    """
    hot_keys = HotKeys.of(inspected_df, dedup_cols)
    if not hot_keys.by_salts:
        return lit(False)
    is_hot_key = hot_keys.salts(dedup_cols) > 1
    latest_df = (
        inspected_df.filter(is_hot_key)
        .groupBy(*dedup_cols)
        .agg(F.max("seq").alias("seq"))
    )
    latest_seqs = [seq for (seq,) in latest_df.select("seq").dropna().collect()]
    return null_as_false(is_hot_key & ~col("seq").isin(latest_seqs))
