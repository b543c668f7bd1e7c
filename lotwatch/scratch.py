"""Materialize intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lotwatch.session import resolve_hadoop_path

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in one process may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="lotwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return the given output directory, or a new scratch path if none is given."""
    return output or new_scratch_path(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table for reuse. It is deleted on application exit.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate
    size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "intermediate")
    rows.write.parquet(path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results no longer in use. Other inputs are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action.

    Otherwise shuffle files accumulate across steps until the next garbage collection.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous = spark.conf.get(config_key)
    spark.conf.set(config_key, True)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous)


@contextmanager
def cached(rows: DataFrame, read_once: bool = False) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` and unpersist on exit. Lost partitions are recomputed.

    Set ``read_once`` to skip caching when the block makes only one full pass over the data.
    """
    if read_once:
        yield rows
        return
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving partitioning and the order within each partition."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()
