"""Spark session setup, shuffle partition tuning and concurrent job execution."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and iterative jobs repeat plans; the default cache evicts their code before reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state is never evicted, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# This much compressed history yields about 200 MB of shuffle data, sortable in under 1 GB per task.
INPUT_BYTES_PER_PARTITION = 128 * 2**20
# Above this limit, the overhead of small shuffle blocks outweighs the cost of spilling.
MAX_SHUFFLE_PARTITIONS = 100_000
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    name: str = "lotwatch", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Set memory via ``config`` or spark-submit."""
    settings = {**RECOMMENDED_CONFIG, **(config or {})}
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def tune_shuffle_partitions(spark: SparkSession, inputs: Sequence[str]) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is not None:
        return
    total_bytes = 0
    for fs, pattern in (resolve_hadoop_path(spark, path) for path in inputs):
        for status in fs.globStatus(pattern) or []:
            total_bytes += fs.getContentSummary(status.getPath()).getLength()
    num_partitions = min(
        total_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    spark.conf.set(
        _SHUFFLE_PARTITIONS, max(num_partitions, spark.sparkContext.defaultParallelism)
    )


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that stragglers do not leave executors idle."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
