"""Helpers for reading corpus tables and drawing bounded samples for model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null texts with ``""``."""
    return docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    ).filter(isnotnull("doc_id"))


def text_hash() -> Column:
    """Hash ``text`` into a ``version`` column that distinguishes texts with the same id."""
    return xxhash64("text").alias("version")


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``key`` hashes, regardless of partitioning."""
    hash_fraction = pmod(xxhash64(key), lit(2**53)) / 2**53
    # Without this prefilter, every partition would send ``max_rows`` rows to the final merge.
    candidates = df.filter(hash_fraction < (2 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(hash_fraction, key).limit(max_rows)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and boolean ``label`` for up to ``max_rows`` labelled documents.

    Null labels are ignored. Rows are deduplicated by id: the label is positive if any of the id's
    labels is, and the lexicographically greatest text is kept.
    """
    deduplicated_labels = (
        labels.select(col("doc_id").cast("bigint"), col("label").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = broadcast(sample_by_hash(deduplicated_labels, "doc_id", max_rows))
    examples = select_texts(docs).join(sampled_labels, "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
