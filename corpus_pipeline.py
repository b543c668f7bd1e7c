"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory, from which it
may read the labelled documents and the benchmark. Every stage except the last preserves its input
columns, regardless of their names. Rows with a null ``doc_id`` are dropped, null and empty texts
are kept, and long texts are not truncated. Duplicate rows are kept until the near-deduplication
stage. Empty input produces empty output.

    python corpus_pipeline.py --data FOLDER --output FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, isnotnull, length

from lotwatch.llm.decontamination import find_benchmark_matches, drop_contaminated
from lotwatch.llm.near_duplicates import drop_near_duplicates
from lotwatch.llm.queries import TOXICITY_THRESHOLD, toxicity_model, training_sequences
from lotwatch.llm.secrets import find_secrets, redact_secrets
from lotwatch.llm.tables import read_table
from lotwatch.scratch import materialize, release
from lotwatch.session import build_session, tune_shuffle_partitions
from lotwatch.sources.tables import write_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    score = toxicity_model(spark, sf_dir).assess("text")["score"]
    return docs.filter(isnotnull("doc_id") & (score < TOXICITY_THRESHOLD))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share an id or 80% of their five-word shingles."""
    return drop_near_duplicates(docs, width=5, percent=80)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each secret with a redaction marker and recompute ``n_chars``."""
    redacted = redact_secrets(docs, find_secrets(docs))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into token id sequences, each with its ``pieces`` and their ``doc_ids``."""
    return training_sequences(docs).withColumn(
        "doc_ids", array_distinct("pieces.doc_id")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("secrets", with_secrets_redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of sequences"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    tune_shuffle_partitions(spark, [f"{args.data}/documents.parquet"])
    sequences = write_table(run(spark, args.data), args.output, "sequences")
    print(f"{args.output}/sequences: {sequences.count()} rows")


if __name__ == "__main__":
    main()
