"""Queries that run the corpus operators with preset parameters on a data directory's tables."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    sha2,
    size,
    transform,
)

from lotwatch.llm.decontamination import find_benchmark_matches, contamination_report
from lotwatch.llm.near_duplicates import find_near_duplicate_groups
from lotwatch.llm.neighbours import find_nearest_neighbours
from lotwatch.llm.packing import pack_documents
from lotwatch.llm.quality import fit_quality
from lotwatch.llm.secrets import find_secrets, group_secrets_by_document
from lotwatch.llm.substrings import remove_duplicate_substrings
from lotwatch.llm.tables import read_table, select_texts
from lotwatch.llm.toxicity import ToxicityModel
from lotwatch.llm.toxicity_training import fit_toxicity

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _fold_id(5) == 0


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_holdout).select("doc_id", col(label_col).alias("label"))


def _predict_labels(
    docs: DataFrame, is_holdout: Column, score: Column, threshold: float
) -> DataFrame:
    scored = select_texts(docs).select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, with a 20% holdout."""
    labels = _read_training_labels(spark, data_dir, "toxic", _is_toxicity_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return pack_documents(
        docs, os.path.join(resolved_dir, TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = toxicity_model(spark, data_dir).assess("text")["score"]
    docs = read_table(spark, data_dir, "documents")
    return _predict_labels(docs, _is_toxicity_holdout(), score, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _fold_id(4) == 2
    model = fit_quality(
        docs, _read_training_labels(spark, data_dir, "quality", is_holdout)
    )
    return _predict_labels(docs, is_holdout, model.score("text"), QUALITY_THRESHOLD)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document as ``kind:start:end``, with counts and a pattern-match digest."""

    def filter_by_kind(predicate: Callable[[Column], Column]) -> Column:
        return F.filter("secrets", lambda secret: predicate(secret["kind"]))

    def count_secrets(kind: str) -> Column:
        return (
            size(filter_by_kind(lambda k: k == kind)).cast("bigint").alias(f"n_{kind}")
        )

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    docs = read_table(spark, data_dir, "documents")
    return group_secrets_by_document(docs, find_secrets(docs)).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(format_spans(filter_by_kind(lambda kind: kind != "random")), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents; return word counts and the result's hash."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigrams have at least 80% Jaccard similarity."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=2, percent=80
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the training sequences."""
    sequences = training_sequences(read_table(spark, data_dir, "documents"))
    return sequences.select("sequence_id", inline("pieces")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return contamination_report(docs, matches)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )
