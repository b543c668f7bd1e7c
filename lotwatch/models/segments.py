"""Cluster vendors by their reject, exemption and offline rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit

from lotwatch.functions.codes import (
    EXEMPT_RESULTS,
    KNOWN_RESULTS,
    is_from_system,
    is_rejected,
)
from lotwatch.scratch import materialize
from lotwatch.sources.tables import write_table

FEATURES = ("reject_share", "exempt_share", "offline_share")


def compute_vendor_shares(history: DataFrame, min_rows: int = 10) -> DataFrame:
    """Compute reject, exempt and offline shares for each vendor with at least ``min_rows`` rows."""
    conditions = (
        is_rejected(),
        col("results").isin(*EXEMPT_RESULTS),
        ~is_from_system(),
    )
    shares = (count_if(condition) / count("*") for condition in conditions)
    return (
        history.filter(isnotnull("vendor_code") & col("results").isin(*KNOWN_RESULTS))
        .groupBy("vendor_code")
        .agg(count("*"), *shares)
        .toDF("vendor_code", "rows", *FEATURES)
        .filter(col("rows") >= min_rows)
        .drop("rows")
    )


def segment_vendors(
    history: DataFrame, output_dir: str, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each vendor a k-means ``segment``; write centroids and sizes to ``segment_centres``."""
    vendors = materialize(compute_vendor_shares(history))
    if vendors.isEmpty():
        assignments = vendors.withColumn("segment", lit(0))
    else:
        feature_vectors = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(vendors)
        # The block solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(
            k=n_segments, seed=seed, maxIter=100, solver="row", predictionCol="segment"
        )
        assignments = (
            kmeans.fit(feature_vectors).transform(feature_vectors).drop("features")
        )
    means = (avg(name).alias(name) for name in FEATURES)
    centroids = assignments.groupBy("segment").agg(*means, count("*").alias("vendors"))
    write_table(centroids, output_dir, "segment_centres")
    return assignments
