"""Reject traceability reports: exposed deliveries, related lots and re-inspections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    datediff,
    explode,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from lotwatch.functions import codes
from lotwatch.functions.dates import DateBuckets, days_between
from lotwatch.functions.text import normalize_key, strip
from lotwatch.operators.graphs import find_nearest_sources
from lotwatch.operators.joins import join_as_of, salted_join


def reject_exposure(
    history: DataFrame, reject_code: str, within_days: int = 30
) -> DataFrame:
    """Find deliveries released within ``within_days`` of a ``reject_code`` reject for the same vendor and item.

    Uses a bucketed range join: reject dates are collected into every date bucket their range overlaps.
    Each delivery joins to its own bucket's small array, avoiding a many-to-many join with rejects.
    """
    key_cols = ["vendor_code", "item_number"]
    valid_rows = history.dropna(subset=[*key_cols, "inspection_date"])
    normalized = valid_rows.withColumn("item_number", normalize_key("item_number"))
    buckets = DateBuckets(before=within_days, after=within_days)
    reject_dates_by_bucket = (
        normalized.filter(codes.is_rejected_for(reject_code))
        .select(*key_cols, "inspection_date")
        .distinct()
        .withColumn("bucket", explode(buckets.around("inspection_date")))
        .groupBy(*key_cols, "bucket")
        .agg(collect_list("inspection_date").alias("reject_dates"))
    )

    def with_distance(reject_date: Column) -> Column:
        return struct(
            F.abs(datediff(reject_date, "inspection_date")).alias("apart"),
            reject_date.alias("day"),
        )

    reject_distances = transform("reject_dates", with_distance)
    released = normalized.filter(
        col("results").isin(codes.ACCEPTED, *codes.EXEMPT_RESULTS)
    )
    bucketed = released.withColumn("bucket", buckets.of("inspection_date"))
    return (
        salted_join(
            bucketed,
            reject_dates_by_bucket,
            [*key_cols, "bucket"],
            "inner",
            spread_by=["seq"],
        )
        .withColumn(
            "near",
            F.filter(reject_distances, lambda reject: reject["apart"] <= within_days),
        )
        .filter(size("near") > 0)
        .select(
            "seq",
            size("near").cast("bigint").alias("reject_days"),
            array_min("near")["day"].alias("nearest_reject_date"),
            "shipping_destination",
            "qty_ea",
        )
    )


def reinspection_outcomes(exports: DataFrame, within_days: int = 90) -> DataFrame:
    """Match each failed initial inspection to its lot's next re-inspection within ``within_days``, if any."""
    lot_keys = ["supplier_number", "lot_number"]
    completed = exports.dropna(subset=["inspection_number", *lot_keys, "date"]).filter(
        col("result").isin(codes.PASSED, codes.FAILED)
    )
    failures = (
        completed.filter(codes.is_first_inspection() & (col("result") == codes.FAILED))
        .select("inspection_number", *lot_keys, "date")
        .distinct()
    )
    first_of_day = F.min(struct("inspection_number", "result", "date")).alias("next")
    reinspections = completed.filter(~codes.is_first_inspection())
    daily_reinspections = reinspections.groupBy(*lot_keys, "date").agg(first_of_day)
    joined = join_as_of(
        failures,
        daily_reinspections,
        lot_keys,
        "date",
        spread_by=["inspection_number"],
        later=True,
    )

    delay_days = days_between("date", "next.date")
    is_within_limit = delay_days <= within_days
    return joined.select(
        "inspection_number",
        *lot_keys,
        col("date").alias("failed_on"),
        when(is_within_limit, col("next.inspection_number")).alias(
            "reinspection_number"
        ),
        when(is_within_limit, col("next.result")).alias("reinspection_result"),
        when(is_within_limit, delay_days).alias("days_to_reinspection"),
    )


def trace_lots(history: DataFrame, reject_code: str) -> DataFrame:
    """Find lots linked by purchase orders to a ``reject_code`` reject, each with its nearest rejected lot.

    Lots and orders form a bipartite graph, so a large order adds one edge per lot, not per pair of lots.
    """

    def make_node(number: Column, is_lot: bool) -> Column:
        return struct(
            "vendor_code", number.alias("number"), lit(is_lot).alias("is_lot")
        )

    # Lot numbers without a digit, such as MIXED, do not identify a specific lot.
    valid_rows = history.filter(
        isnotnull("vendor_code") & col("lot_number").rlike("[0-9]")
    )
    lot_node = make_node(col("lot_number"), is_lot=True)
    order_node = make_node(strip("po_number"), is_lot=False)
    edges = valid_rows.filter(strip("po_number") != "").select(
        order_node.alias("a"), lot_node.alias("b")
    )
    rejected = valid_rows.filter(codes.is_rejected_for(reject_code))
    sources = rejected.select(lot_node.alias("node"), col("lot_number").alias("source"))
    return (
        find_nearest_sources(edges.distinct(), sources)
        .filter(col("node.is_lot"))
        .select(
            "node.vendor_code",
            col("node.number").alias("lot_number"),
            (col("distance") / 2).cast("int").alias("hops"),
            col("source").alias("source_lot"),
        )
    )
