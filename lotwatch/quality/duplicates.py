"""Report the duplicates that deduplication drops and the ones it misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, min_by, struct, when

from lotwatch.functions.codes import is_accepted
from lotwatch.functions.dates import DateBuckets, days_between
from lotwatch.operators.joins import join_on, salted_join
from lotwatch.plans.history import (
    MISSING_ITEM,
    VENDOR_ITEM_KEY,
    SYSTEM_BRANCH,
    filter_dated_rows,
    duplicate_group,
    get_inspected_rows,
    first_by_dedup_order,
    get_offline_inspections,
    get_system_inspections,
)


def discarded_duplicates(history: DataFrame) -> DataFrame:
    """Pair each dropped duplicate with the retained row, to reveal lost corrections."""
    inspected = get_inspected_rows(history).withColumn("group", duplicate_group())
    retained_row = first_by_dedup_order(struct("seq", "results", "inspection_date"))
    duplicate_groups = (
        inspected.groupBy("group")
        .agg(retained_row.alias("kept"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        salted_join(inspected, duplicate_groups, ["group"], "inner", spread_by=["seq"])
        .filter(col("seq") != col("kept.seq"))
        .select(
            "seq",
            col("kept.seq").alias("kept_seq"),
            when(col("branch") == SYSTEM_BRANCH, "qim")
            .otherwise("offline")
            .alias("source"),
            (col("results") != col("kept.results")).alias("results_differ"),
            days_between("kept.inspection_date", "inspection_date").alias("days_later"),
        )
    )


def cross_source_duplicates(history: DataFrame, within_days: int = 3) -> DataFrame:
    """Match offline inspections to the nearest system inspection of the same lot, item and vendor.

    System inspections are aggregated to one row per day and joined on short date buckets, so each
    offline row has only a few candidates regardless of how often its lot was inspected.
    """
    lot_key = ("lot_number", *VENDOR_ITEM_KEY)
    buckets = DateBuckets(before=within_days, after=within_days)
    has_lot_and_item = isnotnull("lot_number") & (col("item_number") != MISSING_ITEM)
    system_daily = (
        filter_dated_rows(get_system_inspections(history))
        .filter(has_lot_and_item)
        .groupBy(*lot_key, col("inspection_date").alias("system_date"))
        .agg(
            F.min("seq").alias("qim_seq"), min_by(is_accepted(), "seq").alias("passed")
        )
        .withColumn("bucket", buckets.of("system_date"))
    )
    offline = filter_dated_rows(get_offline_inspections(history)).filter(
        has_lot_and_item
    )
    offline_bucketed = offline.withColumn(
        "bucket", explode(buckets.around("inspection_date"))
    )

    days_apart = F.abs(days_between("system_date", "inspection_date"))
    has_same_result = is_accepted() == col("passed")
    match = struct(
        days_apart.alias("days_apart"), "qim_seq", has_same_result.alias("same_results")
    )
    return (
        join_on(offline_bucketed, system_daily, [*lot_key, "bucket"], "inner")
        .filter(days_apart <= within_days)
        .groupBy(col("seq").alias("offline_seq"))
        .agg(F.min(match).alias("match"))
        .select(
            "offline_seq", "match.qim_seq", "match.days_apart", "match.same_results"
        )
    )
