"""Individual transformation steps of the audit job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from lotwatch import schemas
from lotwatch.functions.codes import is_from_system
from lotwatch.operators.joins import salted_join
from lotwatch.operators.ranking import first_per_key
from lotwatch.plans import audit, history
from lotwatch.plans.history import VENDOR_ITEM_KEY
from lotwatch.reports.registers import aggregate_vendor_days, rank_vendor_events
from lotwatch.settings import SITE_AUDIT
from lotwatch.sources.tables import read_family_map, read_history

_OUTPUT_COLUMNS = ("seq", "id", *VENDOR_ITEM_KEY, "inspection_date", "results")


def _read_inspected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_inspected_rows(read_history(spark, data_dir))


def _inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.inspections(read_history(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.events(read_history(spark, data_dir))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the twelve history columns that the audit reads."""
    return read_history(spark, data_dir).select(*schemas.AUDIT_COLUMNS)


def split_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per path and classify each path as inspection system or offline."""
    counts_df = (
        read_history(spark, data_dir).groupBy("path").agg(count("*").alias("row_count"))
    )
    return counts_df.withColumn("from_system", is_from_system())


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the product family map, keeping the latest entry per material."""
    return history.get_latest_family_entries(read_family_map(spark, data_dir))


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the product family for each accepted or rejected row."""
    df = history.with_family(
        _read_inspected_rows(spark, data_dir), read_family_map(spark, data_dir)
    )
    return df.select("seq", "item_number", "product_family")


def dedup_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate inspection system rows, keeping the earliest per ID."""
    return history.get_system_inspections(read_history(spark, data_dir)).select(
        *_OUTPUT_COLUMNS
    )


def dedup_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate offline rows, keeping the lowest ID per lot, vendor, item, inspector and date."""
    return history.get_offline_inspections(read_history(spark, data_dir)).select(
        *_OUTPUT_COLUMNS
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the deduplicated system and offline rows. An inspection in both appears twice."""
    return _inspections(spark, data_dir).select(*_OUTPUT_COLUMNS)


def last_n_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest N inspections per product family key, which determine its audit status."""
    history_df = read_history(spark, data_dir)
    family_map_df = read_family_map(spark, data_dir)
    inspections_df = history.inspections_with_family(history_df, family_map_df)
    recent_df = audit.recent_inspections(
        inspections_df, "product_family_key", SITE_AUDIT
    )
    return recent_df.select("product_family_key", "position", *_OUTPUT_COLUMNS)


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent inspections with the watched reject code."""
    recent_df = audit.recent_inspections(
        _inspections(spark, data_dir), "item_key", SITE_AUDIT
    )
    return recent_df.filter(col("reject_code") == SITE_AUDIT.watched_code).select(
        *_OUTPUT_COLUMNS
    )


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspections within the lookback window used to identify established items."""
    return (
        _inspections(spark, data_dir)
        .filter(audit.in_lookback(SITE_AUDIT))
        .select(*_OUTPUT_COLUMNS)
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inspections per item key."""
    return (
        _inspections(spark, data_dir).groupBy("item_key").agg(count("*").alias("size"))
    )


def group_count_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor-item pairs with at least ``min_inspections``, ignoring the lookback window."""
    grouped = (
        _inspections(spark, data_dir)
        .dropna(subset=list(VENDOR_ITEM_KEY))
        .groupBy(*VENDOR_ITEM_KEY)
    )
    return grouped.agg(count("*").alias("size")).filter(
        col("size") >= SITE_AUDIT.min_inspections
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each vendor-item pair, whether stale or not."""
    events_df = _read_events(spark, data_dir).dropna(subset=list(VENDOR_ITEM_KEY))
    return first_per_key(events_df, VENDOR_ITEM_KEY, history.newest_first()).select(
        *_OUTPUT_COLUMNS
    )


def position_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank events within each vendor's timeline."""
    return rank_vendor_events(_read_events(spark, data_dir))


def gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's activity dates with the number of days until the next one."""
    daily_df = aggregate_vendor_days(
        history.filter_dated_rows(_read_events(spark, data_dir)), SITE_AUDIT.as_of
    )
    return daily_df.select("vendor", "inspection_date", "first_position", "gap_days")


def first_match_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's latest gap above the threshold, regardless of subsequent events."""
    long_gaps_df = gap_days(spark, data_dir).filter(
        col("gap_days") > SITE_AUDIT.gap_days
    )
    return first_per_key(long_gaps_df, ["vendor"], ["first_position"])


def join_group_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each history row to its vendor's latest date, using the raw vendor name as join key."""
    history_df = read_history(spark, data_dir).filter(isnotnull("vendor"))
    latest_df = aggregate_vendor_days(history_df, SITE_AUDIT.as_of).filter(
        col("first_position") == 1
    )
    latest_dates_df = latest_df.select("vendor", "latest_date")
    joined_df = salted_join(
        history_df, latest_dates_df, ["vendor"], "left", spread_by=["seq"]
    )
    return joined_df.select("seq", "vendor", "inspection_date", "latest_date")
