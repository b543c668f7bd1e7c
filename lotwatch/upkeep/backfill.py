"""Month-end snapshots of item status per vendor."""

from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    last_day,
    lit,
    sequence,
)

from lotwatch.functions.dates import days_between, month_from_number, month_number
from lotwatch.plans.history import VENDOR_ITEM_KEY, filter_dated_rows, inspections
from lotwatch.reports.standing import compute_recent_counts_by_period
from lotwatch.settings import AuditSettings
from lotwatch.sources.tables import write_days


def build_month_end_snapshots(
    inspections_df: DataFrame, start_date: date, end_date: date, settings: AuditSettings
) -> DataFrame:
    """Count cumulative, cleared and idle items per vendor for each month in the date range.

    A vendor-item pair's status is computed only for months with inspections, then forward-filled.
    All earlier history is rolled up into the first month.
    """
    if start_date > end_date:
        raise ValueError(
            f"the first month, {start_date}, comes after the last, {end_date}"
        )
    month = month_number("inspection_date")
    start_month = month_number(lit(start_date))
    end_month = month_number(lit(end_date))
    status_df = compute_recent_counts_by_period(
        filter_dated_rows(inspections_df).where(month <= end_month),
        greatest(month, start_month),
        settings,
    )
    next_period = lag("period").over(
        Window.partitionBy(*VENDOR_ITEM_KEY).orderBy(desc("period"))
    )
    is_idle = days_between("inspection_date", "month_end") > settings.stale_days
    return (
        status_df.withColumn("holds_until", coalesce(next_period - 1, end_month))
        .withColumn("month", explode(sequence("period", "holds_until")))
        .withColumn("month_end", last_day(month_from_number("month")))
        .groupBy("month_end", "vendor")
        .agg(
            count("*").alias("items"),
            count_if(col("accepts") == settings.recent_n).alias("cleared_items"),
            count_if(is_idle).alias("idle_items"),
        )
    )


def backfill_snapshots(
    history_df: DataFrame,
    output: str,
    start_date: date,
    end_date: date,
    settings: AuditSettings,
) -> DataFrame:
    """Overwrite only the ``item_snapshots`` months in the date range and return the full table."""
    snapshots_df = build_month_end_snapshots(
        inspections(history_df), start_date, end_date, settings
    )
    month_ends = [
        month.end_time.date()
        for month in pd.period_range(start_date, end_date, freq="M")
    ]
    return write_days(snapshots_df, output, "item_snapshots", "month_end", month_ends)
