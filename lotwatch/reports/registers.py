"""Sorted, row-numbered listings of the full history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    first,
    isnotnull,
    lag,
    lit,
)

from lotwatch.functions.dates import days_between
from lotwatch.functions.text import fill_null
from lotwatch.operators.joins import salted_join
from lotwatch.operators.running import add_row_numbers, add_running_totals
from lotwatch.plans.history import VENDOR_ITEM_KEY, newest_first
from lotwatch.scratch import materialize
from lotwatch.sources.tables import write_table

_VENDOR_DAY = ("vendor", "inspection_date")
_EVENT_COLUMNS = ("seq", *_VENDOR_DAY, "branch", "id")


def write_register(history: DataFrame, output_dir: str) -> DataFrame:
    """Write all rows sorted and numbered by vendor, item and date. File names follow the sort order."""
    sort_order = [
        asc_nulls_last("vendor"),
        desc_nulls_last("item_number"),
        desc_nulls_last("inspection_date"),
        asc("seq"),
    ]
    value_cols = (*VENDOR_ITEM_KEY, "inspection_date", "results")
    numbered = add_row_numbers(
        history.select("seq", *value_cols), sort_order, "position"
    )
    return write_table(
        numbered.select("seq", "position", *value_cols), output_dir, "register"
    )


def aggregate_vendor_days(events: DataFrame, as_of: date) -> DataFrame:
    """Count events per vendor and day, with the gap to the vendor's next event date or to ``as_of``.

    ``first_position`` is the position of the day's first event in the vendor's timeline, newest first.
    """
    vendor_window = Window.partitionBy("vendor").orderBy(
        desc_nulls_last("inspection_date")
    )
    next_date = fill_null(lag("inspection_date").over(vendor_window), as_of)
    return (
        events.filter(isnotnull("vendor"))
        .groupBy(*_VENDOR_DAY)
        .agg(count("*").alias("events"))
        .withColumns(
            {
                "first_position": F.sum("events").over(vendor_window)
                - col("events")
                + 1,
                "gap_days": days_between("inspection_date", next_date),
                "latest_date": first("inspection_date").over(vendor_window),
            }
        )
    )


def rank_vendor_events(events: DataFrame) -> DataFrame:
    """Assign each event a ``position`` within its vendor, starting at 1 for the newest."""
    vendor_events = events.filter(isnotnull("vendor")).select(*_EVENT_COLUMNS)
    ranked = add_running_totals(
        vendor_events, ["vendor"], newest_first(), position=lit(1)
    )
    return ranked.select("seq", *_VENDOR_DAY, "position")


def vendor_event_gaps(events: DataFrame, as_of: date) -> DataFrame:
    """Return each event's position and days to the next. Only a day's first-ranked event can have a gap."""
    base_events = materialize(events.select(*_EVENT_COLUMNS))
    ranked = rank_vendor_events(base_events)
    vendor_days = aggregate_vendor_days(base_events, as_of)
    is_first_of_day = (col("position") == col("first_position")).cast("int")
    return salted_join(
        ranked, vendor_days, _VENDOR_DAY, "left", spread_by=["seq"], census=base_events
    ).select(
        *ranked.columns,
        (col("gap_days") * is_first_of_day).alias("gap_days"),
        "latest_date"
    )
