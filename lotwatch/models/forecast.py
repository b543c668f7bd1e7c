"""Forecast monthly inspection volume per division."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lit,
    pmod,
    sequence,
    when,
)

from lotwatch.functions.dates import month_from_number, month_number
from lotwatch.functions.text import fill_null
from lotwatch.scratch import materialize

# Exponential decay factors for the level estimates: each month's weight relative to the next.
_SHORT_TERM_DECAY = 0.6
_LONG_TERM_DECAY = 0.96


def _compute_seasonal_indexes(series: DataFrame) -> DataFrame:
    """Compute each calendar month's ratio to the 12-month moving average, across all divisions."""
    year_window = Window.partitionBy("division").orderBy("month").rangeBetween(-6, 5)
    return (
        series.withColumn(
            "trend",
            when(count("*").over(year_window) == 12, avg("count").over(year_window)),
        )
        .filter(isnotnull("trend"))
        .groupBy("season")
        .agg(((F.sum("count") + 1) / (F.sum("trend") + 1)).alias("index"))
    )


def forecast_volume(inspections: DataFrame, start: date, months: int = 6) -> DataFrame:
    """Forecast monthly volume from ``start`` using earlier months, and return it with the actuals.

    The forecast averages three estimates with different error patterns: the same month of the
    previous year, and the division's short- and long-term levels times the seasonal index. Trends
    are not extrapolated, since sourcing decisions can change them without notice.
    """
    start_month = month_number(lit(start))
    counts = materialize(
        inspections.dropna(subset=["division", "inspection_date"])
        .groupBy("division", month_number("inspection_date").alias("month"))
        .count()
    )
    is_past = col("month") < start_month
    month_spine = explode(sequence(F.min("month"), start_month + months - 1)).alias(
        "month"
    )
    series = (
        counts.filter(is_past)
        .groupBy("division")
        .agg(month_spine)
        .join(counts, ["division", "month"], "left")
        .withColumns({"count": fill_null("count", 0), "season": pmod("month", lit(12))})
    )

    division_window = Window.partitionBy("division")
    seasonal_index = fill_null("index", 1.0)

    def forecast_from_level(decay: float) -> Column:
        weight = when(is_past, F.pow(lit(decay), start_month - col("month")))
        level = F.sum(weight * col("count")).over(division_window) / F.sum(
            weight * seasonal_index
        ).over(division_window)
        return level * seasonal_index

    short_term = forecast_from_level(_SHORT_TERM_DECAY)
    long_term = forecast_from_level(_LONG_TERM_DECAY)
    seasonal_naive = lag(when(is_past, col("count")), 12).over(
        division_window.orderBy("month")
    )
    forecast = (short_term + long_term + coalesce(seasonal_naive, short_term)) / 3
    # The seasonal index table has at most 12 rows, so it is safe to broadcast.
    return (
        series.join(
            broadcast(_compute_seasonal_indexes(series.filter(is_past))),
            "season",
            "left",
        )
        .withColumn("forecast", forecast)
        .filter(~is_past)
        .select(
            "division",
            month_from_number("month").alias("month_start"),
            col("count").alias("actual"),
            "forecast",
        )
    )
