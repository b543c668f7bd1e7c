"""Pass and reject streaks over each vendor-item pair's full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from lotwatch.functions.codes import is_accepted, is_rejected, is_rejected_for
from lotwatch.functions.text import fill_null
from lotwatch.operators.running import add_running_totals
from lotwatch.plans.history import VENDOR_ITEM_KEY, filter_dated_rows, newest_first
from lotwatch.settings import AuditSettings

_ORDER_COLUMNS = ("inspection_date", "branch", "id", "seq")


def accept_streaks(inspections: DataFrame, settings: AuditSettings) -> DataFrame:
    """Compute each pair's current and longest streaks and the passes still needed for clearance.

    Uses gaps-and-islands grouping: passes in one streak have the same number of newer rejects, and
    vice versa. Grouping by that count avoids a window over a pair's full history.
    """
    valid_rows = inspections.filter(isnotnull("vendor")).select(
        *VENDOR_ITEM_KEY, *_ORDER_COLUMNS, "results"
    )
    with_totals = add_running_totals(
        valid_rows,
        VENDOR_ITEM_KEY,
        newest_first(),
        accepts=is_accepted(),
        rejects=is_rejected(),
    )
    streak_id = when(is_accepted(), col("rejects")).otherwise(col("accepts"))
    streaks = with_totals.groupBy(
        *VENDOR_ITEM_KEY, "results", streak_id.alias("run")
    ).agg(count("*").alias("length"))

    streak_conditions = {
        "current_streak": is_accepted() & (col("run") == 0),
        "longest_streak": is_accepted(),
        "longest_reject_run": is_rejected(),
    }
    max_lengths = (
        F.max(when(condition, col("length")).otherwise(0)).alias(name)
        for name, condition in streak_conditions.items()
    )
    passes_needed = greatest(settings.recent_n - col("current_streak"), lit(0))
    return (
        streaks.groupBy(*VENDOR_ITEM_KEY)
        .agg(*max_lengths)
        .withColumn("passes_needed", passes_needed)
    )


def backtest_skip_rule(
    inspections: DataFrame, settings: AuditSettings, max_n: int = 10
) -> DataFrame:
    """Count inspections saved and rejects missed by skipping after n consecutive passes, up to ``max_n``.

    History is split into segments: a pass streak and the reject that ends it, if any. In a segment
    of k inspections the last k - n are skippable, so a single aggregation covers every n.
    """
    is_watched = is_rejected_for(settings.watched_code).alias("watched")
    dated_rows = filter_dated_rows(inspections).select(
        *VENDOR_ITEM_KEY, *_ORDER_COLUMNS, "results", is_watched
    )
    segments = (
        add_running_totals(
            dated_rows, VENDOR_ITEM_KEY, newest_first(), stretch=is_rejected()
        )
        .groupBy(*VENDOR_ITEM_KEY, "stretch")
        .agg(
            count("*").alias("length"),
            bool_or(is_rejected()).alias("rejected"),
            bool_or("watched").alias("watched"),
        )
    )
    length = col("length")
    outcomes = [
        struct(
            lit(n).alias("n"),
            fill_null(F.sum(length), 0).alias("inspections"),
            fill_null(F.sum(when(length > n, length - n)), 0).alias("skippable"),
            count_if((length > n) & col("rejected")).alias("missed_rejects"),
            count_if((length > n) & col("watched")).alias("missed_functional"),
        )
        for n in range(1, max_n + 1)
    ]
    return (
        segments.agg(array(*outcomes).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("miss_rate", try_divide("missed_rejects", "skippable"))
    )
