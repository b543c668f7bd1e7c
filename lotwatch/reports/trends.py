"""Reject rates over time.

Inspections are aggregated by day, month or quarter before window functions are applied, so a
vendor's window partition is bounded by the number of periods rather than by inspection volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping_id,
    lit,
    posexplode,
    product,
    sort_array,
    sqrt,
    struct,
    trunc,
    try_sum,
    unix_date,
    when,
)

from lotwatch.functions.codes import is_rejected
from lotwatch.functions.dates import days_between, month_number
from lotwatch.operators.joins import salted_join
from lotwatch.operators.running import add_running_totals
from lotwatch.plans.history import VENDOR_ITEM_KEY, filter_dated_rows
from lotwatch.scratch import materialize


def _count_inspections_and_rejects(
    df: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias("inspections"),
        count_if(is_rejected()).alias("rejects"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )


def _reject_rate() -> Column:
    return col("rejects") / col("inspections")


def vendor_scorecard(inspections: DataFrame) -> DataFrame:
    """Compute each vendor's quarterly volume, rejects, previous rate and rank (highest reject rate first)."""
    rejected_qty = when(is_rejected() & (col("qty_ea") > 0), col("qty_ea")).otherwise(0)
    previous_quarter_window = (
        Window.partitionBy("vendor")
        .orderBy(month_number("quarter_start"))
        .rangeBetween(-3, -3)
    )
    quarterly_stats = _count_inspections_and_rejects(
        filter_dated_rows(inspections),
        "vendor",
        trunc("inspection_date", "quarter").alias("quarter_start"),
        items=count_distinct("item_number"),
        reject_rate=count_if(is_rejected()) / count("*"),
        qty_rejected=try_sum(rejected_qty),
    )
    scorecards = materialize(
        quarterly_stats.withColumn(
            "previous_rate", F.max("reject_rate").over(previous_quarter_window)
        )
    )

    # Reject rates have low cardinality, so rank the distinct rates instead of the vendors.
    rate_keys = ["quarter_start", "reject_rate"]
    rate_counts = scorecards.groupBy(*rate_keys).count()
    with_totals = add_running_totals(
        rate_counts, rate_keys[:1], [desc("reject_rate")], as_bad=col("count")
    )
    ranks = with_totals.select(
        *rate_keys, (col("as_bad") - col("count") + 1).alias("quarter_rank")
    )
    return salted_join(scorecards, ranks, rate_keys, "left", spread_by=["vendor"])


def compute_reject_rate_rollup(inspections: DataFrame) -> DataFrame:
    """Roll up reject rates by division, family and year. ``level`` is a row's number of grouping columns."""
    year = F.year("inspection_date").alias("inspection_year")
    group_cols = ("division", "product_family", "inspection_year")
    level = len(group_cols) - bit_count(grouping_id())
    return (
        _count_inspections_and_rejects(
            inspections, "division", "product_family", year, "vendor"
        )
        .rollup(*group_cols)
        .agg(
            level.alias("level"),
            F.sum("inspections").alias("inspections"),
            F.sum("rejects").alias("rejects"),
            count_distinct("vendor").alias("vendors"),
        )
        .select("level", *group_cols, "inspections", "rejects", "vendors")
        .withColumn("reject_rate", _reject_rate())
    )


def rolling_reject_rate(inspections: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute each vendor's reject rate over the ``window_days`` ending on each inspection date."""
    trailing_window = (
        Window.partitionBy("vendor")
        .orderBy(unix_date("inspection_date"))
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    return (
        _count_inspections_and_rejects(
            filter_dated_rows(inspections), "vendor", "inspection_date"
        )
        .withColumns(
            {
                name: F.sum(name).over(trailing_window)
                for name in ("inspections", "rejects")
            }
        )
        .withColumn("reject_rate", _reject_rate())
    )


def build_control_chart(
    inspections: DataFrame,
    baseline_months: int = 12,
    min_baseline_inspections: int = 20,
) -> DataFrame:
    """Build a monthly p-chart per vendor, with an upper limit three sigma above the trailing baseline."""
    baseline_window = (
        Window.partitionBy("vendor")
        .orderBy(month_number("month_start"))
        .rangeBetween(-baseline_months, -1)
    )
    baseline_rate = col("earlier_rejects") / col("earlier")
    upper_limit = baseline_rate + 3 * sqrt(
        baseline_rate * (1 - baseline_rate) / col("inspections")
    )
    month = trunc("inspection_date", "month").alias("month_start")
    return (
        _count_inspections_and_rejects(filter_dated_rows(inspections), "vendor", month)
        .withColumn("earlier", F.sum("inspections").over(baseline_window))
        .withColumn("earlier_rejects", F.sum("rejects").over(baseline_window))
        .filter(col("earlier") >= min_baseline_inspections)
        .select(
            "vendor",
            "month_start",
            "inspections",
            _reject_rate().alias("reject_rate"),
            baseline_rate.alias("baseline_rate"),
            upper_limit.alias("upper_limit"),
            (_reject_rate() - upper_limit > 1e-9).alias("out_of_control"),
        )
    )


def compute_drift_alarms(
    inspections: DataFrame, reject_weight: int = 4, alarm_threshold: int = 15
) -> DataFrame:
    """Return the dates on which a vendor's CUSUM score reaches ``alarm_threshold``.

    A reject adds ``reject_weight`` and a pass subtracts one. The score is floored at zero and resets
    after an alarm. A window sum cannot express this, so ``F.aggregate`` folds each vendor's daily deltas.
    """
    score_delta = reject_weight * col("rejects") - (col("inspections") - col("rejects"))
    empty_alarms = array().cast("array<struct<alarm_date: date, score: bigint>>")
    initial_state = struct(
        lit(0).cast("bigint").alias("score"), empty_alarms.alias("alarms")
    )

    def update_state(state: Column, day: Column) -> Column:
        score = greatest(state["score"] + day["change"], lit(0))
        alarm = struct(day["inspection_date"].alias("alarm_date"), score.alias("score"))
        alarm_state = initial_state.withField(
            "alarms", array_append(state["alarms"], alarm)
        )
        return when(score >= alarm_threshold, alarm_state).otherwise(
            state.withField("score", score)
        )

    daily_deltas = sort_array(
        collect_list(struct("inspection_date", score_delta.alias("change")))
    )
    return (
        _count_inspections_and_rejects(
            filter_dated_rows(inspections), "vendor", "inspection_date"
        )
        .groupBy("vendor")
        .agg(
            aggregate(daily_deltas, initial_state, update_state)["alarms"].alias(
                "alarms"
            )
        )
        .select("vendor", posexplode("alarms").alias("index", "alarm"))
        .select(
            "vendor", "alarm.*", (col("index") + 1).cast("bigint").alias("alarm_number")
        )
    )


def estimate_time_to_first_reject(inspections: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier curves of vendor-item time to first reject, by year of first inspection."""
    pair_dates = (
        filter_dated_rows(inspections)
        .groupBy(*VENDOR_ITEM_KEY)
        .agg(
            F.min("inspection_date").alias("start"),
            F.min(when(is_rejected(), col("inspection_date"))).alias("first_reject"),
            F.max("inspection_date").alias("last_seen"),
        )
    )
    duration = days_between("start", coalesce("first_reject", "last_seen"))
    cohort_window = Window.partitionBy("cohort_year")
    conditional_survival = 1 - col("first_rejects") / col("at_risk")
    return (
        pair_dates.groupBy(F.year("start").alias("cohort_year"), duration.alias("days"))
        .agg(count("first_reject").alias("first_rejects"), count("*").alias("ended"))
        .withColumn("at_risk", F.sum("ended").over(cohort_window.orderBy(desc("days"))))
        .filter(col("first_rejects") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(cohort_window.orderBy("days")),
        )
        .drop("ended")
    )
