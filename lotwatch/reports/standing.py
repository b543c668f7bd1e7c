"""Current and point-in-time clearance status of vendor-item pairs under the consecutive-pass rule."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from lotwatch.functions.codes import (
    CLEARED,
    FAILED,
    PASSED,
    is_accepted,
    clearance_status,
)
from lotwatch.functions.text import fill_null, normalize_key, pad_item, strip
from lotwatch.operators.joins import join_as_of, salted_join
from lotwatch.operators.ranking import top_n_per_key
from lotwatch.plans.history import (
    MISSING_ITEM,
    VENDOR_ITEM_KEY,
    normalize_vendor_item,
    filter_dated_rows,
    newest_first,
)
from lotwatch.scratch import materialize
from lotwatch.settings import AuditSettings


def compute_vendor_item_status(
    inspections: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Compute each pair's status and reason. Unlike the audit item list, no pairs are merged or omitted."""
    vendor_inspections = inspections.filter(isnotnull("vendor"))
    reason = (
        when(col("accepts") == settings.recent_n, "cleared")
        .when(col("accepts") < col("inspections"), "rejected")
        .otherwise("too_few")
    )
    return (
        top_n_per_key(
            vendor_inspections, VENDOR_ITEM_KEY, newest_first(), settings.recent_n
        )
        .groupBy(*VENDOR_ITEM_KEY)
        .agg(
            count("*").alias("inspections"),
            count_if(is_accepted()).alias("accepts"),
            F.max("inspection_date").alias("latest_date"),
        )
        .withColumns(
            {
                "judge": clearance_status(col("accepts"), settings.recent_n),
                "reason": reason,
            }
        )
        .select(
            *VENDOR_ITEM_KEY, "inspections", "accepts", "judge", "reason", "latest_date"
        )
    )


def compute_recent_counts_by_period(
    inspections: DataFrame, period: Column, settings: AuditSettings
) -> DataFrame:
    """Count a pair's recent ``inspections`` and ``accepts`` as of the end of each ``period`` with data.

    Only a period's latest ``recent_n`` inspections can affect period-end counts. Selecting them first
    bounds each pair's window partition by the number of periods rather than by inspection volume.
    """
    recent_n = settings.recent_n
    with_period = inspections.withColumn("period", period)
    recent_window = (
        Window.partitionBy(*VENDOR_ITEM_KEY)
        .orderBy(desc("period"), "position")
        .rowsBetween(Window.currentRow, recent_n - 1)
    )
    count_cols = {
        "inspections": count("*").over(recent_window),
        "accepts": count_if(is_accepted()).over(recent_window),
    }
    return (
        top_n_per_key(
            with_period, [*VENDOR_ITEM_KEY, "period"], newest_first(), recent_n
        )
        .withColumns(count_cols)
        .filter(col("position") == 1)
        .select(*VENDOR_ITEM_KEY, "period", "inspection_date", *count_cols)
    )


def _compute_recent_counts_by_day(
    inspections: DataFrame, settings: AuditSettings
) -> DataFrame:
    return compute_recent_counts_by_period(
        filter_dated_rows(inspections), col("inspection_date"), settings
    )


def build_status_periods(inspections: DataFrame, settings: AuditSettings) -> DataFrame:
    """Build each pair's status periods, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
    pair_window = Window.partitionBy(*VENDOR_ITEM_KEY).orderBy("period")
    status = clearance_status(col("accepts"), settings.recent_n)
    return (
        _compute_recent_counts_by_day(inspections, settings)
        .withColumn("unchanged", status.eqNullSafe(lag(status).over(pair_window)))
        .filter(~col("unchanged"))
        .select(
            *VENDOR_ITEM_KEY,
            col("period").alias("valid_from"),
            lead("period").over(pair_window).alias("valid_to"),
            status.alias("judge"),
        )
    )


def get_status_before_exemptions(
    exemptions: DataFrame, inspections: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Return the vendor-item status as of the end of the day before each exempted delivery."""
    deliveries = normalize_vendor_item(
        filter_dated_rows(exemptions).filter(isnotnull("item_number"))
    )
    recent_counts = _compute_recent_counts_by_day(inspections, settings)
    accepts = fill_null("accepts", 0)
    joined = join_as_of(
        deliveries, recent_counts, VENDOR_ITEM_KEY, "inspection_date", spread_by=["seq"]
    )
    return joined.select(
        "seq",
        fill_null("inspections", 0).alias("prior_inspections"),
        accepts.alias("prior_accepts"),
        col("period").alias("last_inspected_on"),
        (accepts == settings.recent_n).alias("earned"),
    )


def triage_pending_inspections(
    exports: DataFrame, inspections: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Classify each pending inspection as ``skip``, ``inspect`` or ``first_time``."""
    closed = exports.filter(col("result").isin(PASSED, FAILED, "CANCELLED"))
    pending = (
        exports.filter(col("result") == "PENDING")
        .select(
            "inspection_number",
            strip("supplier_name").alias("vendor"),
            pad_item(normalize_key("part_number")).alias("item_number"),
        )
        .dropna()
    )
    join_keys = ["inspection_number"]
    join_pending = partial(salted_join, spread_by=pending.columns, census=pending)
    still_open = join_pending(
        pending.distinct(), closed.select(join_keys).distinct(), join_keys, "left_anti"
    )
    with_status = join_pending(
        still_open,
        compute_vendor_item_status(inspections, settings),
        VENDOR_ITEM_KEY,
        "left",
    )
    advice = when(isnull("judge"), "first_time").when(col("judge") == CLEARED, "skip")
    return with_status.select(
        "inspection_number",
        *VENDOR_ITEM_KEY,
        advice.otherwise("inspect").alias("advice"),
    )


def find_alternate_sources(
    inspections: DataFrame, settings: AuditSettings
) -> DataFrame:
    """For pairs with a recent reject: the item's cleared vendors, and the most proven of them."""
    valid_rows = inspections.filter(
        isnotnull("vendor") & (col("item_number") != MISSING_ITEM)
    )
    base_rows = materialize(
        valid_rows.select(
            *VENDOR_ITEM_KEY, "inspection_date", "branch", "id", "seq", "results"
        )
    )
    status = compute_vendor_item_status(base_rows, settings).drop("latest_date")
    inspection_counts = base_rows.groupBy(*VENDOR_ITEM_KEY).agg(
        count("*").alias("overall")
    )
    most_inspected_vendor = F.min(struct(-col("overall"), "vendor"))["vendor"]
    cleared_vendors = (
        status.filter(col("judge") == CLEARED)
        .join(inspection_counts, list(VENDOR_ITEM_KEY))
        .groupBy("item_number")
        .agg(
            count("*").alias("alternatives"), most_inspected_vendor.alias("best_vendor")
        )
    )
    rejected_pairs = status.filter(col("reason") == "rejected")
    with_alternatives = salted_join(
        rejected_pairs,
        cleared_vendors,
        ["item_number"],
        "left",
        spread_by=["vendor"],
        census=base_rows,
    )
    return with_alternatives.select(
        *VENDOR_ITEM_KEY,
        (col("inspections") - col("accepts")).alias("recent_rejects"),
        fill_null("alternatives", 0).alias("alternatives"),
        "best_vendor",
    )
