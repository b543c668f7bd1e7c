"""Fast summaries of the stored history: sketch-based estimates, heavy hitters and sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from lotwatch.functions.codes import INSPECTED_RESULTS, KNOWN_RESULTS, is_rejected
from lotwatch.functions.dates import days_between
from lotwatch.functions.text import normalize_key
from lotwatch.operators.running import add_running_totals
from lotwatch.plans.history import get_exemptions

# 2^14 registers per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_coverage(history: DataFrame) -> DataFrame:
    """Estimate distinct vendor, item and lot counts per division and year, with subtotals.

    HyperLogLog sketches are built once from the rows, then unioned to compute the subtotals.
    """
    distinct_cols = {
        "vendors": col("vendor_code"),
        "items": normalize_key("item_number"),
        "lots": col("lot_number"),
    }
    # Hash the values first so that empty strings are counted; the sketch would otherwise skip them.
    sketches = (
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS).alias(
            name
        )
        for name, value in distinct_cols.items()
    )
    group_cols = ("division", "inspection_year")
    return (
        history.filter(
            col("results").isin(*INSPECTED_RESULTS) & isnotnull("inspection_date")
        )
        .groupBy("division", year("inspection_date").alias("inspection_year"))
        .agg(count("*").alias("row_count"), *sketches)
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - bit_count(grouping_id())).alias("level"),
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ),
        )
        .select("level", *group_cols, "row_count", *distinct_cols)
    )


def estimate_gap_quantiles(history: DataFrame, long_gap_days: int = 180) -> DataFrame:
    """Estimate per-division quantiles of the days between a vendor-item pair's consecutive event dates."""
    partition_cols = ("division", "vendor_code", "item_number")
    previous_date = lag("inspection_date").over(
        Window.partitionBy(*partition_cols).orderBy("inspection_date")
    )
    quantiles = percentile_approx("gap", list(_QUANTILES.values()), accuracy=10_000)
    return (
        history.filter(col("results").isin(*KNOWN_RESULTS))
        .select(*partition_cols, "inspection_date")
        .dropna()
        .withColumn("item_number", normalize_key("item_number"))
        .distinct()
        .withColumn("gap", days_between(previous_date, "inspection_date"))
        .filter(isnotnull("gap"))
        .groupBy("division")
        .agg(
            count("*").alias("gaps"),
            count_if(col("gap") > long_gap_days).alias(f"over_{long_gap_days}"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_rejects(history: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the items that account for at least ``min_share`` of all reject rows.

    The counts are exact. They are partially aggregated in each task and merged in parallel, whereas
    a frequent-items sketch would be merged in a single task.
    """
    rejects = history.filter(is_rejected() & isnotnull("item_number"))
    return (
        rejects.groupBy(normalize_key("item_number").alias("item_number"))
        .agg(count("*").alias("rejects"))
        .withColumn("total_rejects", rejects.agg(count("*")).scalar())
        .filter(col("rejects") / col("total_rejects") >= min_share)
    )


def draw_spot_check_sample(
    history: DataFrame, sample_one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Sample one in ``sample_one_in`` exempted deliveries per division, rounded up, with sampling weights.

    Deliveries are ordered by a seeded hash, so the sample is independent of row order and partitioning.
    """
    candidates = get_exemptions(history).select(
        "seq", "division", "inspection_date", xxhash64(lit(seed), "seq").alias("ticket")
    )
    sample_size = ceil(col("place_total") / sample_one_in)
    return (
        add_running_totals(candidates, ["division"], ["ticket", "seq"], place=lit(1))
        .filter(col("place") <= sample_size)
        .select(
            "seq",
            "division",
            "inspection_date",
            col("place_total").alias("candidates"),
            (col("place_total") / sample_size).alias("weight"),
        )
    )
