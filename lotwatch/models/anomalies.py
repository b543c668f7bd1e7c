"""Detect history records that are anomalous for their vendor and item.

Group means and variances are leave-one-out, so an outlier cannot mask itself by shifting its own
baseline. All statistics use counts and sums, which allow partial aggregation before the shuffle.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log,
    log1p,
    rint,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from lotwatch.functions.dates import days_between
from lotwatch.functions.text import fill_null, normalize_key
from lotwatch.operators.joins import salted_join
from lotwatch.scratch import materialize

_VENDOR_KEYS = ("vendor_code",)
_VENDOR_ITEM_KEYS = ("vendor_code", "item_number")
_NUMERIC_FEATURES = ("quantity", "age")
_CATEGORICAL_FEATURES = ("destination", "inspector")
# Pseudo-count for shrinking a group's statistics towards those of its parent group.
_PRIOR_WEIGHT = 1.0
_MOMENTS = ("count", "sum", "squares")
# Minimum log-scale standard deviation, so low-variance groups do not flag trivial differences.
_MIN_STDDEV = 0.35


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value.cast("double")))


def _aggregate_moments(records: DataFrame) -> DataFrame:
    """Compute each feature's count, sum and sum of squares per vendor-item, vendor and overall."""

    def compute_moments(feature: str) -> Column:
        sums = (
            F.sum(col(feature) ** n).alias(moment) for n, moment in enumerate(_MOMENTS)
        )
        return struct(*sums).alias(f"item_{feature}")

    def roll_up(feature: str) -> Column:
        return struct(
            *(F.sum(f"item_{feature}.{moment}").alias(moment) for moment in _MOMENTS)
        )

    item_stats = materialize(
        records.groupBy(*_VENDOR_ITEM_KEYS).agg(
            *map(compute_moments, _NUMERIC_FEATURES)
        )
    )
    vendor_stats = item_stats.groupBy(*_VENDOR_KEYS).agg(
        *(roll_up(n).alias(f"vendor_{n}") for n in _NUMERIC_FEATURES)
    )
    global_stats = {
        f"all_{feature}": item_stats.agg(roll_up(feature)).scalar()
        for feature in _NUMERIC_FEATURES
    }
    joined = salted_join(
        item_stats, vendor_stats, _VENDOR_KEYS, "left", spread_by=["item_number"]
    )
    return joined.withColumns(global_stats)


def _z_score(feature: str) -> Column:
    """Return the absolute leave-one-out z-score of a numeric feature.

    Mean and variance shrink from the item level towards the vendor and global levels, more strongly
    for smaller groups. The score is null only if the value is null or is the only non-null value.
    """
    value = col(feature)

    def leave_one_out(level: str) -> list[Column]:
        return [
            col(f"{level}_{feature}")[moment] - value**n
            for n, moment in enumerate(_MOMENTS)
        ]

    count, total, sum_squares = leave_one_out("all")
    mean = try_divide(total, count)
    mean_square = try_divide(sum_squares, count)
    for count, total, sum_squares in map(leave_one_out, ("vendor", "item")):
        mean = (total + _PRIOR_WEIGHT * mean) / (count + _PRIOR_WEIGHT)
        mean_square = (sum_squares + _PRIOR_WEIGHT * mean_square) / (
            count + _PRIOR_WEIGHT
        )
    return F.abs(value - mean) / sqrt(mean_square - mean * mean + _MIN_STDDEV**2)


def _compute_rarity_scores(records: DataFrame, feature: str) -> DataFrame:
    """Score the rarity of each categorical value relative to the vendor's typical value.

    Under a normal distribution, a value r times less likely than the mode lies sqrt(2 ln r)
    standard deviations from it, which puts categorical and numeric scores on the same scale.
    """
    value_counts = (
        records.dropna(subset=[*_VENDOR_KEYS, feature])
        .groupBy(*_VENDOR_KEYS, feature)
        .count()
    )
    count = col("count").cast("double")
    baselines = value_counts.groupBy(*_VENDOR_KEYS).agg(
        (F.sum(count * count) / F.sum(count)).alias("typical")
    )
    rarity = sqrt(2 * log(greatest(col("typical") / count, lit(1.0))))
    return salted_join(
        value_counts,
        baselines,
        _VENDOR_KEYS,
        "inner",
        spread_by=[feature],
        census=records,
    ).select(*_VENDOR_KEYS, feature, rarity.alias(f"{feature}_score"))


def _combine_scores(feature_scores: DataFrame, threshold: float) -> DataFrame:
    """Combine the non-null feature scores into their L2 norm, or null if all four are null."""
    columns = {
        reason: f"{reason}_score"
        for reason in _NUMERIC_FEATURES + _CATEGORICAL_FEATURES
    }
    # Round to three decimals to remove floating-point noise caused by summation order.
    rounded_scores = (
        (rint(col(name) * 1000) / 1000).alias(name) for name in columns.values()
    )
    norm = sqrt(sum(fill_null(col(name) * col(name), 0.0) for name in columns.values()))
    score = when(coalesce(*columns.values()).isNotNull(), norm)
    top_feature = greatest(
        *(
            struct(col(name).alias("score"), lit(reason).alias("reason"))
            for reason, name in columns.items()
        )
    )
    result_columns = {
        "score": score,
        "main_reason": when(score > 0, top_feature["reason"]),
        "flagged": norm >= threshold,
    }
    return feature_scores.select(
        "seq", *_VENDOR_ITEM_KEYS, "inspection_date", *rounded_scores
    ).withColumns(result_columns)


def score_anomalies(history: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return each record's feature scores, combined anomaly ``score`` and main reason.

    Scores are in standard deviations. Quantity and product age are compared within vendor and item,
    with small groups shrunk towards their parent groups. Destination and inspector are scored by
    their frequency for the vendor. A missing value has a null score.
    """
    records = materialize(
        history.select(
            "seq",
            "vendor_code",
            normalize_key("item_number").alias("item_number"),
            "inspection_date",
            _signed_log(col("qty_ea")).alias("quantity"),
            _signed_log(days_between("manufacture_date", "inspection_date") / 30).alias(
                "age"
            ),
            normalize_key("shipping_destination").alias("destination"),
            normalize_key("inspector").alias("inspector"),
        )
    )
    left_join = partial(salted_join, how="left", spread_by=["seq"], census=records)
    enriched = records
    for feature in _CATEGORICAL_FEATURES:
        enriched = left_join(
            enriched, _compute_rarity_scores(records, feature), [*_VENDOR_KEYS, feature]
        )
    enriched = left_join(enriched, _aggregate_moments(records), _VENDOR_ITEM_KEYS)
    z_scores = {f"{feature}_score": _z_score(feature) for feature in _NUMERIC_FEATURES}
    return _combine_scores(enriched.withColumns(z_scores), threshold)
