"""Suggest a product family for each item based on similar items.

Each feature, such as the item number prefix or vendor, votes for the most frequent family among
the other items that share it, weighted by their agreement. Counts are leave-one-out, so items
that are already mapped can be used to evaluate the suggestions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    concat,
    desc,
    explode,
    isnotnull,
    lit,
    log1p,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
)

from lotwatch.functions.text import blank_to_null, fill_null, normalize_key
from lotwatch.operators.joins import salted_join
from lotwatch.operators.ranking import top_n_per_key
from lotwatch.plans.history import build_family_dimension
from lotwatch.scratch import materialize

_ITEM_COLUMNS = ("item_number", "known_family")


def _extract_item_features(item_records: DataFrame) -> DataFrame:
    """Return distinct (item, feature hash) pairs. The last feature is shared by all items."""
    prefix = blank_to_null(regexp_extract("item_number", r"\A\p{L}*", 0))
    vendor = col("vendor_code")
    division = col("division")
    feature_groups = [
        (prefix,),
        (prefix, division),
        (vendor,),
        (vendor, division),
        (division,),
        (),
    ]
    feature_hashes = [
        when(isnotnull(concat(*columns)), xxhash64(lit(group_id), *columns))
        for group_id, columns in enumerate(feature_groups)
    ]
    return (
        item_records.select("item_number", vendor, division)
        .distinct()
        .select("item_number", explode(array(*feature_hashes)).alias("clue"))
        .filter(isnotnull("clue"))
        .distinct()
    )


def _get_top_families(item_features: DataFrame) -> DataFrame:
    """Return each feature's ``mapped`` item count and its two most frequent families.

    Leaving an item out lowers only one family's count, so the top family is always one of the two.
    """
    mapped = item_features.filter(isnotnull("known_family"))
    family_counts = mapped.groupBy("clue", col("known_family").alias("family")).count()
    return (
        top_n_per_key(family_counts, ["clue"], [desc("count"), "family"], 2)
        .groupBy("clue")
        .agg(collect_list(struct("family", "count")).alias("leaders"))
        .join(family_counts.groupBy("clue").agg(F.sum("count").alias("mapped")), "clue")
    )


def _compute_family_votes(item_features: DataFrame) -> DataFrame:
    """Return the leave-one-out top ``family`` and its agreement rate per item and feature."""

    def leave_one_out(candidate: Column) -> Column:
        own_count = candidate["family"].eqNullSafe(col("known_family")).cast("int")
        return struct(
            (own_count - candidate["count"]).alias("minus"),
            candidate["family"].alias("family"),
        )

    vote_count = -col("choice.minus")
    other_item_count = col("mapped") - isnotnull("known_family").cast("int")
    return (
        salted_join(
            item_features,
            _get_top_families(item_features),
            ["clue"],
            "left",
            spread_by=["item_number"],
        )
        .withColumn("choice", array_min(transform("leaders", leave_one_out)))
        .select(
            *_ITEM_COLUMNS,
            when(vote_count > 0, col("choice.family")).alias("family"),
            # Smooth the denominator so that rare features do not produce overconfident votes.
            (vote_count / (other_item_count + 1)).alias("agreement"),
        )
    )


def suggest_families(history: DataFrame, family_map: DataFrame) -> DataFrame:
    """Return each item's known and suggested family, with its best agreement as confidence."""
    known_families = build_family_dimension(
        family_map.filter(isnotnull("material_number"))
    ).select(
        col("material_number").alias("item_number"),
        blank_to_null(col("product_family")).alias("known_family"),
    )
    join_keys = ["item_number"]
    item_records = history.dropna(subset=join_keys).withColumn(
        "item_number", normalize_key("item_number")
    )
    item_features = materialize(
        salted_join(
            _extract_item_features(item_records),
            known_families,
            join_keys,
            "left",
            spread_by=["clue"],
            census=item_records,
        )
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    vote_weight = F.sum((-log1p(-col("agreement"))).cast("decimal(18, 9)"))
    top_candidate = F.max(struct("strength", "family", "agreement"))
    return (
        _compute_family_votes(item_features)
        .groupBy(*_ITEM_COLUMNS, "family")
        .agg(vote_weight.alias("strength"), F.max("agreement").alias("agreement"))
        .groupBy(*_ITEM_COLUMNS)
        .agg(
            top_candidate["family"].alias("suggested_family"),
            fill_null(top_candidate["agreement"], 0.0).alias("confidence"),
        )
    )
