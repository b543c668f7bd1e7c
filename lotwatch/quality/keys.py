"""Find items that are unintentionally grouped under the same audit key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    when,
)

from lotwatch.functions.text import (
    NO_VENDOR,
    blank_to_null,
    fill_null,
    pad_item,
    vendor_key,
)
from lotwatch.plans.history import build_family_dimension, get_inspected_rows


def key_collisions(history: DataFrame) -> DataFrame:
    """Return distinct item-vendor pairs whose concatenated keys collide, e.g. AB + C and A + BC."""
    # The key's length limits how many pairs can produce it, so window partitions stay small.
    pair_count = count("*").over(Window.partitionBy("item_key"))
    return (
        get_inspected_rows(history)
        .groupBy("item_number", fill_null("vendor", NO_VENDOR).alias("vendor"))
        .agg(count("*").alias("row_count"))
        .withColumn("item_key", vendor_key("item_number"))
        .select(
            "item_key", "item_number", "vendor", pair_count.alias("pairs"), "row_count"
        )
        .filter(col("pairs") > 1)
    )


def find_unmapped_items(history: DataFrame, family_map: DataFrame) -> DataFrame:
    """Return inspected items whose family map entry is blank, not zero-padded or absent."""
    item_stats = (
        get_inspected_rows(history.filter(isnotnull("item_number")))
        .groupBy("item_number")
        .agg(
            count("*").alias("row_count"),
            count_distinct("vendor_code").alias("vendor_codes"),
            F.max("inspection_date").alias("latest_date"),
        )
    )
    material = col("material_number")
    is_exact_match = material == col("item_number")
    family_lookup = (
        build_family_dimension(family_map.filter(material.isNotNull()))
        .withColumn("item_number", explode(array(material, pad_item(material))))
        .groupBy("item_number")
        .agg(
            bool_or(is_exact_match).alias("exact"),
            F.max(when(is_exact_match, blank_to_null(col("product_family")))).alias(
                "family"
            ),
        )
    )
    reason = when(isnull("exact"), "absent").when(col("exact"), "blank_family")
    return (
        item_stats.join(family_lookup, "item_number", "left")
        .filter(isnull("family"))
        .withColumn("reason", reason.otherwise("unpadded"))
        .select("item_number", "reason", "row_count", "vendor_codes", "latest_date")
    )
