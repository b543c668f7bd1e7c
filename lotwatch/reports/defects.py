"""Defect reports: Pareto analysis, disposition matrix and association rules."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
    year,
)

from lotwatch import schemas
from lotwatch.functions import codes
from lotwatch.functions.text import fill_null
from lotwatch.operators.joins import salted_join
from lotwatch.operators.running import add_running_totals
from lotwatch.scratch import materialize

# Maps each output column of the matrix to the disposition value it counts.
_DISPOSITION_COLUMNS = {
    "returned": "Return to Supplier",
    "accepted_as_is": "Accept As Is",
    "unknown_disposition": codes.UNKNOWN_DISPOSITION,
}


def compute_defect_pareto(inspections: DataFrame) -> DataFrame:
    """Rank defects by frequency within each division, with their share and cumulative share of rejects."""
    defect = fill_null(codes.normalize_reject_code("reject_code"), "uncoded").alias(
        "defect"
    )
    rejects = inspections.filter(codes.is_rejected())
    counts = rejects.groupBy("division", defect).agg(count("*").alias("rejects"))
    # Reject codes are entered manually, so their cardinality per division is unbounded.
    sort_order = [desc("rejects"), asc("defect")]
    ranked = add_running_totals(
        counts, ["division"], sort_order, position=lit(1), seen=col("rejects")
    )
    return ranked.select(
        *counts.columns,
        "position",
        (col("rejects") / col("seen_total")).alias("share"),
        (col("seen") / col("seen_total")).alias("cumulative_share"),
    )


def build_disposition_matrix(reports: DataFrame) -> DataFrame:
    """Count distinct usable reports per defect category and year, pivoted by disposition."""
    category = fill_null(codes.defect_category(col("defect_code")), "Other")
    disposition = codes.recode_disposition(col("disposition_type"))
    return (
        reports.filter(codes.is_usable_report())
        .select(*schemas.REPORTS.columns)
        .distinct()
        .groupBy(category.alias("category"), year("opened_on").alias("opened_year"))
        .agg(
            *(
                count_if(disposition == value).alias(name)
                for name, value in _DISPOSITION_COLUMNS.items()
            ),
            count("*").alias("reports"),
        )
    )


def mine_association_rules(
    history: DataFrame, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Mine association rules between defects, using one basket per vendor and calendar year."""
    basket_keys = ("vendor_code", "year")
    basket_defects = materialize(
        history.filter(codes.is_rejected())
        .select(
            "vendor_code",
            year("inspection_date").alias("year"),
            codes.normalize_reject_code("reject_code").alias("defect"),
        )
        .dropna()
        .distinct()
    )
    basket_count = basket_defects.select(*basket_keys).distinct().count()
    min_count = max(2, math.ceil(min_support * basket_count))

    # Infrequent defects cannot be in a frequent itemset. Pruning them keeps high-volume vendors' baskets small.
    frequent_defects = (
        basket_defects.groupBy("defect").count().filter(col("count") >= min_count)
    )
    baskets = (
        salted_join(
            basket_defects, frequent_defects, ["defect"], "left", spread_by=basket_keys
        )
        .groupBy(*basket_keys)
        .agg(collect_list(when(isnotnull("count"), col("defect"))).alias("items"))
    )
    # Subtract 0.5 so that FPGrowth's internal rounding cannot raise the support threshold.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(basket_count, min_count))
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(col("freq") >= min_count)
    frequent_itemsets = materialize(
        itemsets.select(sort_array("items").alias("set"), "freq")
    )

    rules = (
        frequent_itemsets.filter(size("set") > 1)
        .select("set", col("freq").alias("baskets"), explode("set").alias("consequent"))
        .withColumn("given", array_remove("set", col("consequent")))
        .withColumn("alone", array("consequent"))
    )
    for rule_side in ("given", "alone"):
        support_counts = frequent_itemsets.toDF(rule_side, f"{rule_side}_baskets")
        rules = salted_join(
            rules, support_counts, [rule_side], "inner", spread_by=["set"]
        )
    confidence = col("baskets") / col("given_baskets")
    return rules.select(
        array_join("given", "|").alias("antecedent"),
        "consequent",
        "baskets",
        confidence.alias("confidence"),
        (confidence * basket_count / col("alone_baskets")).alias("lift"),
    )
