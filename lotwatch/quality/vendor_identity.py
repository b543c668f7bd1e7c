"""Entity resolution for vendors whose history the audit splits across several names and codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    sequence,
    substr,
    when,
    xxhash64,
)

from lotwatch.functions.text import blank_to_null, normalize_key
from lotwatch.operators.graphs import connected_components
from lotwatch.operators.joins import join_on, salted_join
from lotwatch.scratch import materialize


def _get_distinct_names_and_codes(history: DataFrame) -> DataFrame:
    """Count rows per distinct vendor name and code, so each pair is normalized only once."""
    rows_with_vendor = history.filter(isnotnull("vendor"))
    return rows_with_vendor.groupBy("vendor", "vendor_code").agg(
        count("*").alias("rows")
    )


def _find_ids_one_edit_apart(names: DataFrame) -> DataFrame:
    """Return the ``id`` pairs of names that share a wildcard pattern, in both orders.

    A pattern is a name with one wildcard inserted or substituted for a character. Two names share a
    pattern if and only if their edit distance is one. At most 37 names can share a pattern: one per
    letter and digit, plus one without that character. Patterns are hashed to reduce shuffle size.
    """
    prefix_length = col("cut")
    wildcard_width = col("width")
    pattern_hash = xxhash64(
        left("name", prefix_length), substr("name", prefix_length + wildcard_width + 1)
    )
    patterns = (
        names.withColumn("cut", explode(sequence(lit(0), length("name"))))
        .withColumn("width", explode(lit([0, 1])))
        .filter(prefix_length + wildcard_width <= length("name"))
        .select(pattern_hash.alias("pattern"), "id")
    )
    # Force a sort-merge join: the optimizer estimates the exploded patterns at the size of
    # ``names`` and might broadcast them.
    return (
        patterns.withColumnRenamed("id", "id_a")
        .join(patterns.withColumnRenamed("id", "id_b").hint("merge"), "pattern")
        .filter(col("id_a") != col("id_b"))
        .select("id_a", "id_b")
        .distinct()
    )


def find_fuzzy_name_matches(history: DataFrame, min_length: int = 8) -> DataFrame:
    """Return name pairs with an edit distance of one, ignoring case, spacing and punctuation."""
    normalized_name = lower(regexp_replace("vendor", "[^A-Za-z0-9]+", ""))
    name_code_counts = materialize(
        _get_distinct_names_and_codes(history)
        .groupBy(normalized_name.alias("name"), "vendor_code")
        .agg(F.sum("rows").alias("rows"))
    ).filter(length("name") >= min_length)
    names = name_code_counts.groupBy("name").agg(
        F.sum("rows").alias("rows"), xxhash64("name").alias("id")
    )

    candidate_pairs = _find_ids_one_edit_apart(names)
    for side in "ab":
        suffixed = names.toDF(*(f"{column}_{side}" for column in names.columns))
        candidate_pairs = candidate_pairs.join(suffixed, f"id_{side}")
    is_match = (col("name_a") < col("name_b")) & (
        levenshtein("name_a", "name_b", 1) == 1
    )

    codes_a = name_code_counts.select(col("name").alias("name_a"), "vendor_code")
    codes_b = name_code_counts.dropna(subset="vendor_code").select(
        col("name").alias("name_b"), "vendor_code", lit(True).alias("shared")
    )
    matches_with_codes = salted_join(
        codes_a,
        candidate_pairs.filter(is_match),
        ["name_a"],
        "inner",
        spread_by=["vendor_code"],
    )
    return (
        join_on(matches_with_codes, codes_b, ["name_b", "vendor_code"], "left")
        .groupBy("name_a", "name_b", "rows_a", "rows_b")
        .agg((count("shared") > 0).alias("share_code"))
    )


def cluster_vendor_identities(history: DataFrame) -> DataFrame:
    """Cluster vendor names that are transitively linked by shared codes.

    Each cluster is labelled with its alphabetically first name.
    """
    # Prefix node ids so that a name and a code with the same text do not collide.
    name_node = concat(lit("n"), blank_to_null(normalize_key("vendor")))
    code_node = concat(lit("c"), blank_to_null(normalize_key("vendor_code")))
    edges = _get_distinct_names_and_codes(history).select(
        name_node.alias("a"), coalesce(code_node, name_node).alias("b")
    )
    nodes = materialize(
        connected_components(edges.filter(isnotnull("a"))).select(
            "component",
            when(col("node").startswith("n"), substr("node", lit(2))).alias("vendor"),
        )
    )
    clusters = nodes.groupBy("component").agg(
        F.min("vendor").alias("cluster"),
        count("vendor").alias("names"),
        count_if(isnull("vendor")).alias("codes"),
    )
    names = nodes.filter(isnotnull("vendor"))
    joined = salted_join(names, clusters, ["component"], "inner", spread_by=["vendor"])
    return joined.drop("component")
