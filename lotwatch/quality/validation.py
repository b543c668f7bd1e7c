"""Validation rules for history rows that the audit would silently ignore or misinterpret."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    when,
)

from lotwatch.functions.codes import KNOWN_RESULTS, is_accepted, is_rejected
from lotwatch.functions.predicates import not_in
from lotwatch.functions.text import blank_to_null, strip
from lotwatch.sources.tables import write_table, write_tables


def build_history_rules(as_of: date) -> dict[str, Column]:
    """Map each rule name to its violation condition. A null condition is not a violation."""
    return {
        "missing_id": isnull("id"),
        "missing_vendor": isnull(blank_to_null(strip("vendor"))),
        "missing_item": isnull(blank_to_null(strip("item_number"))),
        "missing_date": isnull("inspection_date"),
        "future_date": col("inspection_date") > as_of,
        "made_after_inspection": col("manufacture_date") > col("inspection_date"),
        "unknown_result": not_in(col("results"), KNOWN_RESULTS),
        "reject_without_code": is_rejected() & isnull("reject_code"),
        "code_on_accept": is_accepted() & isnotnull("reject_code"),
        "bad_quantity": col("qty_ea") <= 0,
    }


def run_validation(history: DataFrame, output: str, as_of: date) -> DataFrame:
    """Split the history into ``clean_history`` and ``history_quarantine``; write ``rule_counts``.

    Returns one row per ``seq`` and violated ``rule``.
    """
    rules = build_history_rules(as_of)
    violations = [when(condition, name) for name, condition in rules.items()]
    is_valid = isnull(coalesce(*violations))
    invalid_rows = history.filter(~is_valid).withColumn(
        "broken_rules", array_compact(array(*violations))
    )
    tables = {
        "clean_history": history.filter(is_valid),
        "history_quarantine": invalid_rows,
    }
    quarantine = write_tables(tables, output)["history_quarantine"]

    count_aggs = (
        count_if(array_contains("broken_rules", name)).alias(name) for name in rules
    )
    rule_counts = quarantine.agg(*count_aggs).unpivot(
        [], list(rules), "rule", "row_count"
    )
    write_table(rule_counts, output, "rule_counts")
    return quarantine.select("seq", explode("broken_rules").alias("rule"))
