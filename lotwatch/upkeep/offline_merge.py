"""Upsert offline records into the history by business key, so reruns do not append duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from lotwatch import schemas
from lotwatch.functions.codes import is_from_system
from lotwatch.functions.text import normalize_key, pad_item, strip
from lotwatch.operators.columns import union_by_name
from lotwatch.operators.joins import join_on, salted_join
from lotwatch.operators.ranking import first_per_key
from lotwatch.plans.cycle import as_history_rows
from lotwatch.plans.history import BUSINESS_KEY
from lotwatch.scratch import materialize
from lotwatch.sources.tables import write_table

# The business key, with vendor and item compared in their normalized form.
_MERGE_KEY = (
    "lot_number",
    "clean_vendor",
    "clean_item",
    "inspector",
    "inspection_date",
)
_RECORD_COLUMNS = [name for name in schemas.HISTORY.columns if name != "seq"]


def _with_merge_key(df: DataFrame) -> DataFrame:
    clean_item = pad_item(normalize_key("item_number"))
    return df.withColumns({"clean_vendor": strip("vendor"), "clean_item": clean_item})


def _null_safe_results() -> Column:
    """Wrap ``results`` in a struct so that nulls compare and aggregate like any other value."""
    return struct("results")


def compute_merge_actions(history: DataFrame, offline: DataFrame) -> DataFrame:
    """Return the latest offline record per business key, with ``action`` and ``target_rows``."""
    latest_first = [
        desc_nulls_last("modified"),
        asc_nulls_last("id"),
        asc_nulls_last("results"),
    ]
    source = first_per_key(
        _with_merge_key(offline),
        _MERGE_KEY,
        [*latest_first, xxhash64(*_RECORD_COLUMNS)],
    )
    target_stats = (
        _with_merge_key(history.filter(~is_from_system()))
        .groupBy(*_MERGE_KEY)
        .agg(
            count("*").alias("target_rows"),
            F.min(_null_safe_results()).alias("lowest"),
            F.max(_null_safe_results()).alias("highest"),
        )
    )
    results_match = (col("lowest") == _null_safe_results()) & (
        col("highest") == _null_safe_results()
    )
    action = when(isnull("target_rows"), "inserted").when(results_match, "unchanged")
    output_columns = {
        "vendor": col("clean_vendor"),
        "item_number": col("clean_item"),
        "action": action.otherwise("updated"),
        "target_rows": coalesce("target_rows", lit(0)),
    }
    joined = join_on(source, target_stats, _MERGE_KEY, "left")
    return joined.withColumns(output_columns).select(
        *_RECORD_COLUMNS, "action", "target_rows"
    )


def apply_merge_actions(history: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply inserts and updates to the history. Inspection system rows are not shuffled."""
    updates = _with_merge_key(actions.filter(col("action") == "updated"))
    joined = salted_join(
        _with_merge_key(history.filter(~is_from_system())),
        updates.select(*_MERGE_KEY, _null_safe_results().alias("update")),
        _MERGE_KEY,
        "left",
        spread_by=["seq"],
    )
    updated = joined.withColumn(
        "results", coalesce("update", _null_safe_results())["results"]
    )

    # Null out inspection system paths on inserts, or the next merge would not match those rows.
    offline_path = when(~is_from_system(), col("path"))
    inserts = actions.filter(col("action") == "inserted").withColumn(
        "path", offline_path
    )
    parts = [
        history.filter(is_from_system()),
        updated,
        as_history_rows(inserts, history),
    ]
    return union_by_name(parts).select(*history.columns)


def merge_offline(history: DataFrame, offline: DataFrame, output: str) -> DataFrame:
    """Write ``merged_history`` and return the merge action for each deduplicated offline record.

    ``history`` may be the previous version of that table.
    """
    actions = materialize(compute_merge_actions(history, offline))
    write_table(apply_merge_actions(history, actions), output, "merged_history")
    return actions.select(*BUSINESS_KEY, "id", "results", "action", "target_rows")
