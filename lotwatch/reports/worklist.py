"""Reports that combine the six audit lists: a ranked worklist and a diff between two audit runs."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, isnotnull, isnull, lit, struct, when

from lotwatch import schemas
from lotwatch.functions.codes import CLEARED
from lotwatch.operators.joins import join_on, salted_join
from lotwatch.operators.running import add_running_totals
from lotwatch.plans.audit import (
    RankedHistory,
    audit_entries,
    audit_lists,
    prepare_audit_inputs,
)
from lotwatch.plans.history import VENDOR_ITEM_KEY, get_previous_and_current_events
from lotwatch.scratch import materialize
from lotwatch.session import run_concurrently
from lotwatch.settings import AuditSettings


def priority_worklist(
    history: DataFrame, family_map: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Return every vendor-item pair with its audit flags, ranked by priority within its vendor."""
    audit_inputs = prepare_audit_inputs(history, family_map, settings)
    lists_by_name = audit_inputs.lists(settings)
    latest_inspections = audit_inputs.recent_with_family.filter(
        (col("position") == 1) & isnotnull("vendor")
    )
    pairs = materialize(
        latest_inspections.select(*VENDOR_ITEM_KEY, "item_key", "product_family_key")
    )

    def get_list_membership(name: str, keys: list[str]) -> DataFrame:
        entries = lists_by_name[name]
        entries = (
            entries.filter(col("judge") == CLEARED)
            if "judge" in entries.columns
            else entries
        )
        return entries.select(*keys, lit(True).alias(name))

    # Vendor and family keys can be heavily skewed and need salting; the other keys match one or a few pairs.
    joined = pairs
    for name, key in (("overdue", "vendor"), ("product_family", "product_family_key")):
        joined = salted_join(
            joined,
            get_list_membership(name, [key]),
            [key],
            "left",
            spread_by=VENDOR_ITEM_KEY,
            census=pairs,
        )
    for name in ("items", "rek_key"):
        joined = joined.join(
            get_list_membership(name, ["item_key"]), "item_key", "left"
        )
    for name in ("unNewItem", "overdue_6month"):
        joined = joined.join(
            get_list_membership(name, list(VENDOR_ITEM_KEY)),
            list(VENDOR_ITEM_KEY),
            "left",
        )

    flags = {
        "item_open": isnull("items"),
        "family_open": isnull("product_family"),
        "functional": isnotnull("rek_key"),
        "vendor_overdue": isnotnull("overdue"),
        "is_new": isnull("unNewItem"),
        "stale": isnotnull("overdue_6month"),
    }
    flag_count = sum(flag.cast("int") for flag in flags.values())
    flagged = joined.withColumns({**flags, "reasons": flag_count}).select(
        *VENDOR_ITEM_KEY, *flags, "reasons"
    )
    priority_order = [desc("functional"), desc("reasons"), asc("item_number")]
    ranked = add_running_totals(flagged, ["vendor"], priority_order, vendor_rank=lit(1))
    return ranked.drop("vendor_rank_total")


def audit_changes(
    history: DataFrame, family_map: DataFrame, since: date, settings: AuditSettings
) -> DataFrame:
    """Return list additions, removals and status changes relative to an audit of the rows before ``since``."""
    events = get_previous_and_current_events(schemas.HISTORY.conform(history), since)
    ranked = RankedHistory.of(events, settings, marks=("then", "now"))
    audit_tasks = [
        partial(
            audit_lists,
            ranked.marked("then"),
            family_map,
            replace(settings, as_of=since),
        ),
        partial(audit_lists, ranked.marked("now"), family_map, settings),
    ]
    previous_entries, current_entries = map(
        audit_entries, run_concurrently(history.sparkSession, audit_tasks)
    )

    join_keys = ("list_name", "entry", "item_number")
    before = previous_entries.select(*join_keys, struct("judge").alias("before"))
    after = current_entries.select(*join_keys, struct("judge").alias("after"))
    change_type = when(isnull("before"), "entered").when(isnull("after"), "left")
    return (
        join_on(before, after, join_keys, "full")
        .filter(~col("before").eqNullSafe(col("after")))
        .select(
            *join_keys,
            change_type.otherwise("judge_changed").alias("change"),
            col("before.judge").alias("judge_before"),
            col("after.judge").alias("judge_after"),
        )
    )
