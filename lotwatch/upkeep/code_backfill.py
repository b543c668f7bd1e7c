"""Backfill defect codes on already loaded rejects from late-arriving reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, isnull, lit, min_by, struct

from lotwatch.functions.codes import is_from_system, is_rejected
from lotwatch.functions.predicates import null_as_false
from lotwatch.functions.text import fill_null, vendor_key
from lotwatch.operators.joins import salted_join
from lotwatch.plans.audit import functional_rejects, recent_inspections
from lotwatch.plans.history import normalize_vendor_item, inspections
from lotwatch.scratch import materialize
from lotwatch.settings import AuditSettings
from lotwatch.sources.tables import write_table


def _aggregate_reported_codes(
    exports_df: DataFrame, reports_df: DataFrame, preferred_code: str
) -> DataFrame:
    """Return the distinct code count (``codes``) and selected reject code per inspection ``id``."""
    report_refs_df = exports_df.select(
        col("inspection_number").alias("id"), "ncmr_number"
    ).dropna()
    report_codes_df = (
        reports_df.select("ncmr_number", "defect_code").dropna().distinct()
    )
    code = col("defect_code")
    joined_df = salted_join(
        report_refs_df.distinct(),
        report_codes_df,
        ["ncmr_number"],
        "inner",
        spread_by=["id"],
        census=report_refs_df,
    )
    return joined_df.groupBy("id").agg(
        count_distinct(code).alias("codes"),
        min_by(code, struct(code != preferred_code, code)).alias("reject_code"),
    )


def backfill_codes(
    history_df: DataFrame,
    exports_df: DataFrame,
    reports_df: DataFrame,
    output: str,
    settings: AuditSettings,
) -> DataFrame:
    """Write ``coded_history``, filling null codes on system-sourced rejects from their reports.

    ``reports_df`` must already be cleaned. Given several codes, the watched code takes priority;
    otherwise the smallest is used. Returns the previously uncoded rejects, with a flag showing
    whether the backfill added their item to the watch list.
    """
    is_uncoded = null_as_false(is_rejected()) & is_from_system() & isnull("reject_code")
    codes_df = materialize(
        _aggregate_reported_codes(exports_df, reports_df, settings.watched_code)
    )
    uncoded_df = history_df.filter(is_uncoded).drop("reject_code")
    backfilled_df = materialize(
        salted_join(uncoded_df, codes_df, ["id"], "left", spread_by=["seq"])
    )
    coded_history_df = history_df.filter(~is_uncoded).unionByName(
        backfilled_df, allowMissingColumns=True
    )
    # Codes do not affect recency, so the before and after watch lists can share one ranking.
    required_cols = (
        "item_key",
        "inspection_date",
        "branch",
        "id",
        "seq",
        "reject_code",
        "codes",
    )
    recent_df = recent_inspections(inspections(coded_history_df), "item_key", settings)
    recent_df = materialize(recent_df.select(*required_cols))
    write_table(coded_history_df.drop("codes"), output, "coded_history")

    previously_listed_df = functional_rejects(
        recent_df.filter(isnull("codes")), settings
    )
    newly_listed_df = functional_rejects(recent_df, settings).subtract(
        previously_listed_df
    )
    keyed_df = normalize_vendor_item(backfilled_df).withColumn(
        "item_key", vendor_key("item_number")
    )
    flagged_df = newly_listed_df.withColumn("newly_listed", lit(True))
    return salted_join(
        keyed_df, flagged_df, ["item_key"], "left", spread_by=["seq"]
    ).select(
        "seq",
        "id",
        fill_null("codes", 0).alias("codes"),
        "reject_code",
        "item_key",
        null_as_false(col("newly_listed")).alias("newly_listed"),
    )
