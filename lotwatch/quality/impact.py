"""Find the verdicts affected by data quality issues in the history, to help prioritize fixes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lower, regexp_replace

from lotwatch.functions.text import blank_to_null
from lotwatch.operators.joins import join_on
from lotwatch.operators.ranking import first_per_key
from lotwatch.plans.history import (
    VENDOR_ITEM_KEY,
    deduplicate_inspections,
    duplicate_group,
    get_inspected_rows,
    inspections,
)
from lotwatch.reports.standing import compute_vendor_item_status
from lotwatch.settings import AuditSettings


def _compute_verdicts(
    inspected: DataFrame, verdict_column: str, settings: AuditSettings
) -> DataFrame:
    return compute_vendor_item_status(inspected, settings).select(
        *VENDOR_ITEM_KEY, col("judge").alias(verdict_column)
    )


def correction_impact(history: DataFrame, settings: AuditSettings) -> DataFrame:
    """Return vendor-item pairs whose verdict would change if the last stored duplicate were kept.

    A verdict is null when a correction changes the vendor or item and leaves a pair with no rows.
    """
    corrected = first_per_key(
        get_inspected_rows(history), [duplicate_group()], [desc("seq")]
    )
    return (
        _compute_verdicts(inspections(history), "judge", settings)
        .join(
            _compute_verdicts(corrected, "judge_if_corrected", settings),
            list(VENDOR_ITEM_KEY),
            "full",
        )
        .filter(~col("judge").eqNullSafe(col("judge_if_corrected")))
    )


def compute_spelling_impact(history: DataFrame, settings: AuditSettings) -> DataFrame:
    """Return vendor-item pairs whose verdict would change if vendor names were normalized.

    Normalization removes differences in case, spacing and punctuation.
    """
    alphanumeric_name = blank_to_null(
        lower(regexp_replace("vendor", r"[^\p{L}\p{N}]+", ""))
    )
    normalized_name = coalesce(alphanumeric_name, "vendor")
    normalized_inspections = deduplicate_inspections(
        get_inspected_rows(history).withColumn("vendor", normalized_name)
    )
    normalized_verdicts = _compute_verdicts(
        normalized_inspections, "judge_if_unified", settings
    ).withColumnRenamed("vendor", "name")
    current_verdicts = _compute_verdicts(
        inspections(history), "judge", settings
    ).withColumn("name", normalized_name)
    return (
        join_on(current_verdicts, normalized_verdicts, ["name", "item_number"], "left")
        .filter(~col("judge").eqNullSafe(col("judge_if_unified")))
        .drop("name")
    )
