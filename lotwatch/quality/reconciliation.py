"""Reconcile the exports, defect reports and history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lotwatch import schemas
from lotwatch.functions import codes
from lotwatch.functions.dates import days_between
from lotwatch.functions.predicates import null_as_false
from lotwatch.operators.columns import union_by_name
from lotwatch.operators.joins import salted_join
from lotwatch.plans import load
from lotwatch.plans.history import get_system_inspections
from lotwatch.settings import LoadSettings
from lotwatch.upkeep.incremental_load import compute_high_water_marks


def load_outcomes(
    exports: DataFrame, history: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Count each export's rows by load outcome: ``new``, or the first reason they are dropped.

    Every row that passes the filters is first counted as ``repeat``. A -1/+1 adjustment then moves
    the earliest occurrence of each to its actual outcome, which avoids ranking duplicates.
    """
    inspection_number = col("inspection_number")
    filter_outcome = (
        when(~codes.is_first_inspection(), "reinspection")
        .when(~null_as_false(col("date") >= settings.start_date), "before_start")
        .when(
            ~null_as_false(inspection_number > settings.high_water_mark), "below_mark"
        )
        .otherwise("repeat")
    )
    initial_outcomes = exports.select(
        "exported_on", filter_outcome.alias("outcome"), lit(1).alias("rows")
    )

    increment = exports.filter(load.is_increment(settings))
    dedup_columns = schemas.EXPORT_SHEET.columns
    first_occurrences = increment.groupBy(*dedup_columns).agg(
        F.min("exported_on").alias("exported_on")
    )
    loaded_ids = load.get_loaded_ids(history, settings).withColumn(
        "inspection_number", col("id")
    )
    outcome = (
        when(isnotnull("id"), "loaded")
        .when(load.has_invalid_manufacturing_date(), "quarantined")
        .when(
            load.is_excluded(inspection_number, col("inspector_name"), settings),
            "excluded",
        )
        .otherwise("new")
    )
    count_deltas = create_map(lit("repeat"), lit(-1), outcome, lit(1))
    adjustments = salted_join(
        first_occurrences,
        loaded_ids,
        ["inspection_number"],
        "left",
        spread_by=dedup_columns,
        census=increment,
    ).select("exported_on", explode(count_deltas).alias("outcome", "rows"))

    return (
        initial_outcomes.unionByName(adjustments)
        .groupBy("exported_on", "outcome")
        .agg(F.sum("rows").alias("row_count"))
        .filter(col("row_count") > 0)
    )


def find_missed_late_rows(
    exports: DataFrame, history: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Return inspections first exported after the high-water mark passed them and never loaded."""
    high_water_marks = compute_high_water_marks(exports, settings).select(
        col("exported_on").alias("first_exported_on"), col("mark_before").alias("mark")
    )
    history_ids = history.filter(codes.is_from_system()).select(
        col("id").alias("inspection_number")
    )
    return (
        exports.filter(load.is_eligible(settings))
        .groupBy("inspection_number")
        .agg(
            F.min("exported_on").alias("first_exported_on"), F.min("date").alias("date")
        )
        .join(broadcast(high_water_marks), "first_exported_on")
        .filter(col("inspection_number") <= col("mark"))
        .join(history_ids.distinct(), "inspection_number", "left_anti")
        .select(
            "inspection_number",
            "first_exported_on",
            "mark",
            col("date").alias("inspection_date"),
            days_between("date", "first_exported_on").alias("days_late"),
        )
    )


def reconcile_reports(exports: DataFrame, reports: DataFrame) -> DataFrame:
    """Count export rows and reports per report number, and classify how they join in the load."""
    flagged_reports = reports.select(
        "ncmr_number", null_as_false(codes.is_usable_report()).alias("usable")
    )
    combined = union_by_name([exports.select("ncmr_number"), flagged_reports])
    state = (
        when(col("reports") == 0, "no_report")
        .when(col("export_rows") == 0, "not_cited")
        .when(col("usable_reports") == 0, "not_usable")
        .when(col("usable_reports") > 1, "multiplies")
        .otherwise("ok")
    )
    return (
        combined.filter(isnotnull("ncmr_number"))
        .groupBy("ncmr_number")
        .agg(
            count_if(isnull("usable")).alias("export_rows"),
            count("usable").alias("reports"),
            count_if("usable").alias("usable_reports"),
        )
        .withColumn("state", state)
    )


def find_result_drift(exports: DataFrame, history: DataFrame) -> DataFrame:
    """Return loaded inspections whose result differs from their latest exported result.

    If export rows tie on the export date, a failing result takes precedence.
    """
    export_result = struct(
        "exported_on", codes.recode_result(col("result")).alias("results")
    )
    latest_results = (
        exports.filter(col("result").isin(*codes.EXPORT_RESULTS))
        .groupBy(col("inspection_number").alias("id"))
        .agg(F.max(export_result).alias("export"))
    )
    return (
        get_system_inspections(history)
        .join(latest_results, "id")
        .filter(col("results") != col("export.results"))
        .select(
            "id",
            col("seq").alias("history_seq"),
            col("results").alias("history_results"),
            col("export.results").alias("export_results"),
            "export.exported_on",
        )
    )
