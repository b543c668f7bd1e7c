"""Individual transformation steps of the load job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotwatch import schemas
from lotwatch.functions import codes
from lotwatch.functions.predicates import matches, not_in
from lotwatch.operators.columns import drop_columns_strict, union_by_name
from lotwatch.plans import load
from lotwatch.settings import SITE_LOAD
from lotwatch.sources.tables import (
    read_exports,
    read_history,
    read_offline,
    read_reports,
)


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defect reports in a usable workflow phase."""
    return read_reports(spark, data_dir).filter(codes.is_usable_report())


def filter_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter re-inspections and excluded IDs out of the exports. Nulls are kept."""
    is_allowed = not_in(col("inspection_number"), SITE_LOAD.excluded_ids)
    return read_exports(spark, data_dir).filter(
        codes.is_first_inspection() & is_allowed
    )


def filter_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first inspections on or after the start date, numbered above the high-water mark."""
    return read_exports(spark, data_dir).filter(load.is_increment(SITE_LOAD))


def exclude_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out export rows from excluded inspectors. Rows with a null inspector are kept."""
    is_excluded = matches(col("inspector_name"), SITE_LOAD.excluded_inspectors)
    return read_exports(spark, data_dir).filter(~is_excluded)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate export rows, ignoring the export date."""
    return read_exports(spark, data_dir).drop("exported_on").distinct()


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that previous loads added to the history."""
    return load.get_loaded_ids(read_history(spark, data_dir), SITE_LOAD)


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct export rows whose inspection number has not been loaded yet."""
    exports_df = distinct_rows(spark, data_dir)
    loaded_ids_df = distinct_keys(spark, data_dir)
    return load.exclude_loaded_rows(
        exports_df, loaded_ids_df, census=read_exports(spark, data_dir)
    )


def join_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich distinct export rows with their defect reports using a null-safe join."""
    exports_df = distinct_rows(spark, data_dir)
    reports_df = load.prepare_reports_for_join(read_reports(spark, data_dir), SITE_LOAD)
    joined_df = load.join_reports(
        exports_df, reports_df, census=read_exports(spark, data_dir)
    )
    return joined_df.select(
        "inspection_number", "result", "ncmr_number", "defect_code", "comments"
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename export columns to match the history schema."""
    return read_exports(spark, data_dir).withColumnsRenamed(load.HISTORY_COLUMN_MAPPING)


def add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the path and the columns that only offline records populate to the export rows."""
    offline_only_cols = ("factory", "created", "created_by", "modified", "modified_by")
    exports_df = read_exports(spark, data_dir).withColumn("defect_code", lit(None))
    records_df = load.to_history_records(exports_df)
    return records_df.select(
        col("id").alias("inspection_number"), *offline_only_cols, "path"
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the list metadata columns from the offline records."""
    offline_df = read_offline(spark, data_dir)
    return drop_columns_strict(
        offline_df, schemas.LIST_ONLY_COLUMNS, schemas.OFFLINE.name
    )


def union_widening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union export rows and offline records by name, keeping the columns of both."""
    return union_by_name(
        [rename_columns(spark, data_dir), drop_columns(spark, data_dir)]
    )
