"""Profiles of each cleaning rule: distinct input values, their outputs and their row counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lotwatch.functions import codes, conversion, dates, text
from lotwatch.plans.audit import is_stale
from lotwatch.plans.history import get_inspected_rows
from lotwatch.settings import SITE_AUDIT, SITE_LOAD
from lotwatch.sources.tables import (
    read_exports,
    read_family_map,
    read_history,
    read_offline,
    read_reports,
    read_workbooks,
)
from lotwatch.sources.workbooks import cell_texts


def _summarize_transform(
    df: DataFrame, *input_cols: str, **derived_cols: Column
) -> DataFrame:
    return (
        df.groupBy(*input_cols)
        .agg(count("*").alias("row_count"))
        .withColumns(derived_cols)
    )


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from vendor names."""
    return _summarize_transform(
        read_history(spark, data_dir), "vendor", stripped=text.strip("vendor")
    )


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip and uppercase item numbers, as the audit does before comparing them."""
    key = text.normalize_key("item_number")
    return _summarize_transform(
        read_history(spark, data_dir), "item_number", normalized=key
    )


def pad_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the leading zeros of exported part numbers."""
    padded = text.pad_item(text.strip("part_number"), SITE_LOAD.item_width)
    return _summarize_transform(
        read_exports(spark, data_dir), "part_number", padded=padded
    )


def canonical_defect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map free-text defect codes to their canonical categories."""
    canonical = codes.canonical_defect("defect_code")
    return _summarize_transform(
        read_reports(spark, data_dir), "defect_code", canonical=canonical
    )


def recode_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map dispositions to the values used in the history table."""
    recoded = codes.recode_disposition(col("disposition_type"))
    return _summarize_transform(
        read_reports(spark, data_dir), "disposition_type", recorded=recoded
    )


def recode_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map exported results to the values used in the history table."""
    recoded = codes.recode_result(col("result"))
    return _summarize_transform(
        read_exports(spark, data_dir), "result", recorded=recoded
    )


def concat_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate report fields with commas, yielding null if any field is missing."""
    input_cols = ("ncmr_number", "disposition_type", "defect_code")
    concatenated = text.concat_strict(*input_cols, separator=",")
    return _summarize_transform(
        read_reports(spark, data_dir), *input_cols, joined=concatenated
    )


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the composite key for each cleaned item number and vendor."""
    inspected_df = get_inspected_rows(read_history(spark, data_dir))
    return _summarize_transform(
        inspected_df, "item_number", "vendor", item_key=text.vendor_key("item_number")
    )


def remove_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert exported divisions to the division numbers used in the history table."""
    division_number = codes.division_number("division")
    return _summarize_transform(
        read_exports(spark, data_dir), "division", recorded=division_number
    )


def null_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the reject code to null for accepted offline records."""
    reject_code = codes.reject_code_unless_accepted(col("reject_code"), col("results"))
    return _summarize_transform(
        read_offline(spark, data_dir), "results", "reject_code", kept=reject_code
    )


def fill_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize product families for use in family keys, filling nulls with a placeholder."""
    family = text.fill_null(text.normalize_key("product_family"), text.NO_FAMILY)
    return _summarize_transform(
        read_family_map(spark, data_dir), "product_family", spelled=family
    )


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the manufacture date from each exported year and month, and flag invalid pairs."""
    input_cols = ("manufacturing_year", "manufacturing_month")
    return _summarize_transform(
        read_exports(spark, data_dir),
        *input_cols,
        manufacture_date=dates.month_start(*map(col, input_cols)),
        impossible=dates.is_invalid_year_month(*map(col, input_cols)),
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw id and date strings of the offline workbooks with their parsed values."""
    sheets_df = cell_texts(read_workbooks(spark, data_dir), ["offline"]).dropna(
        subset="row_number"
    )
    return _summarize_transform(
        sheets_df.selectExpr(
            "cells['id'] AS id_text", "cells['inspection_date'] AS date_text"
        ),
        "id_text",
        "date_text",
        id=conversion.parse_integer(col("id_text")),
        inspection_date=conversion.parse_date(col("date_text")),
    )


def age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age in days of each inspection date as of the audit date."""
    age = dates.age_days("inspection_date", SITE_AUDIT.as_of)
    return _summarize_transform(
        read_history(spark, data_dir), "inspection_date", age_days=age
    )


def threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inspection dates past the staleness threshold. Null dates are not stale."""
    return age_days(spark, data_dir).withColumn("stale", is_stale(SITE_AUDIT))
