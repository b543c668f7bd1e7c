"""Workbook ingestion and file export queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotwatch import schemas
from lotwatch.operators.columns import union_by_name
from lotwatch.scratch import resolve_output_dir
from lotwatch.sources import csv_files, tables


def _read_offline_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    offline_df = tables.read_offline(spark, data_dir).select(*schemas.OFFLINE.columns)
    return offline_df.drop(*schemas.LIST_ONLY_COLUMNS)


def records_csv_handover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the offline records to CSV and read them back."""
    records_df = _read_offline_inspections(spark, data_dir)
    path = csv_files.write_csv(records_df, resolve_output_dir(spark, output), "records")
    return csv_files.read_csv(spark, path, records_df.schema)


def write_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the offline records to a Parquet table and read them back."""
    records_df = _read_offline_inspections(spark, data_dir)
    return tables.write_table(records_df, resolve_output_dir(spark, output), "records")
