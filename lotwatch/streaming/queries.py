"""Streaming entry points. Each processes all available input in a data directory, then stops."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lotwatch.plans.load import get_loaded_ids
from lotwatch.schemas import EXPORTS, HISTORY, REPORTS, Schema
from lotwatch.scratch import resolve_output_dir
from lotwatch.settings import SITE_AUDIT, SITE_LOAD
from lotwatch.sources.tables import input_path, read_history, read_reports
from lotwatch.streaming.exports import (
    FailureBurstsJob,
    NewInspectionsJob,
    PartStatusJob,
    ReportMatchingJob,
    WeeklyResultsJob,
)
from lotwatch.streaming.history import HistoryDedupJob, StaleItemsJob, VendorSessionsJob
from lotwatch.streaming.job import read_stream


def _read_input_stream(spark: SparkSession, data_dir: str, schema: Schema) -> DataFrame:
    return read_stream(spark, input_path(data_dir, schema), schema)


def stream_new_inspections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean export rows as they arrive, and append each new record exactly once."""
    settings = replace(SITE_LOAD, match_unnumbered_reports=False)
    reports_df = read_reports(spark, data_dir)
    loaded_ids_df = get_loaded_ids(read_history(spark, data_dir), settings)
    job = NewInspectionsJob(
        spark, resolve_output_dir(spark, output), reports_df, loaded_ids_df, settings
    )
    return job.catch_up(_read_input_stream(spark, data_dir, EXPORTS))


def stream_item_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each supplier part's clearance status from its last five exported inspections."""
    job = PartStatusJob(spark, resolve_output_dir(spark, output), SITE_AUDIT)
    return job.catch_up(_read_input_stream(spark, data_dir, EXPORTS))


def stream_weekly_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count passes and failures per division and week, routing late rows to a separate sink."""
    job = WeeklyResultsJob(spark, resolve_output_dir(spark, output))
    return job.catch_up(_read_input_stream(spark, data_dir, EXPORTS))


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when a supplier fails three or more inspections within four weeks."""
    job = FailureBurstsJob(spark, resolve_output_dir(spark, output))
    return job.catch_up(_read_input_stream(spark, data_dir, EXPORTS))


def stream_ncmr_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join failures to defect reports opened within 30 days, keeping unmatched failures."""
    job = ReportMatchingJob(spark, resolve_output_dir(spark, output))
    return job.catch_up(
        _read_input_stream(spark, data_dir, EXPORTS),
        _read_input_stream(spark, data_dir, REPORTS),
    )


def stream_history_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally deduplicate inspections from history rows arriving in any order."""
    job = HistoryDedupJob(spark, resolve_output_dir(spark, output))
    return job.catch_up(_read_input_stream(spark, data_dir, HISTORY))


def stream_stale_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each vendor-item pair's last activity and report those inactive for over 180 days."""
    job = StaleItemsJob(spark, resolve_output_dir(spark, output), SITE_AUDIT)
    return job.catch_up(_read_input_stream(spark, data_dir, HISTORY))


def stream_vendor_spells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each vendor's incoming events into sessions separated by gaps of over 90 days."""
    job = VendorSessionsJob(spark, resolve_output_dir(spark, output), SITE_AUDIT)
    return job.catch_up(_read_input_stream(spark, data_dir, HISTORY))
