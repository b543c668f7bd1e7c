"""Entry points that run the maintenance jobs on a data directory with the site's settings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwatch.functions.predicates import null_as_false
from lotwatch.plans.history import build_family_dimension
from lotwatch.plans.load import clean_reports
from lotwatch.scratch import resolve_output_dir
from lotwatch.settings import SITE_AUDIT, SITE_LOAD, SITE_PREVIOUS_AUDIT_DATE
from lotwatch.sources.tables import (
    read_exports,
    read_family_map,
    read_history,
    read_offline,
    read_reports,
    read_workbooks,
)
from lotwatch.upkeep.backfill import backfill_snapshots
from lotwatch.upkeep.code_backfill import backfill_codes
from lotwatch.upkeep.compaction import compact_history
from lotwatch.upkeep.export_upsert import CurrentInspectionsTable
from lotwatch.upkeep.family_refresh import refresh_families
from lotwatch.upkeep.incremental_load import IncrementalLoad
from lotwatch.upkeep.offline_merge import merge_offline
from lotwatch.upkeep.status_refresh import ItemStatusTable, diff_verdicts

_LAST_YEAR_END = date(SITE_AUDIT.as_of.year - 1, 12, 31)


def incremental_load_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load exports through last year, resume from the stored watermark, and return the load log."""
    exports = read_exports(spark, data_dir)
    output = resolve_output_dir(spark, output)
    IncrementalLoad(spark, output, SITE_LOAD).run(exports, through=_LAST_YEAR_END)
    return IncrementalLoad(spark, output, SITE_LOAD).run(exports)


def export_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert this year's exports into earlier ones and return each inspection's current row."""
    exports = read_exports(spark, data_dir)
    current_table = CurrentInspectionsTable(spark, resolve_output_dir(spark, output))
    current_table.merge(exports.filter(col("exported_on") <= _LAST_YEAR_END))
    return current_table.merge(exports.filter(col("exported_on") > _LAST_YEAR_END))


def offline_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert offline records into the history and report each as inserted, updated or unchanged."""
    history = read_history(spark, data_dir)
    offline = read_offline(spark, data_dir)
    return merge_offline(history, offline, resolve_output_dir(spark, output))


def family_map_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the family map from the workbooks and return each material's new and old family."""
    families = build_family_dimension(read_family_map(spark, data_dir))
    return refresh_families(
        families, read_workbooks(spark, data_dir), resolve_output_dir(spark, output)
    )


def item_status_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store item statuses as of the previous audit, apply the remaining rows, and return a diff."""
    history = read_history(spark, data_dir)
    before_previous_audit = null_as_false(
        col("inspection_date") < SITE_PREVIOUS_AUDIT_DATE
    )
    status_table = ItemStatusTable(spark, resolve_output_dir(spark, output), SITE_AUDIT)
    before = status_table.refresh(history.filter(before_previous_audit))
    return diff_verdicts(
        before, status_table.refresh(history.filter(~before_previous_audit))
    )


def item_status_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill each vendor's cleared and idle items for all completed months since load start."""
    last_month_end = SITE_AUDIT.as_of.replace(day=1) - timedelta(days=1)
    history = read_history(spark, data_dir)
    output = resolve_output_dir(spark, output)
    return backfill_snapshots(
        history, output, SITE_LOAD.start_date, last_month_end, SITE_AUDIT
    )


def reject_code_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing codes on loaded rejects and report the items the watch list had missed."""
    history = read_history(spark, data_dir)
    exports = read_exports(spark, data_dir)
    reports = clean_reports(read_reports(spark, data_dir), SITE_LOAD.report_rules)
    return backfill_codes(
        history, exports, reports, resolve_output_dir(spark, output), SITE_AUDIT
    )


def history_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the history and rewrite it by year, leaving all derived lists unchanged."""
    return compact_history(
        read_history(spark, data_dir), resolve_output_dir(spark, output)
    )
