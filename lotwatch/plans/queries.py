"""Load and audit queries that run against a data directory with the site's default settings."""

from pyspark.sql import DataFrame, SparkSession

from lotwatch import schemas
from lotwatch.plans import audit, load
from lotwatch.plans.history import (
    events,
    build_family_dimension,
    inspections,
    inspections_with_family,
)
from lotwatch.scratch import resolve_output_dir
from lotwatch.settings import SITE_AUDIT, SITE_HEADERS, SITE_LOAD
from lotwatch.sources.csv_files import read_csv, write_csv
from lotwatch.sources.tables import (
    read_family_map,
    read_history,
    read_reports,
    read_workbooks,
)

_RECORD_COLUMNS = (*schemas.NEW_RECORDS.columns, "visit_type")


def _run_load(
    spark: SparkSession, data_dir: str, inputs: load.LoadInputs, output: str | None
) -> DataFrame:
    loaded_ids = load.get_loaded_ids(read_history(spark, data_dir), SITE_LOAD)
    records = load.run_load(
        inputs, loaded_ids, resolve_output_dir(spark, output), SITE_LOAD
    )
    return records.select(*_RECORD_COLUMNS)


def clean_ncmr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usable defect reports with a standardized disposition, category and comment."""
    return load.clean_reports(read_reports(spark, data_dir), SITE_LOAD.report_rules)


def new_inspections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the load and return the cleaned export and offline records to add to the history."""
    return _run_load(
        spark, data_dir, load.LoadInputs.from_tables(spark, data_dir), output
    )


def load_from_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the load directly from the source workbooks."""
    inputs = load.LoadInputs.from_workbooks(read_workbooks(spark, data_dir))
    return _run_load(spark, data_dir, inputs, output)


def product_family_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's product family from its latest entry in the family map."""
    return build_family_dimension(read_family_map(spark, data_dir))


def inspected_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized, deduplicated inspections with their product family and keys."""
    enriched = inspections_with_family(
        read_history(spark, data_dir), read_family_map(spark, data_dir)
    )
    return enriched.select(
        "seq",
        *schemas.AUDIT_COLUMNS,
        "branch",
        "product_family",
        "item_key",
        "product_family_key"
    )


def activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vendor activity: inspections and exempted deliveries."""
    return events(read_history(spark, data_dir))


def item_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each vendor's items have passed five consecutive inspections."""
    return audit.compute_key_status(
        inspections(read_history(spark, data_dir)), "item_key", SITE_AUDIT
    )


def family_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each vendor's product families have passed five consecutive inspections."""
    enriched = inspections_with_family(
        read_history(spark, data_dir), read_family_map(spark, data_dir)
    )
    return audit.compute_key_status(enriched, "product_family_key", SITE_AUDIT)


def functional_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item keys with a functional defect in their last five inspections."""
    return audit.functional_rejects(
        inspections(read_history(spark, data_dir)), SITE_AUDIT
    )


def overdue_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendors inactive for over 90 days, or with fewer than four events since such a gap."""
    return audit.overdue_vendors(events(read_history(spark, data_dir)), SITE_AUDIT)


def established_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor-item pairs with five or more inspections in the last five years."""
    return audit.find_established_items(
        inspections(read_history(spark, data_dir)), SITE_AUDIT
    )


def stale_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor-item pairs with no activity for over 180 days."""
    return audit.stale_items(events(read_history(spark, data_dir)), SITE_AUDIT)


def audit_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the audit, write the six audit lists and return all their entries."""
    history = read_history(spark, data_dir)
    family_map = read_family_map(spark, data_dir)
    audit_lists = audit.run_audit(
        history, family_map, resolve_output_dir(spark, output), SITE_AUDIT
    )
    return audit.audit_entries(audit_lists)


def write_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the six audit lists as named tables and return row counts per list and verdict."""
    entries = audit_status(spark, data_dir, output)
    return (
        entries.groupBy("list_name", "judge")
        .count()
        .withColumnRenamed("count", "row_count")
    )
