"""Data quality queries that run against a data directory with the site's default settings."""

from pyspark.sql import DataFrame, SparkSession
from lotwatch.quality import (
    duplicates,
    impact,
    keys,
    reconciliation,
    validation,
    vendor_identity,
)
from lotwatch.quality.conflicts import find_row_conflicts
from lotwatch.scratch import resolve_output_dir
from lotwatch.settings import SITE_AUDIT, SITE_LOAD
from lotwatch.sources.tables import (
    read_exports,
    read_family_map,
    read_history,
    read_reports,
    read_workbooks,
)


def validate_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid history rows and return the rules that each one violates."""
    output = resolve_output_dir(spark, output)
    return validation.run_validation(
        read_history(spark, data_dir), output, SITE_AUDIT.as_of
    )


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each export by load outcome."""
    exports = read_exports(spark, data_dir)
    history = read_history(spark, data_dir)
    return reconciliation.load_outcomes(exports, history, SITE_LOAD)


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving inspections at or below the high-water mark that were never loaded."""
    exports = read_exports(spark, data_dir)
    history = read_history(spark, data_dir)
    return reconciliation.find_missed_late_rows(exports, history, SITE_LOAD)


def ncmr_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag defect report numbers that are missing, unreferenced, unusable or cause join fan-out."""
    exports = read_exports(spark, data_dir)
    reports = read_reports(spark, data_dir)
    return reconciliation.reconcile_reports(exports, reports)


def export_history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspections whose result changed in the export after they were loaded."""
    return reconciliation.find_result_drift(
        read_exports(spark, data_dir), read_history(spark, data_dir)
    )


def discarded_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows dropped by deduplication, each paired with the retained row."""
    return duplicates.discarded_duplicates(read_history(spark, data_dir))


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspections recorded both in the system and offline, which the audit double-counts."""
    return duplicates.cross_source_duplicates(read_history(spark, data_dir))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct item-vendor pairs that share the same audit key."""
    return keys.key_collisions(read_history(spark, data_dir))


def unmapped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspected items that have no product family, with the reason."""
    return keys.find_unmapped_items(
        read_history(spark, data_dir), read_family_map(spark, data_dir)
    )


def vendor_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of vendor names with an edit distance of one."""
    return vendor_identity.find_fuzzy_name_matches(read_history(spark, data_dir))


def vendor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the names that belong to the same vendor across name and code changes."""
    return vendor_identity.cluster_vendor_identities(read_history(spark, data_dir))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item verdicts that would change if later corrections of an inspection were kept."""
    return impact.correction_impact(read_history(spark, data_dir), SITE_AUDIT)


def spelling_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item verdicts that would change if vendor names were normalized."""
    return impact.compute_spelling_impact(read_history(spark, data_dir), SITE_AUDIT)
