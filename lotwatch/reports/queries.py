"""Entry points that run each report on a data directory with the site's default settings."""

from pyspark.sql import DataFrame, SparkSession

from lotwatch.plans.audit import recent_inspections
from lotwatch.plans.history import (
    events,
    get_exemptions,
    inspections,
    inspections_with_family,
)
from lotwatch.reports import (
    defects,
    estimates,
    registers,
    standing,
    streaks,
    tracing,
    trends,
    worklist,
)
from lotwatch.scratch import resolve_output_dir
from lotwatch.settings import SITE_AUDIT, SITE_PREVIOUS_AUDIT_DATE
from lotwatch.sources.tables import (
    read_exports,
    read_family_map,
    read_history,
    read_reports,
)


def _inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections(read_history(spark, data_dir))


def sort_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full history as a register, sorted and numbered by vendor, item and date."""
    return registers.write_register(
        read_history(spark, data_dir), resolve_output_dir(spark, output)
    )


def vendor_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's position in its vendor's timeline and the days until the next event."""
    return registers.vendor_event_gaps(
        events(read_history(spark, data_dir)), SITE_AUDIT.as_of
    )


def last_five_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent inspections that determine each item's clearance status."""
    return recent_inspections(
        _inspections(spark, data_dir), "item_key", SITE_AUDIT
    ).select(
        "item_key", "position", "seq", "id", "inspection_date", "results", "reject_code"
    )


def item_status_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clearance status of every vendor-item pair, including pairs with no passes."""
    return standing.compute_vendor_item_status(
        _inspections(spark, data_dir), SITE_AUDIT
    )


def item_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor-item pair's status history as validity periods."""
    return standing.build_status_periods(_inspections(spark, data_dir), SITE_AUDIT)


def exemption_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each exempted delivery's item had passed its five preceding inspections."""
    history = read_history(spark, data_dir)
    return standing.get_status_before_exemptions(
        get_exemptions(history), inspections(history), SITE_AUDIT
    )


def open_inspection_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pending inspection is eligible to be skipped."""
    return standing.triage_pending_inspections(
        read_exports(spark, data_dir), _inspections(spark, data_dir), SITE_AUDIT
    )


def alternate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleared vendors for items with a recent reject from another vendor."""
    return standing.find_alternate_sources(_inspections(spark, data_dir), SITE_AUDIT)


def accept_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor-item pair's current and longest pass streaks and the passes needed to clear."""
    return streaks.accept_streaks(_inspections(spark, data_dir), SITE_AUDIT)


def last_n_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inspections saved and rejects missed by skipping after one to ten consecutive passes."""
    return streaks.backtest_skip_rule(_inspections(spark, data_dir), SITE_AUDIT)


def priority_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the six audit lists into one ranked list of items per vendor."""
    history = read_history(spark, data_dir)
    family_map = read_family_map(spark, data_dir)
    return worklist.priority_worklist(history, family_map, SITE_AUDIT)


def audit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list entries that were added, were removed or changed status since the previous audit."""
    history = read_history(spark, data_dir)
    family_map = read_family_map(spark, data_dir)
    return worklist.audit_changes(
        history, family_map, SITE_PREVIOUS_AUDIT_DATE, SITE_AUDIT
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's quarterly volume, reject rate, rejected quantity, trend and rank."""
    return trends.vendor_scorecard(_inspections(spark, data_dir))


def reject_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reject rates by division, product family and year, with subtotals."""
    history = read_history(spark, data_dir)
    family_map = read_family_map(spark, data_dir)
    return trends.compute_reject_rate_rollup(
        inspections_with_family(history, family_map)
    )


def rolling_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's reject rate over the trailing 90 days."""
    return trends.rolling_reject_rate(_inspections(spark, data_dir))


def reject_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a vendor's reject rate exceeds the control limit from its previous 12 months."""
    return trends.build_control_chart(_inspections(spark, data_dir))


def reject_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a sustained increase in a vendor's rejects was detected."""
    return trends.compute_drift_alarms(_inspections(spark, data_dir))


def time_to_first_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time to first reject for newly sourced items, by cohort year."""
    return trends.estimate_time_to_first_reject(_inspections(spark, data_dir))


def defect_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each division's defect codes by their share of its rejects."""
    return defects.compute_defect_pareto(_inspections(spark, data_dir))


def defect_disposition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate defect categories and dispositions per year."""
    return defects.build_disposition_matrix(read_reports(spark, data_dir))


def defect_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find defect codes that tend to co-occur for a vendor."""
    return defects.mine_association_rules(read_history(spark, data_dir))


def reject_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries released within 30 days of a functional reject, with their destinations."""
    return tracing.reject_exposure(
        read_history(spark, data_dir), SITE_AUDIT.watched_code
    )


def reinspection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed lot's re-inspection result and days to re-inspection."""
    return tracing.reinspection_outcomes(read_exports(spark, data_dir))


def lot_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all lots linked to a functional reject through shared purchase orders, to scope a hold."""
    return tracing.trace_lots(read_history(spark, data_dir), SITE_AUDIT.watched_code)


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct vendors, items and lots inspected per division and year."""
    return estimates.estimate_coverage(read_history(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the gaps between an item's events, per division."""
    return estimates.estimate_gap_quantiles(
        read_history(spark, data_dir), SITE_AUDIT.stale_days
    )


def approx_frequent_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items that account for a significant share of all reject records."""
    return estimates.find_frequent_rejects(read_history(spark, data_dir))


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 5% sample of exempted deliveries, stratified by division."""
    return estimates.draw_spot_check_sample(read_history(spark, data_dir))
