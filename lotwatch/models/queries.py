"""Run the models on a data directory. Predictive models are applied to a holdout period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotwatch.models import anomalies, defect_codes, reject_risk, severity
from lotwatch.models.family_suggestions import suggest_families
from lotwatch.models.forecast import forecast_volume
from lotwatch.models.segments import segment_vendors
from lotwatch.models.themes import compute_theme_trends
from lotwatch.plans.history import inspections
from lotwatch.scratch import resolve_output_dir
from lotwatch.settings import SITE_AUDIT
from lotwatch.sources.tables import read_family_map, read_history, read_reports

_CURRENT_YEAR_START = date(SITE_AUDIT.as_of.year, 1, 1)
_TWELVE_MONTHS_AGO = date(SITE_AUDIT.as_of.year - 1, SITE_AUDIT.as_of.month, 1)


def reject_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score reject risk for the last twelve months of inspections, training on earlier ones."""
    inspections_df = inspections(read_history(spark, data_dir))
    return reject_risk.train_and_score(
        inspections_df, _TWELVE_MONTHS_AGO, resolve_output_dir(spark, output)
    )


def defect_code_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a category for this year's defect reports and for uncategorized reports."""
    reports = read_reports(spark, data_dir)
    return defect_codes.train_and_classify(
        reports, _CURRENT_YEAR_START, resolve_output_dir(spark, output)
    )


def family_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a product family for each item based on similar items."""
    return suggest_families(
        read_history(spark, data_dir), read_family_map(spark, data_dir)
    )


def vendor_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster vendors into five segments by their reject, exemption and offline rates."""
    return segment_vendors(
        read_history(spark, data_dir), resolve_output_dir(spark, output)
    )


def inspection_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each division's inspections for the first half of this year from earlier years."""
    return forecast_volume(
        inspections(read_history(spark, data_dir)), _CURRENT_YEAR_START
    )


def inspector_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each inspector's reject rate, adjusted for vendor mix."""
    return severity.estimate_inspector_severity(
        inspections(read_history(spark, data_dir))
    )


def unusual_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each history record relative to its vendor and item."""
    return anomalies.score_anomalies(read_history(spark, data_dir))


def defect_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract failure themes from reject descriptions, per vendor and quarter."""
    return compute_theme_trends(
        inspections(read_history(spark, data_dir)), read_reports(spark, data_dir)
    )
