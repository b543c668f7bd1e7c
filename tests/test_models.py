"""Model tests: holdout performance, comparison with exact solutions, and target leakage."""

from collections import Counter
from datetime import date
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lotwatch import schemas
from lotwatch.models import defect_codes, reject_risk
from lotwatch.models.anomalies import score_anomalies
from lotwatch.models.family_suggestions import suggest_families
from lotwatch.models.forecast import forecast_volume
from lotwatch.models.segments import FEATURES, segment_vendors
from lotwatch.models.severity import estimate_inspector_severity
from lotwatch.models.themes import NO_THEME, compute_theme_trends
from lotwatch.plans.history import inspections
from lotwatch.sources.tables import read_family_map, read_history, read_reports
from tests.support import assert_same_rows, days_ago, history, table, values


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~labels).sum()
    )


def test_risk_model_beats_vendor_baseline_and_saved_model_scores_open_deliveries(
    spark, sample_dir, output
):
    cutoff = date(2023, 7, 1)
    inspections_df = inspections(read_history(spark, sample_dir))
    dated_pdf = to_pandas(inspections_df.dropna(subset="inspection_date"))
    scored_pdf = to_pandas(
        reject_risk.train_and_score(inspections_df, cutoff, output)
    ).merge(dated_pdf, on="seq")
    train_pdf = dated_pdf[dated_pdf.inspection_date < cutoff].eval(
        "rejected = results == 'R'"
    )
    vendor_rates = train_pdf.groupby("vendor").rejected.mean()
    baseline = scored_pdf.vendor.map(vendor_rates).fillna(train_pdf.rejected.mean())

    assert len(scored_pdf) == len(dated_pdf) - len(train_pdf)
    labels = scored_pdf.rejected
    assert compute_roc_auc(labels, scored_pdf.risk) > compute_roc_auc(labels, baseline)
    assert scored_pdf.risk.mean() == pytest.approx(labels.mean(), abs=0.03)

    is_open = col("seq") == int(scored_pdf.seq[0])
    masked_df = inspections_df.withColumn("results", when(~is_open, col("results")))
    model = PipelineModel.load(f"{output}/reject_risk_model")
    rescored_df = reject_risk.score(
        model, reject_risk.with_history_counts(masked_df).where(is_open)
    )
    assert values(rescored_df, "risk") == pytest.approx([scored_pdf.risk[0]])


def test_classifier_is_accurate_on_holdout_reports_and_is_saved(
    spark, sample_dir, output
):
    reports_df = read_reports(spark, sample_dir)
    predictions_pdf = to_pandas(
        defect_codes.train_and_classify(reports_df, date(2024, 1, 1), output)
    )
    labeled_pdf = predictions_pdf.dropna(subset="label")
    accuracy = (labeled_pdf.label == labeled_pdf.predicted).mean()
    assert accuracy > 0.75
    assert labeled_pdf.confidence.mean() == pytest.approx(accuracy, abs=0.1)
    assert predictions_pdf.groupby("description").predicted.nunique().max() == 1

    model = PipelineModel.load(f"{output}/defect_code_model")
    new_report_df = table(
        spark, schemas.REPORTS, [{"description": "Cap leaks under pressure."}]
    )
    assert values(defect_codes.classify(model, new_report_df), "predicted") == [
        "Functional"
    ]


@pytest.mark.parametrize(
    ("code", "expected"), [("Visual", ("Visual", 1.0)), ("?", (None, None))]
)
def test_classifier_handles_one_or_zero_training_classes(spark, output, code, expected):
    example = {"description": "a", "defect_code": code, "opened_on": days_ago(9)}
    reports_df = table(spark, schemas.REPORTS, [example, {"description": ""}])
    predictions_df = defect_codes.train_and_classify(reports_df, days_ago(0), output)
    assert values(
        predictions_df.where("description = ''"), "predicted", "confidence"
    ) == [expected]


def test_suggested_family_matches_known_family_for_most_items(spark, sample_dir):
    result_df = suggest_families(
        read_history(spark, sample_dir), read_family_map(spark, sample_dir)
    )
    items_pdf = to_pandas(result_df)
    mapped_pdf = items_pdf.dropna(subset="known_family")
    assert (mapped_pdf.known_family == mapped_pdf.suggested_family).mean() > 0.85
    assert items_pdf.item_number.is_unique and items_pdf.suggested_family.notna().all()
    assert items_pdf.confidence.between(0, 1).all()


def test_known_family_does_not_leak_into_suggestion(spark):
    history_df = history(
        spark, [{"item_number": item} for item in ("AB1", "AB2", "AB3", "AB4", "7")]
    )

    def get_suggestions(**families: str) -> DataFrame:
        entries = [(n, *entry) for n, entry in enumerate(families.items())]
        return suggest_families(
            history_df, spark.createDataFrame(entries, schemas.FAMILY_MAP.ddl)
        )

    predictions = {
        values(
            get_suggestions(AB1=family, AB2="P", AB3="Q", AB4="R").where(
                "item_number = 'AB1'"
            )
        )[0][2:]
        for family in ("", "P", "R")
    }
    assert predictions == {("P", 0.25)}
    assert values(get_suggestions(AB1="P"))[:2] == [
        ("7", None, "P", 0.5),
        ("AB1", "P", None, 0.0),
    ]


def test_segments_are_compact_and_centroids_are_written(spark, sample_dir, output):
    vendors_pdf = to_pandas(segment_vendors(read_history(spark, sample_dir), output))
    centroids_pdf = to_pandas(
        spark.read.parquet(f"{output}/segment_centres")
    ).sort_values("segment")
    points, centroids = (
        pdf[list(FEATURES)].to_numpy() for pdf in (vendors_pdf, centroids_pdf)
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        list(centroids_pdf.vendors) == list(np.bincount(vendors_pdf.segment))
        and len(centroids_pdf) == 5
    )
    assert (squared_distances.argmin(axis=1) == vendors_pdf.segment).all()
    assert (
        squared_distances.min(axis=1).sum()
        < 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segmentation_groups_similar_vendors_and_excludes_low_volume_vendors(
    spark, output
):
    rows = [
        {"results": "R", "path": None},
        {"results": "G"},
        {"results": "W"},
        *[{}] * 7,
    ]
    history_rows = [{**row, "vendor_code": code} for code in "abc" for row in rows][:-1]
    segments_df = segment_vendors(history(spark, history_rows), output)
    assert values(segments_df) == [("a", 0.1, 0.2, 0.1, 0), ("b", 0.1, 0.2, 0.1, 0)]


@pytest.mark.parametrize(
    "start", [date(2021, 7, 1), date(2023, 1, 1), date(2024, 1, 1)]
)
def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, sample_dir, start
):
    inspections_df = inspections(read_history(spark, sample_dir))
    rows = values(
        inspections_df.dropna(subset="inspection_date"), "division", "inspection_date"
    )
    monthly_counts = Counter((division, day.year, day.month) for division, day in rows)
    forecast_df = forecast_volume(inspections_df, start)
    error = naive_error = 0
    for division, month, actual, forecast in values(forecast_df):
        assert actual == monthly_counts[division, month.year, month.month]
        error += abs(forecast - actual)
        naive_error += abs(
            monthly_counts[division, month.year - 1, month.month] - actual
        )
    assert error < naive_error

    past_only_df = forecast_volume(
        inspections_df.where(col("inspection_date") < start), start
    )
    assert_same_rows(past_only_df.drop("actual"), forecast_df.drop("actual"))


def test_forecast_handles_new_and_long_inactive_divisions(spark):
    rows = [
        {"division": "new"},
        {"division": "old", "inspection_date": date(1600, 1, 1)},
    ]
    forecast_pdf = to_pandas(
        forecast_volume(inspections(history(spark, rows)), days_ago(0))
    )
    assert len(forecast_pdf) == 12 and forecast_pdf.forecast.between(0, 1.5).all()


def test_injected_anomalies_score_highest(spark):
    rng = Random(1)

    def make_normal_row() -> dict:
        return {
            "qty_ea": rng.randint(800, 1200),
            "manufacture_date": days_ago(rng.randint(20, 60)),
            "inspector": rng.choice(["Ana", "Bo"]),
            "shipping_destination": "North",
        }

    anomalies = {
        "quantity": {"qty_ea": -(2**63)},
        "age": {"manufacture_date": days_ago(3000)},
        "destination": {"shipping_destination": "South"},
        "inspector": {"inspector": "Cy"},
    }
    overrides = [*anomalies.values(), *[{}] * 500, {"vendor_code": None}]
    scored_pdf = to_pandas(
        score_anomalies(history(spark, [make_normal_row() | row for row in overrides]))
    )
    top_pdf = scored_pdf.nlargest(4, "score").sort_values("seq")
    assert list(zip(top_pdf.seq, top_pdf.main_reason, strict=True)) == list(
        enumerate(anomalies, 1)
    )
    assert {1, 2} <= set(scored_pdf.seq[scored_pdf.flagged]) <= {1, 2, 3, 4}
    assert len(scored_pdf) == len(overrides) and scored_pdf.score.notna().all()


def test_themes_capture_failure_modes_not_parts_or_locations(spark):
    # The descriptions are synthetic.
    failures = {
        "leaks badly": "Functional",
        "will not lock": "Functional",
        "划 痕": "Visual",
    }
    parts = ["Cap", "Inner bag"]
    locations = ["at the dock", "in two cartons"]
    rows = [
        {
            "results": "R",
            "reject_code": failures[failure],
            "reject_description": f"{part} {failure} {location}. 3 of 50 pieces.",
            "inspection_date": day,
        }
        for part, failure, location, day in product(
            parts, failures, locations, map(days_ago, (1, 99))
        )
    ]
    rows.append(
        {
            "results": "R",
            "reject_description": "Lot held. " * 999 + "Tip leaks badly! 划痕",
        }
    )
    rows.append({"results": "R", "reject_description": ""})
    trends_df = compute_theme_trends(
        inspections(history(spark, rows)), table(spark, schemas.REPORTS)
    )
    latest_df = trends_df.where(col("quarter_start") == date(2024, 4, 1))
    assert values(
        latest_df, "theme", "defect", "rejects", "share", "previous_rejects"
    ) == [
        (NO_THEME, None, 1, 1 / 14, 0),
        ("leaks badly", "functional", 5, 5 / 14, 4),
        ("will not lock", "functional", 4, 4 / 14, 4),
        ("划 痕", "visual", 5, 5 / 14, 4),
    ]


@pytest.mark.parametrize("code", ["Functional", None])
def test_themes_distinguish_failures_with_same_or_null_code(spark, code):
    # The descriptions are synthetic.
    failures = ["leaks under pressure", "will not lock"]
    rows = [
        {
            "results": "R",
            "reject_code": code,
            "reject_description": f"{part} {failure}. Lot held.",
        }
        for part, failure in product(["Cap", "The valve", "Inner bag"] * 20, failures)
    ]
    trends_df = compute_theme_trends(
        inspections(history(spark, rows)), table(spark, schemas.REPORTS)
    )
    assert values(trends_df, "theme", "rejects") == [
        (failure, 60) for failure in failures
    ]


def test_extreme_outliers_are_flagged_regardless_of_vendor_size(spark):
    rows = [{"vendor_code": "large", "qty_ea": 10 * n} for n in range(1, 300)]
    for size in (1, 3, 8, 9):
        rows += [
            {"vendor_code": str(size), "qty_ea": 100 if n else 10**9}
            for n in range(size)
        ]
    scored_df = score_anomalies(history(spark, [*rows, {"vendor_code": "9"}]))
    assert values(
        scored_df.where("flagged AND vendor_code != 'large'"), "vendor_code"
    ) == list("1389")
    null_quantity_df = scored_df.where(col("seq") > len(rows))
    assert values(null_quantity_df, "quantity_score", "score", "flagged") == [
        (None, None, False)
    ]


def test_severity_fit_raises_on_non_convergence(spark):
    rows = [{"inspector": "Ana"}, {"inspector": "Bo", "results": "R"}]
    with pytest.raises(ArithmeticError, match="stalled"):
        estimate_inspector_severity(
            inspections(history(spark, rows)), penalty=float("nan")
        )
