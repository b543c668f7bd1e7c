"""Tests for load rules and reruns, with hand-computed expected results."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from lotwatch import LoadInputs, LoadSettings, plan_load, run_load, schemas
from lotwatch.plans.load import get_loaded_ids
from lotwatch.settings import ReportRules
from tests.support import days_ago, history, table, values

SETTINGS = LoadSettings(
    date(2022, 1, 1), 10, excluded_ids=(99,), excluded_inspectors="Guest|Temp"
)


def inputs(spark, exports=(), reports=(), offline=()) -> LoadInputs:
    defaults = {"inspection_number": 11, "date": days_ago(1), "result": "FAIL"}
    return LoadInputs(
        table(spark, schemas.EXPORTS, ({**defaults, **row} for row in exports)),
        table(
            spark,
            schemas.REPORTS,
            ({"current_phase": "Completed", **row} for row in reports),
        ),
        table(spark, schemas.OFFLINE, offline),
    )


def load(spark, settings=SETTINGS, stored=(), **source_rows):
    loaded_ids = get_loaded_ids(history(spark, stored), settings)
    return plan_load(inputs(spark, **source_rows), loaded_ids, settings)


def test_export_filter_boundaries(spark):
    exports = [
        {"inspection_number": 10},
        {"inspection_number": 11, "date": date(2022, 1, 1)},
        {"inspection_number": 12, "date": date(2021, 12, 31)},
        {"inspection_number": 13, "re_inspection": "Yes"},
        {"inspection_number": 14, "re_inspection": "yes"},
        {"inspection_number": 15, "inspector_name": "A Temp"},
        {"inspection_number": 16, "inspector_name": "a temp"},
        {"inspection_number": 99},
        {"inspection_number": None},
    ]
    assert values(load(spark, exports=exports).records, "id") == [11, 14, 16]


def test_deduplicates_exports_on_all_columns_except_export_date(spark):
    exports = [
        {"exported_on": days_ago(7)},
        {"exported_on": days_ago(0)},
        {"remarks": "again"},
    ]
    assert values(load(spark, exports=exports).records, "id") == [11, 11]


def test_loaded_ids_exclude_export_rows_but_not_offline_records(spark):
    history_rows = [
        {"id": 11},
        {"id": 12, "path": "QIM-2"},
        {"id": 13, "inspection_date": None},
    ]
    exports = [{"inspection_number": number} for number in (11, 12, 13)]
    result = load(
        spark,
        stored=history_rows,
        exports=exports,
        offline=[{"id": 11}, {}, {"id": 99}],
    )
    actual = values(result.records, "id", "path")
    assert actual == [(11, None), (12, "QIM"), (13, "QIM"), (None, None)]


def test_joins_reports_and_clears_reject_code_for_passes(spark):
    reports = [
        {
            "ncmr_number": "N1",
            "defect_code": "Visual stain",
            "disposition_type": "Scrap",
        },
        {"ncmr_number": "N2", "defect_code": "Visual", "current_phase": "Draft"},
    ]
    exports = [
        {"inspection_number": 11, "ncmr_number": "N1", "result": "PASS"},
        {"inspection_number": 12, "ncmr_number": "N1", "result": "PENDING"},
        {"inspection_number": 13, "ncmr_number": "N2"},
    ]
    records_df = load(spark, exports=exports, reports=reports).records
    assert values(records_df, "id", "results", "reject_code", "comments") == [
        (11, "A", None, "N1,unknown,Visual"),
        (12, None, "Visual", "N1,unknown,Visual"),
        (13, "R", None, None),
    ]


def test_applies_custom_report_rules(spark):
    rules = ReportRules(phases=("Closed",), keywords={"Leak": "Seal"}, dispositions={})
    reports = [
        {"ncmr_number": "N1", "defect_code": "Visual Leak", "current_phase": phase}
        for phase in ("Closed", "Completed")
    ]
    settings = replace(SETTINGS, report_rules=rules)
    result = load(spark, settings, exports=[{"ncmr_number": "N1"}], reports=reports)
    assert values(result.records, "comments") == ["N1,unknown,Seal"]


@pytest.mark.parametrize(("matching", "codes"), [(True, ["a", "b"]), (False, [None])])
def test_null_report_numbers_match_only_when_enabled(spark, matching, codes):
    settings = replace(SETTINGS, match_unnumbered_reports=matching)
    reports = [{"defect_code": "a"}, {"defect_code": "b"}]
    result = load(spark, settings, exports=[{}], reports=reports)
    assert values(result.records, "reject_code") == codes


def test_run_load_overwrites_records_and_quarantine_on_rerun(spark, output):
    year_months = [(2024, 2), (None, 2), (2024, 13), (24, None)]
    exports = [
        {
            "inspection_number": 11 + n,
            "manufacturing_year": year,
            "manufacturing_month": month,
        }
        for n, (year, month) in enumerate(year_months)
    ]
    empty_ids = get_loaded_ids(history(spark, []), SETTINGS)
    for _ in range(2):
        run_load(inputs(spark, exports), empty_ids, output, SETTINGS)
    records_df = spark.read.parquet(f"{output}/new_inspections")
    assert values(records_df, "id", "manufacture_date") == [
        (11, date(2024, 2, 1)),
        (12, None),
    ]
    assert values(
        spark.read.parquet(f"{output}/date_quarantine"), "inspection_number"
    ) == [13, 14]


def test_offline_columns_pass_through_and_are_cast(spark):
    sources = inputs(spark, offline=[{"item_number": "\t7\u3000"}])
    offline_df = sources.offline.drop("factory").withColumns(
        {"id": lit("5"), "a.b": lit("kept")}
    )
    empty_ids = get_loaded_ids(history(spark, []), SETTINGS)
    records_df = plan_load(
        replace(sources, offline=offline_df), empty_ids, SETTINGS
    ).records
    assert values(records_df, "id", "item_number", "factory", "`a.b`") == [
        (5, "00007", None, "kept")
    ]
    assert not set(schemas.LIST_ONLY_COLUMNS) & set(records_df.columns)


@pytest.mark.parametrize(
    ("delivery", "column"),
    [("exports", "result"), ("reports", "current_phase"), ("offline", "item_type")],
)
def test_missing_column_error_includes_column_name(spark, delivery, column):
    sources = inputs(spark)
    invalid_sources = replace(
        sources, **{delivery: getattr(sources, delivery).drop(column)}
    )
    with pytest.raises(schemas.MissingColumnsError, match=column):
        plan_load(
            invalid_sources, get_loaded_ids(history(spark, []), SETTINGS), SETTINGS
        )
