"""Hand-computed boundary cases for each rule's threshold. All rows are synthetic."""

from datetime import date

import pytest

from lotwatch.catalog import discover_queries
from lotwatch.schemas import EXPORTS, HISTORY, REPORTS
from tests.support import (
    INPUT_TABLES,
    days_ago,
    make_history_rows,
    values,
    write_parquet,
)

QUERIES = discover_queries()


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes the given rows as input tables and runs a query on them."""

    def run_query(name: str, *columns: str, history=(), exports=(), reports=()) -> list:
        rows = {
            HISTORY.name: make_history_rows(history),
            EXPORTS.name: exports,
            REPORTS.name: reports,
        }
        for schema in INPUT_TABLES:
            write_parquet(
                tmp_path / f"{schema.name}.parquet", schema, rows.get(schema.name, ())
            )
        return values(QUERIES[name](spark, str(tmp_path)), *columns)

    return run_query


def stored(age: int, results: str = "A", **others) -> dict:
    return {"inspection_date": days_ago(age), "results": results, **others}


def make_export_row(number: int, age: int, result: str = "FAIL", **others) -> dict:
    defaults = {"supplier_number": "S1", "lot_number": "L1", "part_number": "7"}
    return (
        {"inspection_number": number, "date": days_ago(age), "result": result}
        | defaults
        | others
    )


def test_cross_source_duplicates_match_within_three_days(answer):
    offline = [stored(age, "R", path=None, lot_number="L") for age in (6, 7, 13, 14)]
    actual = answer(
        "cross_source_duplicates", history=[stored(10, lot_number="L"), *offline]
    )
    assert actual == [(3, 1, 3, False), (4, 1, 3, False)]


def test_reject_exposure_includes_deliveries_within_thirty_days(answer):
    rejects = [stored(age, "R", reject_code="Functional") for age in (100, 100, 160)]
    deliveries = [
        stored(69),
        stored(70, "G"),
        stored(130),
        stored(190, "W"),
        stored(191),
    ]
    columns = ("seq", "reject_days", "nearest_reject_date")
    actual = answer("reject_exposure", *columns, history=deliveries + rejects)
    assert actual == [
        (2, 1, days_ago(100)),
        (3, 2, days_ago(160)),
        (4, 1, days_ago(160)),
    ]


def test_reports_match_zero_to_thirty_days_after_failure(answer):
    failures = [
        make_export_row(number, 100, ncmr_number=f"N{number}")
        for number in (-1, 0, 30, 31)
    ]
    reports = [
        {"ncmr_number": f"N{n}", "opened_on": days_ago(100 - n)}
        for n in (-1, 0, 30, 31)
    ]
    columns = ("inspection_number", "opened_on")
    actual = answer("stream_ncmr_match", *columns, exports=failures, reports=reports)
    assert actual == [(-1, None), (0, days_ago(100)), (30, days_ago(70)), (31, None)]


def test_reinspections_match_one_to_ninety_days_after_failure(answer):
    rows = []
    for delay in (0, 1, 90, 91):
        reinspection = make_export_row(
            100 + delay, 200 - delay, "PASS", re_inspection="Yes"
        )
        rows += [
            row | {"lot_number": f"L{delay}"}
            for row in (make_export_row(delay, 200), reinspection)
        ]
    columns = ("inspection_number", "reinspection_number", "days_to_reinspection")
    actual = answer("reinspection_outcomes", *columns, exports=rows)
    assert actual == [(0, None, None), (1, 101, 1), (90, 190, 90), (91, None, None)]


def test_rolling_rate_window_includes_preceding_eighty_nine_days(answer):
    assert answer(
        "rolling_reject_rate", history=[stored(90, "R"), stored(1), stored(0)]
    ) == [
        ("V", days_ago(90), 1, 1, 1.0),
        ("V", days_ago(1), 2, 1, 0.5),
        ("V", days_ago(0), 2, 0, 0.0),
    ]


def test_control_chart_requires_twenty_inspections_in_twelve_months(answer):
    at_minimum = [{"inspection_date": date(2023, 6, 1)}] * 20
    below_minimum = [*at_minimum[1:], {"inspection_date": date(2023, 5, 31)}]
    rows = [
        *at_minimum,
        stored(1, "R"),
        *(row | {"vendor": "W"} for row in [*below_minimum, stored(1)]),
    ]
    actual = answer("reject_control_chart", history=rows)
    assert actual == [("V", date(2024, 6, 1), 1, 1.0, 0.0, 0.0, True)]


def test_drift_alarm_triggers_at_fifteen_and_resets(answer):
    results_by_age = {9: "AAA", 8: "RRRRAA", 7: "RAAA", 6: "RRR", 5: "R"}
    rows = [
        stored(age, result)
        for age, results in results_by_age.items()
        for result in results
    ]
    actual = answer("reject_drift_alarms", history=rows)
    assert actual == [("V", days_ago(7), 15, 1), ("V", days_ago(5), 16, 2)]


def test_same_day_pass_does_not_count_toward_exemption(answer):
    rows = [
        stored(5, "G"),
        stored(4, "W", item_number=" x"),
        *map(stored, range(5, 10)),
    ]
    actual = answer("exemption_review", history=rows)
    assert actual == [(1, 4, 4, days_ago(6), False), (2, 5, 5, days_ago(5), True)]


def test_same_day_events_are_ordered_by_source_then_id_then_seq(answer):
    rows = [stored(3, "G", id=1), stored(3, "W", id=9), stored(3, path=None, id=99)]
    rows += [stored(3, id=None), stored(3, id=5), stored(3, id=6), stored(10)]
    actual = answer("vendor_event_gaps", "position", "seq", "gap_days", history=rows)
    assert actual == [
        (1, 6, 3),
        (2, 5, 0),
        (3, 4, 0),
        (4, 3, 0),
        (5, 1, 0),
        (6, 2, 0),
        (7, 7, 7),
    ]


def test_streaks_are_counted_from_latest_inspection(answer):
    rows = [stored(age, result) for age, result in enumerate("AARRAAAR")]
    assert answer("accept_streaks", history=rows) == [("V", "X", 2, 3, 2, 3)]


def test_tied_rates_share_rank_and_previous_rate_is_null_after_skipped_quarter(answer):
    rows = [
        stored(1, "R", vendor="A"),
        stored(1, "R", vendor="B"),
        stored(1, vendor="C"),
    ]
    rows += [stored(100, vendor="A"), stored(200, vendor="B")]
    columns = ("quarter_start", "vendor", "quarter_rank", "previous_rate")
    latest = [row[1:] for row in answer("vendor_scorecard", *columns, history=rows)[2:]]
    assert latest == [("A", 1, 0.0), ("B", 1, None), ("C", 3, None)]


def test_defects_are_ranked_by_count_then_name(answer):
    rows = [
        stored(1, "R", reject_code=code)
        for code in ("Visual", " visual", None, "Labeling")
    ]
    actual = answer(
        "defect_pareto", "position", "defect", "cumulative_share", history=rows
    )
    assert actual == [(1, "visual", 0.5), (2, "labeling", 0.75), (3, "uncoded", 1.0)]


def test_worklist_ranks_functional_rejects_first_even_with_fewer_reasons(answer):
    rows = [
        stored(200, item_number="A"),
        stored(9, "R", item_number="B", reject_code="Functional"),
    ]
    rows += [stored(age, item_number="B") for age in (1, 2, 3, 4)]
    actual = answer(
        "priority_worklist", "vendor_rank", "item_number", "reasons", history=rows
    )
    assert actual == [(1, "B", 3), (2, "A", 4)]


def test_key_collisions_require_distinct_item_vendor_pairs(answer):
    pairs = [("AB", "C"), ("ab ", "C"), ("A", "BC"), ("A", "bC")]
    actual = answer(
        "key_collisions", history=[{"item_number": i, "vendor": v} for i, v in pairs]
    )
    assert actual == [("ABC", "A", "BC", 2, 1), ("ABC", "AB", "C", 2, 2)]


def test_reconciliation_assigns_first_matching_state_per_report_number(answer):
    phases = {
        "b": ["Draft"],
        "c": ["Draft"],
        "d": ["Completed"] * 2,
        "e": ["Completed", "Draft"],
    }
    reports = [
        {"ncmr_number": n, "current_phase": p}
        for n, names in phases.items()
        for p in names
    ]
    exports = [{"ncmr_number": number} for number in "acde"]
    actual = answer(
        "ncmr_reconciliation", "ncmr_number", "state", exports=exports, reports=reports
    )
    assert [*dict(actual).values()] == [
        "no_report",
        "not_cited",
        "not_usable",
        "multiplies",
        "ok",
    ]


def test_correction_impact_reports_status_changed_by_later_correction(answer):
    rows = [
        *map(stored, range(5, 10)),
        stored(1, "R", id=1),
        stored(1, item_number="Y"),
    ]
    assert answer("correction_impact", history=rows) == [("V", "X", "N", "Y")]


def test_stream_item_status_uses_exactly_five_inspections(answer):
    rows = [make_export_row(n, n, "FAIL" if n == 6 else "PASS") for n in range(1, 7)]
    rows += [make_export_row(n, n, "PASS", part_number="8") for n in range(1, 6)]
    rows.append(make_export_row(5, 5, part_number="8"))
    actual = answer(
        "stream_item_status", "item_number", "accepts", "judge", exports=rows
    )
    assert actual == [("00007", 5, "N"), ("00008", 4, "Y")]


def test_burst_requires_three_failures_in_four_week_window_starting_monday(answer):
    rows = [make_export_row(age, age) for age in (28, 10, 1, 1)]
    rows += [make_export_row(age, age, supplier_number="S2") for age in (28, 10, 0)]
    actual = answer("stream_failure_bursts", exports=rows)
    assert actual == [("S1", date(2024, 6, 3), 3, days_ago(28), days_ago(1))]
