"""Test the audit rules against hand-computed expected results."""

from dataclasses import replace
from itertools import combinations_with_replacement, product

import pytest

from lotwatch import AuditSettings, audit_lists, run_audit, schemas
from lotwatch.plans.audit import RankedHistory, audit_entries
from lotwatch.plans.history import (
    get_events_single_scan,
    get_previous_and_current_events,
    build_family_dimension,
    inspections,
)
from lotwatch.reports.worklist import audit_changes
from lotwatch.settings import SITE_AUDIT
from tests.support import assert_same_rows, days_ago, history, table, values

# Vendor -> (events, shared fields, expected). Each event is a result (F = functional reject) and an
# age in days. Expected is (verdict, on watch list, (gap days, count), inspection count, stale days).
CASES = {
    "sixth is ignored": ("A1 A2 A3 A4 A5 F6", {}, ("N", False, None, 6, None)),
    "recent reject": ("F1 A2 A3 A4 A5", {}, ("Y", True, None, 5, None)),
    "four are too few": ("A1 A2 A3 A4", {}, ("Y", False, None, None, None)),
    "no pass, no row": ("R1 R2", {}, (None, False, None, None, None)),
    "90 days is no gap": ("A90", {}, ("Y", False, None, None, None)),
    "91 days is": ("A91", {}, ("Y", False, (91, 1), None, None)),
    "three do not clear": ("A1 A2 A3 A94", {}, ("Y", False, (91, 4), None, None)),
    "four clear": ("A1 A2 A3 A4 A95", {}, ("N", False, None, 5, None)),
    "180 is not stale": ("A180", {}, ("Y", False, (180, 1), None, None)),
    "181 is stale": ("A181", {}, ("Y", False, (181, 1), None, 181)),
    "exemption counts": ("G10 A200", {}, ("Y", False, (190, 2), None, None)),
    "exemption is raw": (
        "G10 A200",
        {"item_number": "x"},
        ("Y", False, (190, 2), None, 200),
    ),
    "inside lookback": ("A1 A2 A3 A4 A1824", {}, ("N", False, None, 5, None)),
    "outside lookback": ("A1 A2 A3 A4 A1825", {}, ("N", False, None, None, None)),
    "earliest copy stays": ("A5 F10", {"id": 0}, (None, True, None, None, None)),
    "smallest id stays": ("R5 A5", {"path": None}, (None, False, None, None, None)),
    "higher id is newer": ("A1 A2 A3 A4 F5 A5", {}, ("N", False, None, 6, None)),
}


def events(text: str, **shared_fields: object) -> list[dict]:
    return [
        {
            "results": event[0].replace("F", "R"),
            "reject_code": {"F": "Functional", "R": "Visual"}.get(event[0]),
            "inspection_date": days_ago(int(event[1:])),
            **shared_fields,
        }
        for event in text.split()
    ]


def collect_audit_lists(
    spark, rows: list[dict], settings: AuditSettings = SITE_AUDIT, families=()
) -> dict:
    audit_dfs = audit_lists(
        history(spark, rows), table(spark, schemas.FAMILY_MAP, families), settings
    )
    return {name: values(df) for name, df in audit_dfs.items()}


@pytest.fixture(scope="module")
def lists(spark):
    cases = (
        events(text, vendor=name, **fields) for name, (text, fields, _) in CASES.items()
    )
    return collect_audit_lists(spark, [row for rows in cases for row in rows])


@pytest.mark.parametrize("vendor", CASES)
def test_thresholds_and_tie_breaking(lists, vendor):
    actual = (
        dict(lists["items"]).get(f"X{vendor}"),
        f"X{vendor}" in lists["rek_key"],
        {row[0]: (row[1], row[4]) for row in lists["overdue"]}.get(vendor),
        {row[0]: row[2] for row in lists["unNewItem"]}.get(vendor),
        {row[1]: row[4] for row in lists["overdue_6month"]}.get(vendor),
    )
    assert actual == CASES[vendor][2]
    assert dict(lists["product_family"]).get(f"nan{vendor}") == actual[0]


def test_concatenated_keys_merge_colliding_pairs_and_stringify_nulls(spark):
    rows = events("A1 A2 A3", item_number="AB", vendor="C")
    rows += events("A4 A5", item_number="A", vendor="BC")
    rows += events("A200", vendor=None) + events("A1", item_number=None)
    actual = collect_audit_lists(spark, rows)
    assert actual["items"] == [("ABC", "N"), ("NONEV", "Y"), ("XNone", "Y")]
    assert actual["unNewItem"] == actual["overdue"] == actual["overdue_6month"] == []


def test_family_verdict_aggregates_events_across_items(spark):
    families = [
        {"seq": 1, "material_number": "x", "product_family": "gloves"},
        {"seq": 2, "material_number": "maße ", "product_family": "Gloves "},
    ]
    rows = events("A1 A2 A3") + events("A4 A5 R6", item_number="MASSE")
    assert collect_audit_lists(spark, rows, families=families)["product_family"] == [
        ("GLOVESV", "N")
    ]


def test_family_dimension_keeps_latest_mapping_even_if_family_is_null(spark):
    entries = [(9, "X", None), (1, " x", "a"), (2, None, "b"), (3, "123", "\t")]
    rows = [
        dict(zip(schemas.FAMILY_MAP.columns, entry, strict=True)) for entry in entries
    ]
    families = build_family_dimension(table(spark, schemas.FAMILY_MAP, rows))
    assert values(families) == [("123", ""), ("NAN", "B"), ("X", None)]


def test_deduplication_prefers_nulls_then_highest_seq(spark):
    system_rows = [
        {"id": 7},
        {"id": 7, "inspection_date": None},
        {"id": None},
        {"id": None},
    ]
    offline_rows = [
        {"id": 1, "path": "qim"},
        {"id": None, "path": None},
        {"id": 2, "path": "List"},
    ]
    assert values(inspections(history(spark, system_rows + offline_rows)), "seq") == [
        2,
        4,
        6,
    ]


def test_audit_lists_respect_custom_settings(spark):
    settings = replace(
        SITE_AUDIT,
        recent_n=2,
        events_to_clear=6,
        gap_days=10,
        exempt_item_keys=("XW",),
        include_unaccepted=True,
    )
    actual = collect_audit_lists(
        spark, events("A1 A2 F3 A4 A5 A30") + events("F1", vendor="W"), settings
    )
    assert actual["items"] == [("XV", "N"), ("XW", "Y")]
    assert actual["rek_key"] == []
    assert actual["overdue"] == [("V", 25, days_ago(30), days_ago(1), 6)]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="recent_n"):
        replace(SITE_AUDIT, recent_n=0)


def test_rerun_overwrites_output_and_empty_lists_preserve_schema(spark, output):
    empty_family_map = table(spark, schemas.FAMILY_MAP)
    run_audit(history(spark, events("F200 A201")), empty_family_map, output, SITE_AUDIT)
    run_audit(
        history(spark, events("A1", vendor="W")), empty_family_map, output, SITE_AUDIT
    )

    assert values(spark.read.parquet(f"{output}/items")) == [("XW", "Y")]
    overdue_df = spark.read.parquet(f"{output}/overdue")
    assert overdue_df.isEmpty()
    assert overdue_df.columns == [
        "vendor",
        "gap_days",
        "gap_start_date",
        "latest_date",
        "count",
    ]
    profile_df = spark.read.parquet(f"{output}/history_profile")
    assert ("reject_code", 1, 0) in values(
        profile_df, "column_name", "total_rows", "non_null"
    )


def test_schema_error_names_missing_column(spark):
    incomplete_df = history(spark, []).drop("vendor", "factory")
    with pytest.raises(
        schemas.MissingColumnsError, match="inspection_history .*: vendor$"
    ):
        audit_lists(incomplete_df, table(spark, schemas.FAMILY_MAP), SITE_AUDIT)


def test_audit_changes_applies_cutoff_before_deduplication_and_ranking(spark):
    undated = {"id": 0, "vendor": "undated", "inspection_date": None}
    rows = (
        events("F100 R110 A120", id=0, vendor="undated")
        + [{**undated, "results": "R"}] * 3
    )
    rows += events("A1 A2 A3 A4 A5 F92 A93 A94 A95 A96", vendor="pushed out")
    rows += events("A91", vendor=None, item_number=None, id=None)
    empty_family_map = table(spark, schemas.FAMILY_MAP)
    changes_df = audit_changes(
        history(spark, rows), empty_family_map, days_ago(91), SITE_AUDIT
    )
    assert values(
        changes_df, "list_name", "entry", "change", "judge_before", "judge_after"
    ) == [
        ("items", "NONENone", "entered", None, "Y"),
        ("items", "Xpushed out", "judge_changed", "Y", "N"),
        ("items", "Xundated", "left", "Y", None),
        ("product_family", "nanNone", "entered", None, "Y"),
        ("product_family", "nanpushed out", "judge_changed", "Y", "N"),
        ("product_family", "nanundated", "left", "Y", None),
        ("rek_key", "Xpushed out", "left", None, None),
    ]
    assert audit_changes(
        history(spark, []), empty_family_map, days_ago(91), SITE_AUDIT
    ).isEmpty()


def test_previous_and_current_events_match_separate_deduplications(spark):
    days = (None, days_ago(200), days_ago(100), days_ago(91), days_ago(1))
    groups = product(("QIM", None), "AG", combinations_with_replacement(days, 3))
    rows = [
        dict(
            id=n or None,
            lot_number=str(n),
            path=path,
            results=code,
            inspection_date=day,
        )
        for n, (path, code, duplicate_dates) in enumerate(groups)
        for day in duplicate_dates
    ]
    duplicated_df = history(spark, rows).unionByName(history(spark, rows))
    events_df = get_previous_and_current_events(duplicated_df, days_ago(91))
    previous_df = duplicated_df.filter(duplicated_df.inspection_date < days_ago(91))
    for flag_col, snapshot_df in (("then", previous_df), ("now", duplicated_df)):
        assert_same_rows(
            events_df.filter(events_df[flag_col]).drop("then", "now"),
            get_events_single_scan(snapshot_df),
        )


def test_shared_ranking_selects_latest_events_per_snapshot(spark):
    history_df = history(spark, events("A1 A2 A92 A93 A94 A95 A96 A97"))
    events_df = get_previous_and_current_events(history_df, days_ago(91))
    ranked = RankedHistory.of(events_df, SITE_AUDIT, marks=("then", "now"))
    assert values(ranked.marked("then").recent, "seq") == [3, 4, 5, 6, 7]
    assert values(ranked.marked("now").recent, "seq") == [1, 2, 3, 4, 5]
