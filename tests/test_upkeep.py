"""Tests that maintenance jobs are idempotent, order-independent and restartable."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, expr

from lotwatch import schemas
from lotwatch.plans.history import events
from lotwatch.settings import SITE_AUDIT, SITE_LOAD
from lotwatch.sources.tables import read_exports, read_offline
from lotwatch.sqltext import render_sql
from lotwatch.upkeep.backfill import backfill_snapshots
from lotwatch.upkeep.code_backfill import backfill_codes
from lotwatch.upkeep.compaction import compact_history
from lotwatch.upkeep.family_refresh import refresh_families
from lotwatch.upkeep.incremental_load import IncrementalLoad
from lotwatch.upkeep.offline_merge import merge_offline
from lotwatch.upkeep.status_refresh import ItemStatusTable
from tests.spreadsheets import workbook
from tests.support import (
    assert_same_rows,
    days_ago,
    history,
    physical_plan,
    capture_writes,
    run_sql,
    get_scanned_files,
    table,
    values,
)


def stop(*_):
    raise InterruptedError


def test_incremental_load_resumes_after_crash_between_log_and_data_commit(
    spark, small_dir, output
):
    exports = read_exports(spark, small_dir)
    interrupted = IncrementalLoad(spark, output, SITE_LOAD)
    interrupted.run(exports, through=date(2022, 6, 30))
    interrupted.taken.commit = stop
    with pytest.raises(InterruptedError):
        interrupted.run(exports, through=date(2023, 6, 30))

    resumed = IncrementalLoad(spark, output, SITE_LOAD)
    log_sql = render_sql("incremental_load_resume")
    assert_same_rows(resumed.run(exports), run_sql(small_dir, log_sql))
    last_batch = resumed.taken.last_batch()
    resumed.run(exports)
    assert resumed.taken.last_batch() == resumed.log.last_batch() == last_batch

    loaded_sql = f"""SELECT DISTINCT e.* FROM ({render_sql("eligible_exports")}) e
                JOIN ({log_sql}) USING (exported_on) WHERE inspection_number > mark_before"""
    assert_same_rows(
        resumed.taken.read().select(*exports.columns), run_sql(small_dir, loaded_sql)
    )


def test_offline_merge_updates_only_matched_offline_rows(spark, output):
    existing = [
        {"item_number": "00012", "path": "List", "vendor": " V"},
        {"item_number": "12", "path": None, "results": "R"},
        {"item_number": "12"},
        {"item_number": "other", "path": "List"},
    ]
    base = {"vendor": "V", "inspection_date": days_ago(1)}
    offline = [
        {
            **base,
            "item_number": "12",
            "id": 8,
            "results": "W",
            "modified": datetime(2024, 1, 1),
        },
        {**base, "item_number": "012", "id": 9, "modified": datetime(2024, 1, 2)},
        {**base, "item_number": "new", "id": 10, "results": "R"},
    ]
    report = merge_offline(
        history(spark, existing), table(spark, schemas.OFFLINE, offline), output
    )
    assert values(report, "id", "action", "target_rows") == [
        (9, "updated", 2),
        (10, "inserted", 0),
    ]
    merged_df = spark.read.parquet(f"{output}/merged_history")
    assert values(merged_df, "seq", "vendor", "item_number", "results") == [
        (1, " V", "00012", None),
        (2, "V", "12", None),
        (3, "V", "12", "A"),
        (4, "V", "other", "A"),
        (5, "V", "NEW", "R"),
    ]


def test_family_refresh_applies_workbooks_in_order_and_is_idempotent(spark, output):
    headers = ["Material Number", "Product Family"]
    sheets = [
        ("z", 1, [headers, ["a", "older file"], ["b", "N/A"], [None, "no material"]]),
        ("x", 2, [headers, ["a", "lower name"]]),
        (
            "y",
            2,
            [
                headers,
                ["a", "earlier row"],
                [" a", "wins"],
                [12, "new"],
                ["c", " same"],
            ],
        ),
        ("w", 3, [headers[:1], ["d"]]),
    ]
    workbook_rows = [
        {
            "file_name": n,
            "kind": "family",
            "saved_at": datetime(2024, 1, d),
            "content": workbook(s),
        }
        for n, d, s in sheets
    ]
    files_df = table(spark, schemas.WORKBOOKS, workbook_rows)
    existing = [("A", "OLD"), ("B", "OLD"), ("C", "SAME"), ("D", None)]
    families_df = spark.createDataFrame(existing, schemas.FAMILY_SHEET.ddl)

    changes = values(refresh_families(families_df, files_df, output))
    assert changes == [
        ("12", "NEW", None, "inserted"),
        ("A", "WINS", "OLD", "updated"),
        ("B", None, "OLD", "updated"),
        ("C", "SAME", "SAME", "unchanged"),
        ("D", None, None, "unchanged"),
        ("NAN", "NO MATERIAL", None, "inserted"),
    ]
    skipped_df = spark.read.parquet(f"{output}/family_quarantine")
    assert values(skipped_df, "file_name", "reason") == [
        ("w", "missing headers: product_family")
    ]

    rerun_df = refresh_families(
        spark.read.parquet(f"{output}/product_families"), files_df, output
    )
    assert set(values(rerun_df, "action")) == {"unchanged"}
    assert values(spark.read.parquet(f"{output}/product_families")) == [
        row[:2] for row in changes
    ]


def test_status_refresh_removes_key_of_superseded_duplicate(spark, output):
    statuses = ItemStatusTable(spark, output, SITE_AUDIT)
    assert values(statuses.refresh(history(spark, [{}]))) == [("XV", "Y")]
    earlier_duplicate = {"seq": 2, "item_number": "Y", "inspection_date": days_ago(9)}
    assert values(statuses.refresh(history(spark, [earlier_duplicate]))) == [
        ("YV", "Y")
    ]


def test_snapshot_backfill_overwrites_only_requested_month_partitions(spark, output):
    def backfill(items: str, start: date, end: date) -> list[tuple]:
        rows = [
            {"item_number": item, "inspection_date": date(2024, 1, 5)} for item in items
        ]
        snapshots_df = backfill_snapshots(
            history(spark, rows), output, start, end, SITE_AUDIT
        )
        return [
            (day.month, count)
            for day, count in values(snapshots_df, "month_end", "items")
        ]

    assert backfill("A", date(2024, 1, 1), date(2024, 3, 1)) == [(1, 1), (2, 1), (3, 1)]
    assert len(list(Path(output, "item_snapshots").glob("month_end=*"))) == 3
    assert backfill("AB", date(2024, 2, 29), date(2024, 2, 29)) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert backfill("", date(2024, 1, 31), date(2024, 1, 31)) == [(2, 2), (3, 1)]


def test_small_status_refresh_scans_only_relevant_inspection_files(
    spark, output, monkeypatch
):
    statuses = ItemStatusTable(spark, output, SITE_AUDIT)
    statuses.refresh(
        history(spark, [{"id": 10**n, "results": "AR"[n == 1]} for n in range(1, 6)])
    )
    written_dfs = capture_writes(spark, monkeypatch)
    assert values(
        statuses.refresh(history(spark, [{"seq": 9, "id": 10**5 + 1}]))
    ) == [("XV", "N")]
    scanned_files = {file for df in written_dfs for file in get_scanned_files(df)}
    inspection_files = {file for file in scanned_files if "judged_inspections" in file}
    assert values(spark.read.parquet(*inspection_files), "id") == [10**5, 10**5 + 1]


def test_status_falls_back_to_older_inspections_when_all_recent_are_superseded(
    spark, output
):
    statuses = ItemStatusTable(spark, output, SITE_AUDIT)
    statuses.refresh(history(spark, [{}] * 5 + [{"results": "R"}] * 12))
    rekeyed_row = {"item_number": "Y", "results": "R", "inspection_date": days_ago(9)}
    duplicates = [{**rekeyed_row, "seq": 100 + n, "id": n} for n in range(6, 18)]
    older_row = {"seq": 99, "id": 99, "results": "R", "inspection_date": days_ago(99)}
    assert values(statuses.refresh(history(spark, [*duplicates, older_row]))) == [
        ("XV", "N")
    ]


def test_compaction_shuffles_and_writes_each_row_once(spark, output, monkeypatch):
    rows = [{"id": 1, "inspection_date": date(2020, 5, 1)}] * 2
    rows += [
        {"id": 1, "inspection_date": None, "results": results} for results in "RRGG"
    ]
    written_dfs = capture_writes(spark, monkeypatch)
    result = compact_history(history(spark, rows), output)
    assert values(result, "seq", "inspection_year") == [
        (2, 2020),
        (4, None),
        (5, None),
        (6, None),
    ]
    assert values(spark.read.parquet(f"{output}/history_archive"), "seq") == [1, 3]
    assert len(list(Path(output, "compacted_history").glob("inspection_year=*"))) == 2
    assert "".join(map(physical_plan, written_dfs)).count("Exchange ") == 1
    assert sum(df.count() for df in written_dfs) == len(rows)


def test_compaction_splits_skewed_duplicates_across_tasks(spark, output):
    # The first two rows are distinct, but their hashes collide because hashing skips nulls.
    rows = [{"id": 1, "po_number": "P"}, {"id": 1, "lot_number": "P"}, {"results": "G"}]
    skewed_df = history(spark, rows).withColumn(
        "seq", explode(expr("sequence(seq, 12000, 3)"))
    )
    result = compact_history(skewed_df, output, rows_per_task=1_000)
    assert values(result, "seq") == sorted([11_998, 11_999, *range(3, 12_001, 3)])
    row_counts = [
        pq.read_metadata(file).num_rows for file in Path(output).rglob("*.parquet")
    ]
    assert sum(row_counts) == 12_000 and max(row_counts) < 1_500


def test_compaction_interrupted_before_archiving_keeps_previous_version(
    spark, output, monkeypatch
):
    def read_stored_seqs() -> list[list[int]]:
        names = ("compacted_history", "history_archive")
        return [values(spark.read.parquet(f"{output}/{name}"), "seq") for name in names]

    compact_history(history(spark, [{"id": 1}]), output)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("lotwatch.upkeep.compaction.locate", stop)
        compact_history(history(spark, [{"id": 1}] * 2), output)
    assert read_stored_seqs() == [[1], []]
    for num_copies in (2, 3):
        compact_history(history(spark, [{"id": 1}] * num_copies), output)
    assert read_stored_seqs() == [[3], [1, 2]]


def test_code_backfill_prefers_monitored_code_and_is_idempotent(spark, output):
    rows = [{"results": "R", "item_number": item} for item in "ABC"]
    rows += [{"results": "R", "id": 1, "path": None, "item_number": "D"}, {"id": 9}]
    export_rows = [
        {"inspection_number": n, "ncmr_number": f"N{n}"} for n in (1, 1, 2, 9)
    ]
    codes = [
        ("N1", "Dimensional"),
        ("N1", "Functional"),
        ("N2", "Visual"),
        ("N9", "Visual"),
    ]
    exports = table(spark, schemas.EXPORTS, export_rows)
    reports = spark.createDataFrame(codes, "ncmr_number string, defect_code string")
    assert values(
        backfill_codes(history(spark, rows), exports, reports, output, SITE_AUDIT)
    ) == [
        (1, 1, 2, "Functional", "AV", True),
        (2, 2, 1, "Visual", "BV", False),
        (3, 3, 0, None, "CV", False),
    ]
    for _ in range(2):
        backfilled_df = spark.read.parquet(f"{output}/coded_history")
        reject_codes = [code for _, code in values(backfilled_df, "seq", "reject_code")]
        assert reject_codes == ["Functional", "Visual", None, None, None]
        backfill_codes(backfilled_df, exports, reports, output, SITE_AUDIT)
