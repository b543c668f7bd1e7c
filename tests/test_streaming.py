"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

from dataclasses import replace
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lotwatch.plans.load import get_loaded_ids
from lotwatch.schemas import EXPORTS, HISTORY, REPORTS, MissingColumnsError
from lotwatch.settings import SITE_AUDIT, SITE_LOAD
from lotwatch.sources.tables import read_history, read_reports
from lotwatch.streaming.exports import (
    NewInspectionsJob,
    ReportMatchingJob,
    WeeklyResultsJob,
)
from lotwatch.streaming.history import HistoryDedupJob, StaleItemsJob, VendorSessionsJob
from lotwatch.streaming.job import read_stream
from tests.support import (
    days_ago,
    make_history_rows,
    capture_writes,
    get_scanned_files,
    values,
    write_parquet,
)


def make_new_inspections_job(spark, output: str, data_dir: str) -> NewInspectionsJob:
    settings = replace(SITE_LOAD, match_unnumbered_reports=False)
    loaded_ids = get_loaded_ids(read_history(spark, data_dir), settings)
    return NewInspectionsJob(
        spark, output, read_reports(spark, data_dir), loaded_ids, settings
    )


def test_late_event_merges_two_sessions_in_running_stream(spark, output, tmp_path):
    input_dir = tmp_path / "arriving"
    input_dir.mkdir()
    job = VendorSessionsJob(spark, output, SITE_AUDIT)
    (query,) = job.start(
        read_stream(spark, str(input_dir), HISTORY), every="100 milliseconds"
    )

    def ingest(*ages: int) -> list[tuple]:
        rows = [
            {"vendor": "V", "results": "G", "inspection_date": days_ago(age)}
            for age in ages
        ]
        write_parquet(tmp_path / "finishing", HISTORY, rows)
        Path(tmp_path, "finishing").rename(input_dir / f"{ages[0]}.parquet")
        query.processAllAvailable()
        return values(job.result(), "first_date", "row_count")

    try:
        assert ingest(0, 180, 271) == [(days_ago(age), 1) for age in (271, 180, 0)]
        assert ingest(90) == [(days_ago(271), 1), (days_ago(180), 3)]
    finally:
        query.stop()


def test_backlog_is_processed_in_micro_batches_with_periodic_compaction(
    spark, output, tmp_path
):
    for age in (400, 200, 300):
        row = {
            "vendor": "V",
            "item_number": "X",
            "results": "A",
            "inspection_date": days_ago(age),
        }
        write_parquet(tmp_path / "backlog" / f"{age}.parquet", HISTORY, [row])
    job = StaleItemsJob(spark, output, SITE_AUDIT)
    job.compact_every = 2
    stale_df = job.catch_up(
        read_stream(spark, f"{tmp_path}/backlog", HISTORY, batch_bytes=1)
    )
    assert values(stale_df, "days_silent") == [200]
    assert job.table.last_batch() == 2
    assert any("snapshot-" in file for file in stale_df.inputFiles())


def test_late_and_quarantined_rows_are_retained(spark, output, empty_dir, tmp_path):
    base = {"result": "PASS", "exported_on": days_ago(0)}
    rows = [
        {
            **base,
            "inspection_number": 100_001,
            "date": days_ago(28),
            "manufacturing_month": 13,
        },
        {**base, "inspection_number": 100_002, "date": days_ago(29)},
    ]
    write_parquet(tmp_path / "export.parquet", EXPORTS, rows)
    stream_df = read_stream(spark, f"{tmp_path}/export.parquet", EXPORTS)

    assert values(WeeklyResultsJob(spark, output).catch_up(stream_df), "passes") == [1]
    assert values(spark.read.parquet(f"{output}/late_rows"), "inspection_number") == [
        100_002
    ]
    load_job = make_new_inspections_job(spark, output, empty_dir)
    assert values(load_job.catch_up(stream_df), "id") == [100_002]
    assert values(load_job.quarantine.read(), "inspection_number") == [100_001]


def test_missing_checkpoint_raises_instead_of_skipping_batches(
    spark, output, empty_dir
):
    job = StaleItemsJob(spark, output, SITE_AUDIT)
    job.table.commit(spark.range(1))
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        job.catch_up(read_stream(spark, f"{empty_dir}/{HISTORY.name}.parquet", HISTORY))


def test_read_stream_raises_on_missing_columns(spark, empty_dir):
    with pytest.raises(MissingColumnsError, match="inspection_number"):
        read_stream(spark, f"{empty_dir}/{HISTORY.name}.parquet", EXPORTS)


def make_failed_inspection(id_offset: int, age_days: int) -> dict:
    return {
        "inspection_number": 100_000 + id_offset,
        "date": days_ago(age_days),
        "result": "FAIL",
        "ncmr_number": "N1",
    }


def test_history_is_read_once_per_start_and_auxiliary_tables_are_compacted(
    spark, output, small_dir, tmp_path, monkeypatch
):
    for i in range(4):
        write_parquet(
            tmp_path / "exports" / f"{i}.parquet",
            EXPORTS,
            [make_failed_inspection(i, 1)],
        )
    written_dfs = capture_writes(spark, monkeypatch)
    job = make_new_inspections_job(spark, output, small_dir)
    job.compact_every = 2
    job.catch_up(read_stream(spark, f"{tmp_path}/exports", EXPORTS, batch_bytes=1))
    assert job.table.last_batch() == 3
    assert (
        sum(HISTORY.name in file for df in written_dfs for file in df.inputFiles()) == 1
    )
    assert all(
        "snapshot-" in file
        for table in job.tables()
        for file in table.read().inputFiles()
    )


def test_late_report_scans_only_files_in_its_match_window(
    spark, output, tmp_path, monkeypatch
):
    def catch_up():
        streams = (
            read_stream(spark, f"{tmp_path}/{s.name}", s) for s in (EXPORTS, REPORTS)
        )
        return ReportMatchingJob(spark, output).catch_up(*streams)

    failures = [make_failed_inspection(year, 365 * year) for year in range(6)]
    write_parquet(tmp_path / EXPORTS.name / "0.parquet", EXPORTS, failures)
    write_parquet(tmp_path / REPORTS.name / "0.parquet", REPORTS, [])
    catch_up()
    late_report = {"ncmr_number": "N1", "opened_on": days_ago(365 * 4 - 30)}
    write_parquet(tmp_path / REPORTS.name / "1.parquet", REPORTS, [late_report])
    written_dfs = capture_writes(spark, monkeypatch)
    assert values(catch_up().dropna(subset="opened_on"), "inspection_number") == [
        100_004
    ]
    scanned_files = {file for df in written_dfs for file in get_scanned_files(df)}
    first_batch_files = {file for file in scanned_files if "batch-0000000000" in file}
    assert values(spark.read.parquet(*first_batch_files), "inspection_number") == [
        100_004
    ]


def test_dedup_writes_without_caching_and_replayed_batch_updates_state(
    spark, output, tmp_path, monkeypatch
):
    job = HistoryDedupJob(spark, output)
    cached_flags = []

    def store_and_fail_once(changes_df, batch_id):
        cached_flags.append(changes_df.is_cached)
        HistoryDedupJob.store(job, changes_df, batch_id)
        if len(cached_flags) == 1:
            raise InterruptedError("a crash made up for the test")

    def ingest(name: str, rows: list[dict]) -> list[int]:
        write_parquet(
            tmp_path / "arriving" / f"{name}.parquet", HISTORY, make_history_rows(rows)
        )
        return values(
            job.catch_up(read_stream(spark, f"{tmp_path}/arriving", HISTORY)), "seq"
        )

    monkeypatch.setattr(job, "store", store_and_fail_once)
    null_row = {
        "seq": 2,
        "id": None,
        "vendor": None,
        "item_number": None,
        "inspection_date": None,
    }
    with pytest.raises(StreamingQueryException, match="made up"):
        ingest("first", [{"seq": 1, "id": 7}, null_row, null_row])
    assert ingest("empty", []) == [1, 2]
    loser = {"seq": 3, "id": None}
    winner = {"seq": 4, "id": 7, "inspection_date": days_ago(9)}
    assert ingest("late", [loser, winner]) == [2, 4]
    assert cached_flags == [False, True, False, False]
