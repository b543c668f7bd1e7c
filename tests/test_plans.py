"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from lotwatch.catalog import discover_queries
from lotwatch.operators.joins import HotKeys
from lotwatch.plans.history import events
from tests.support import configured, physical_plan, capture_writes

QUERIES = discover_queries()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("item_status", 2),
        ("functional_rejects", 2),
        ("overdue_vendors", 2),
        ("stale_items", 2),
    ],
)
def test_audit_lists_apply_window_group_limit_before_each_shuffle(
    spark, small_dir, name, shuffles
):
    plan = physical_plan(QUERIES[name](spark, small_dir))
    assert plan.count("Exchange ") == shuffles
    assert (
        len(re.findall(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)) == shuffles
    )


def test_item_status_scans_history_once_with_pushdown_and_column_pruning(
    spark, small_dir
):
    plan = physical_plan(QUERIES["item_status"](spark, small_dir))
    assert plan.count("FileScan") == 1
    assert "PushedFilters: [In(results, [A,R])]" in plan
    assert "reject_description" not in plan and "po_number" not in plan


def test_drift_check_pushes_down_source_filter_and_shuffles_each_side_once(
    spark, small_dir
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = physical_plan(QUERIES["export_history_drift"](spark, small_dir))
    assert "StringStartsWith(path,QIM)" in plan and "vendor" not in plan
    assert plan.count("Exchange ") == 2


@pytest.mark.parametrize(
    "name",
    [
        "cross_source_duplicates",
        "discarded_duplicates",
        "exemption_review",
        "family_status",
        "item_status_periods",
        "join_enrich",
        "load_outcomes",
        "reinspection_outcomes",
        "reject_drift_alarms",
        "reject_exposure",
        "vendor_name_matches",
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, small_dir, name
):
    plan = physical_plan(QUERIES[name](spark, small_dir))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow|InPandas", plan
    )


def test_load_scans_exports_and_history_once_across_all_outputs(
    spark, small_dir, monkeypatch
):
    written_dfs = capture_writes(spark, monkeypatch)
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        QUERIES["new_inspections"](spark, small_dir)
        plans = "".join(map(physical_plan, written_dfs))
    assert plans.count("LeftAnti") == 1 and "explode" not in plans
    assert (
        plans.count("inspection_status.parquet") == plans.count("history.parquet") == 1
    )


@pytest.mark.parametrize("name", ["family_status", "new_inspections", "join_enrich"])
def test_small_lookup_joins_skip_hot_key_detection(spark, small_dir, monkeypatch, name):
    monkeypatch.delattr(HotKeys, "of")
    assert not QUERIES[name](spark, small_dir).isEmpty()


def test_audit_changes_reuses_deduplication_and_ranking(spark, small_dir, monkeypatch):
    written_dfs = capture_writes(spark, monkeypatch)
    changes_df = QUERIES["audit_changes"](spark, small_dir)
    assert len(written_dfs) == 2
    assert not any("inspection_history" in file for file in changes_df.inputFiles())
    plans = "".join(map(physical_plan, written_dfs))
    partial_limits = re.findall(r"Exchange .*\n.*WindowGroupLimit .*Partial", plans)
    # The fourth shuffle moves only the few events per pair that remain after ranking.
    assert (len(partial_limits), plans.count("Exchange ")) == (3, 4)
