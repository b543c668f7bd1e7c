"""Property-based tests for invariants that must hold for any inspection history."""

from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch import LoadInputs, LoadSettings, plan_load, schemas
from lotwatch.plans.audit import recent_inspections
from lotwatch.plans.history import inspections
from lotwatch.plans.load import get_loaded_ids
from lotwatch.quality.duplicates import discarded_duplicates
from lotwatch.settings import SITE_AUDIT
from tests.support import assert_same_rows, days_ago, history, table, values

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def rows_strategy(**choices: list) -> st.SearchStrategy[list[dict]]:
    columns = {
        name: st.sampled_from([*options, None]) for name, options in choices.items()
    }
    return st.lists(st.fixed_dictionaries(columns), min_size=30, max_size=60)


history_strategy = rows_strategy(
    id=[1, 2, 3, 4, 5, 6],
    vendor=["V", " V"],
    item_number=["X", "x"],
    inspection_date=[days_ago(1), days_ago(2)],
    results=["A", "R", "G"],
    path=["QIM", "List"],
)


@few_examples
@given(history_strategy)
def test_recent_inspections_are_independent_of_partitioning_and_row_order(spark, rows):
    history_df = history(spark, rows)
    reordered_df = history_df.repartition(5).sortWithinPartitions(history_df.seq.desc())
    original_result_df, reordered_result_df = (
        recent_inspections(inspections(df), "item_key", SITE_AUDIT)
        for df in (history_df, reordered_df)
    )
    assert_same_rows(original_result_df, reordered_result_df)


@few_examples
@given(history_strategy)
def test_deduplication_is_idempotent_and_accounts_for_every_inspection(spark, rows):
    history_df = history(spark, rows)
    retained = values(inspections(inspections(history_df)), "seq")
    discarded = values(discarded_duplicates(history_df), "seq")
    assert sorted(retained + discarded) == values(
        history_df.filter("results IN ('A', 'R')"), "seq"
    )


@few_examples
@given(
    rows_strategy(
        inspection_number=[1, 2, 3], date=[days_ago(1), days_ago(9)], result=["PASS"]
    )
)
def test_incremental_export_load_is_idempotent(spark, rows):
    config = LoadSettings(start_date=days_ago(5))
    empty_dfs = (table(spark, schema) for schema in (schemas.REPORTS, schemas.OFFLINE))
    inputs = LoadInputs(table(spark, schemas.EXPORTS, rows), *empty_dfs)
    records_df = plan_load(
        inputs, get_loaded_ids(history(spark, []), config), config
    ).records
    assert plan_load(
        inputs, get_loaded_ids(records_df, config), config
    ).records.isEmpty()
