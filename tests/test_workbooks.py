"""Tests for workbook ingestion using synthetic files, some deliberately corrupted."""

from datetime import date, datetime

import pytest

from lotwatch import LoadInputs, plan_load, schemas
from lotwatch.plans.load import get_loaded_ids
from lotwatch.settings import SITE_LOAD
from tests.spreadsheets import make_sheet, workbook
from tests.support import table, values

EXPORT_SHEET_COLUMNS = schemas.EXPORT_SHEET.columns
OFFLINE_COLUMNS = schemas.OFFLINE.columns


def files(spark, kind: str, **contents: bytes):
    saved_at = datetime(2024, 7, 1)
    rows = [
        {"file_name": name, "kind": kind, "saved_at": saved_at, "content": content}
        for name, content in contents.items()
    ]
    return table(spark, schemas.WORKBOOKS, rows)


@pytest.fixture
def delivery(spark):
    records = [{"result": "PASS"}, {"result": "N/A"}, {"date": "soon"}]
    valid_workbook = workbook(make_sheet(EXPORT_SHEET_COLUMNS[:-1], records, 6))
    return files(
        spark,
        "status",
        good=valid_workbook,
        twin=valid_workbook,
        cut=valid_workbook[: len(valid_workbook) // 2],
        torn=workbook(make_sheet(EXPORT_SHEET_COLUMNS, records, 6), ending="<row>"),
        narrow=workbook(make_sheet(EXPORT_SHEET_COLUMNS[2:], records, 6)),
        bare=workbook(make_sheet(EXPORT_SHEET_COLUMNS, [], 6)),
    )


@pytest.fixture
def differing(spark):
    row = {
        "inspection_number": 100_001,
        "date": date(2024, 1, 1),
        "total_quantity_received": 12,
    }
    duplicate = {**row, "total_quantity_received": "12.0"}
    other = {**row, "inspection_number": 100_002}
    wide_sheet = make_sheet(
        [*EXPORT_SHEET_COLUMNS, "shift"],
        [duplicate, {**row, "shift": "late"}, other],
        6,
    )
    return files(
        spark,
        "status",
        a=workbook(make_sheet(EXPORT_SHEET_COLUMNS, [row, other], 6)),
        b=workbook(wide_sheet),
    )


@pytest.mark.parametrize(("compare_undeclared", "copies"), [(False, 1), (True, 2)])
def test_dedup_optionally_compares_undeclared_columns(
    spark, differing, compare_undeclared, copies
):
    inputs = LoadInputs.from_workbooks(differing, compare_undeclared)
    records_df = plan_load(inputs, spark.range(0), SITE_LOAD).records
    assert values(records_df, "id") == [100_001] * copies + [100_002]
