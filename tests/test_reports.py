"""Tests for report behavior that SQL cannot express: error bounds, sampling and output files."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotwatch.quality.validation import run_validation
from lotwatch.quality.vendor_identity import find_fuzzy_name_matches
from lotwatch.reports.registers import write_register
from lotwatch.sources.tables import read_history
from tests.support import history, values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def stored(spark, request):
    return read_history(spark, request.getfixturevalue(request.param))


def records(history_df, result_codes: str) -> list[dict]:
    rows = [
        row
        for row in history_df.toArrow().to_pylist()
        if row["results"] in list(result_codes)
    ]
    return [
        {**r, "item": r["item_number"] and r["item_number"].strip().upper()}
        for r in rows
    ]


def test_fuzzy_matching_finds_typos_anywhere_in_long_name(spark):
    name = "abcdefghij" * 100
    transposed = "ba" + name[2:]
    vendors = [name, name[1:], name[:-1] + "z", transposed]
    matches_df = find_fuzzy_name_matches(
        history(spark, [{"vendor": vendor} for vendor in vendors])
    )
    assert values(matches_df, "name_a", "name_b") == [
        (name, name[:-1] + "z"),
        (name, name[1:]),
        (transposed, name[1:]),
    ]
