"""Tests that compare column expressions with Python's built-in string and date handling."""

import sys
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lotwatch.functions import codes, dates, predicates, text


def apply(spark, function, inputs: list, dtype: pa.DataType | None = None) -> list:
    df = spark.createDataFrame(
        pa.table({"value": pa.array(inputs, dtype or pa.string())})
    )
    return df.select(function(col("value"))).toArrow()[0].to_pylist()


def test_whitespace_constant_matches_python_isspace():
    assert set(text.WHITESPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(text.WHITESPACE + "aßéǆﬁ\u200b\ufeff中\U0001f3ed"), min_size=30)
)
def test_normalize_key_strips_and_uppercases_with_full_unicode_rules(spark, keys):
    assert apply(spark, text.normalize_key, keys) == [
        key.strip().upper() for key in keys
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.pad_item,
            {
                "12": "00012",
                "١": "0000١",
                "900001": "900001",
                "-1": "-1",
                "1\n": "1\n",
                "": "",
            },
        ),
        (
            codes.canonical_defect,
            {
                "Visual, Functional": "Functional",
                "Minor Packaging/Labeling": "Labeling",
                "functional": "functional",
                "a Visual b\r\nc\n": "Visual\nc\n",
                None: None,
            },
        ),
        (
            codes.recode_disposition,
            {"Forward to QA": "Accept As Is", "Scrap": "unknown", None: "unknown"},
        ),
        (codes.recode_result, {"PASS": "A", "FAIL": "R", "Pass": None, None: None}),
        (
            codes.division_number,
            {"Division 1, Division 2": "1, 2", "division 1": "division 1"},
        ),
        (
            lambda value: text.concat_strict(value, value, separator=","),
            {"a": "a,a", None: None},
        ),
        (
            lambda value: predicates.not_in(value, ["a"]),
            {"a": False, "b": True, None: True},
        ),
        (lambda value: predicates.not_in(value, []), {"a": True, None: True}),
        (
            lambda value: predicates.matches(value, "b|c"),
            {"abc": True, "B": False, None: False},
        ),
        (lambda value: predicates.matches(value, ""), {"abc": False}),
    ],
)
def test_column_function_returns_expected_values(spark, function, cases):
    assert apply(spark, function, list(cases)) == list(cases.values())


def test_month_number_round_trips_to_month_start(spark):
    days = [date(1, 1, 31), date(1969, 12, 31), date(2024, 2, 29), date(9999, 12, 31)]
    months = apply(
        spark,
        lambda day: dates.month_from_number(dates.month_number(day)),
        days,
        pa.date32(),
    )
    assert months == [day.replace(day=1) for day in days]
