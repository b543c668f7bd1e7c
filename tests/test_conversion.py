"""Ids and dates that come as text. The bad values are made up for the tests."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from lotwatch import audit_lists, schemas
from lotwatch.settings import SITE_AUDIT
from lotwatch.sources.text_history import convert_history
from tests.support import configured, history, table, values

TEXT_HISTORY_SCHEMA = "seq bigint, id string, inspection_date string"


def test_converts_only_integers_and_valid_dates_regardless_of_time_zone(spark, output):
    valid = [
        ("12", 12, "2011-12-30", date(2011, 12, 30)),
        (" -12 ", -12, "1582-10-10 23:30:00", date(1582, 10, 10)),
        (f"{2**63 - 1}.0", 2**63 - 1, "0001-1-1", date(1, 1, 1)),
        (None, None, None, None),
    ]
    invalid = [
        ("12.5", "2023-02-30"),
        (str(2**63), "0000-01-01"),
        ("", ""),
        ("1e3", "2023-08"),
    ]
    raw_rows = [(raw_id, raw_date) for raw_id, _, raw_date, _ in valid] + invalid
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(raw_rows)], TEXT_HISTORY_SCHEMA
    )
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        actual = [
            row[1:] for row in values(convert_history(df, output, quarantine=True))
        ]
    assert actual[:4] == [
        (parsed_id, day, False, False) for _, parsed_id, _, day in valid
    ]
    assert actual[4:] == [(None, None, True, True)] * len(invalid)
    quarantined = values(spark.read.parquet(f"{output}/conversion_quarantine"))
    assert [row[1:] for row in quarantined] == [
        (*row, "bad_id,bad_date") for row in invalid
    ]


def test_unparseable_date_raises_unless_format_is_configured(spark, output):
    df = spark.createDataFrame([(1, "7", "01.08.2023")], TEXT_HISTORY_SCHEMA)
    with pytest.raises(
        Exception, match="inspection_date cannot be converted: '01.08.2023'"
    ):
        convert_history(df, output)
    converted_df = convert_history(df, output, ["dd.MM.yyyy"])
    assert values(converted_df, "inspection_date") == [date(2023, 8, 1)]


def test_audit_applies_same_conversion_rules_to_string_columns(spark):
    def get_overdue_ids(raw_id: str) -> list[int]:
        columns = {"id": lit(raw_id), "inspection_date": lit("2023-8-1 23:30:00")}
        history_df = history(spark, [{}]).withColumns(columns)
        family_df = table(spark, schemas.FAMILY_MAP)
        return values(
            audit_lists(history_df, family_df, SITE_AUDIT)["overdue_6month"], "id"
        )

    assert get_overdue_ids("12.0") == [12]
    with pytest.raises(Exception, match="id cannot be converted: '12.5'"):
        get_overdue_ids("12.5")
