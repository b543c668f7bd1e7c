"""Tests for table writes, atomic publishing, CSV I/O and the shared scratch directory."""

from datetime import date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from lotwatch.schemas import Schema
from lotwatch.scratch import materialize, get_scratch_dir
from lotwatch.sources import editions
from lotwatch.sources.csv_files import read_csv, write_csv
from lotwatch.sources.tables import read_results, write_table, write_tables
from tests.support import assert_same_rows, configured, table, values

ENTRIES_SCHEMA = Schema("entries", {"key": "string", "value": "bigint"}, ())


def entries(spark, *pairs):
    return table(
        spark, ENTRIES_SCHEMA, ({"key": key, "value": value} for key, value in pairs)
    )


def test_write_table_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    write_table(entries(spark, ("a", 1)), str(tmp_path), "entries")
    assert values(write_table(entries(spark, ("b", 2)), str(tmp_path), "entries")) == [
        ("b", 2)
    ]
    for invalid_name in ("", "..", "a/../.."):
        with pytest.raises(ValueError, match="not a table name"):
            write_table(entries(spark), str(tmp_path), invalid_name)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_table_overwrites_its_source_and_archives_previous_version(spark, output):
    original_df = write_table(entries(spark, ("a", 1)), output, "entries")
    updated_df = write_table(
        original_df.withColumn("value", col("value") + 1), output, "entries"
    )
    assert values(updated_df) == [("a", 2)]
    assert values(spark.read.parquet(f"{output}/_superseded/*/entries")) == [("a", 1)]


def test_no_table_is_replaced_if_any_write_fails(spark, output):
    old_df = entries(spark, ("a", 1))
    new_df = entries(spark, ("a", 2))
    write_tables({"sound": old_df, "broken": old_df}, output)
    failing_df = new_df.filter(raise_error("made-up failure").isNull())
    with pytest.raises(Exception, match="made-up failure"):
        write_tables({"sound": new_df, "broken": failing_df}, output)
    assert (
        values(spark.read.parquet(f"{output}/sound", f"{output}/broken"))
        == [("a", 1)] * 2
    )


def test_readers_see_consistent_snapshot_after_interrupted_publish(
    spark, output, monkeypatch
):
    names, original_move = list("abc"), editions._move

    def publish(value: int, moves: int) -> None:
        remaining_moves = iter(range(moves))

        def move_or_interrupt(*args) -> None:
            if next(remaining_moves, None) is None:
                raise InterruptedError
            original_move(*args)

        monkeypatch.setattr(editions, "_move", move_or_interrupt)
        write_tables(dict.fromkeys(names, spark.range(value, value + 1, 1, 1)), output)

    publish(0, moves=100)
    # One move marks the version as pending, two replace each table, and one clears that state.
    for fail_after in range(2 * len(names) + 2):
        with pytest.raises(InterruptedError):
            publish(1, moves=fail_after)
        actual = [values(df) for df in read_results(spark, output, names).values()]
        assert actual == [[1 if fail_after else 0]] * len(names)
        publish(0, moves=100)
        assert values(spark.read.parquet(*(f"{output}/{n}" for n in names))) == [
            0
        ] * len(names)
        assert not Path(output, "_pending").exists()


def test_write_csv_applies_custom_headers_and_column_order(spark, output):
    path = write_csv(
        entries(spark, ("a", 1)), output, "sent", {"gone": "Gone", "value": "Qty EA"}
    )
    assert {file.read_text() for file in Path(path).glob("*.csv")} >= {
        "Qty EA,key\n1,a\n"
    }


def test_csv_round_trip_preserves_special_characters(spark, output):
    alphabet = [
        "",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "0",
        "é",
        "\0",
        "\ufeff",
    ]
    texts = [
        None,
        "null",
        "NULL",
        "x" * 100_000,
        *map("".join, product(alphabet, repeat=3)),
    ]
    schema = Schema(
        "texts", {"first": "string", "middle": "string", "last": "string"}, ()
    )
    source_df = table(
        spark, schema, (dict.fromkeys(schema.columns, text) for text in texts)
    )
    result_df = read_csv(spark, write_csv(source_df, output, "texts"), source_df.schema)
    assert_same_rows(result_df, source_df)
    assert result_df.count() == len(texts)
    assert values(result_df.filter("middle = ''"), "last") == [""]


def test_csv_dates_and_timestamps_are_independent_of_session_time_zone(spark, output):
    schema = Schema("times", {"day": "date", "moment": "timestamp_ntz"}, ())
    timestamps = [
        datetime(2018, 11, 4, 0, 30),
        datetime(1582, 10, 10),
        datetime.min,
        datetime.max,
    ]
    df = table(
        spark, schema, [*({"day": ts.date(), "moment": ts} for ts in timestamps), {}]
    )
    path = write_csv(df, output, "times")
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_same_rows(read_csv(spark, path, df.schema), df)


@pytest.mark.parametrize(
    "text", ["n,day\nmany,2024-01-01\n", "n,day\n1,2024-1-1x\n", "day,n\n,\n"]
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "good.csv").write_text("n,day\n1,2024-01-01\n")
    assert values(read_csv(spark, str(tmp_path), "n int, day date")) == [
        (1, date(2024, 1, 1))
    ]
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="bad.csv"):
        read_csv(spark, str(tmp_path), "n int, day date").collect()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(entries(spark, ("a", 1))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_get_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
