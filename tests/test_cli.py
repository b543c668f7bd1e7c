"""End-to-end CLI tests, from arguments to output tables."""

from pathlib import Path

import pytest

from lotwatch import schemas
from lotwatch.catalog import discover_queries
from lotwatch.cli import main
from lotwatch.sources.csv_files import read_csv
from lotwatch.sqltext import render_sql
from tests.spreadsheets import workbook
from tests.support import assert_same_rows, run_sql, values


def build_load_args(data_dir: str) -> list[str]:
    return (
        f"--exports {data_dir}/inspection_status.parquet --reports {data_dir}/ncmr_reports.parquet"
        f" --offline {data_dir}/offline_records.parquet"
        f" --history {data_dir}/inspection_history.parquet"
        " --start-date 2022-01-01 --high-water-mark 93995"
        " --exclude-id 1 --exclude-id 7923 --exclude-id 125824"
        " --exclude-inspectors Quorvane|Teskally|Brimmoch"
    ).split()


def test_ingest_loads_or_quarantines_every_file(spark, tmp_path, output):
    input_dir = tmp_path / "delivered"
    input_dir.mkdir()
    (input_dir / "map.xlsx").write_bytes(
        workbook([["Material Number", "Product Family"], [7, "A"]])
    )
    (input_dir / "hollow.xlsx").touch()
    main(
        ["ingest", "family", "--folder", str(input_dir), "--output", output, "--csv"],
        spark,
    )
    assert values(spark.read.parquet(f"{output}/family_rows"), "material_number") == [
        "7"
    ]
    assert values(spark.read.parquet(f"{output}/family_quarantine"), "file_name") == [
        "hollow.xlsx"
    ]


def test_wrong_input_schema_exits_with_clear_error(spark, empty_dir, output, capsys):
    invalid_args = ["--reports", f"{empty_dir}/{schemas.FAMILY_MAP.name}.parquet"]
    with pytest.raises(SystemExit, match="1"):
        main(
            ["load", *build_load_args(empty_dir), *invalid_args, "--output", output],
            spark,
        )
    assert (
        "defect_reports lacks required columns: ncmr_number" in capsys.readouterr().err
    )


@pytest.mark.parametrize("name", ["clean_ncmr", "validate_history"])
def test_builtin_query_matches_reference_sql(spark, small_dir, output, name):
    main(["query", name, "--data", small_dir, "--output", output], spark)
    assert_same_rows(
        spark.read.parquet(f"{output}/result"), run_sql(small_dir, render_sql(name))
    )


def test_list_describes_each_query_on_one_line(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("item_status ") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_queries() if f"| `{name}` |" not in docs] == []
