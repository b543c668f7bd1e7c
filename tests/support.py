"""Helpers for building test DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lotwatch import schemas
from lotwatch.schemas import Schema
from lotwatch.settings import SITE_AUDIT

INPUT_TABLES = (
    schemas.HISTORY,
    schemas.EXPORTS,
    schemas.REPORTS,
    schemas.OFFLINE,
    schemas.FAMILY_MAP,
    schemas.WORKBOOKS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def days_ago(days: int) -> date:
    return SITE_AUDIT.as_of - timedelta(days=days)


def _to_arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    arrow_types = {
        name: _ARROW_TYPES[spark_type] for name, spark_type in schema.types.items()
    }
    return pa.Table.from_pylist(list(rows), pa.schema(arrow_types))


def write_parquet(path: Path, schema: Schema, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def table(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame with the given schema, filling omitted fields with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema.ddl)


def make_history_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Build history rows that default to distinct passed inspections of the same item."""
    defaults = {
        "vendor": "V",
        "vendor_code": "S1",
        "item_number": "X",
        "inspection_date": days_ago(1),
        "results": "A",
        "path": "QIM",
    }
    return [
        {"seq": n, "id": n, **defaults, **row} for n, row in enumerate(rows, start=1)
    ]


def history(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, schemas.HISTORY, make_history_rows(rows))


def values(rows: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column."""
    selected_df = rows.select(*columns) if columns else rows
    collected = _sorted_rows(selected_df.toArrow())
    return [row[0] for row in collected] if len(selected_df.columns) == 1 else collected


def _sorted_rows(rows: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (cell is None, round(cell, 6) if isinstance(cell, float) else cell)
            for cell in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in rows.columns), strict=True), key=sort_key
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect(config={"threads": 4}) as conn:
        for schema in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{schema.name}.parquet").create_view(
                schema.name
            )
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(map(_is_close, got, wanted)), (got, wanted)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def get_scanned_files(rows: DataFrame) -> set[str]:
    """Return the files scanned for ``rows``. Unlike ``inputFiles``, exclude pruned partitions."""
    files = set()
    leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.getClass().getSimpleName() == "FileSourceScanExec":
            partitions = leaf.selectedPartitions().filePartitionIterator()
            while partitions.hasNext():
                partition_files = partitions.next().files()
                while partition_files.hasNext():
                    files.add(partition_files.next().getPath().toString())
    return files


def capture_writes(spark: SparkSession, monkeypatch) -> list[DataFrame]:
    """Return a list that records every DataFrame written after this call, including intermediates."""
    written_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def record_write(rows: DataFrame):
        written_dfs.append(rows)
        return original_write(rows)

    monkeypatch.setattr(df_class, "write", property(record_write))
    return written_dfs
