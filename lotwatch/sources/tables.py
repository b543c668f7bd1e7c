"""Read and write Parquet tables in the data and output directories."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwatch import schemas
from lotwatch.schemas import Schema
from lotwatch.sources.editions import locate, publish


def input_path(data_dir: str, schema: Schema) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{schema.name}.parquet"


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a table with its declared types, and raise if a required column is missing."""
    return schema.conform(spark.read.parquet(path))


def read_input(spark: SparkSession, data_dir: str, schema: Schema) -> DataFrame:
    return read_table(spark, input_path(data_dir, schema), schema)


read_history = partial(read_input, schema=schemas.HISTORY)
read_exports = partial(read_input, schema=schemas.EXPORTS)
read_reports = partial(read_input, schema=schemas.REPORTS)
read_offline = partial(read_input, schema=schemas.OFFLINE)
read_family_map = partial(read_input, schema=schemas.FAMILY_MAP)
read_workbooks = partial(read_input, schema=schemas.WORKBOOKS)


def write_tables(tables: Mapping[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Write the named tables, replacing their previous versions, and read them back.

    Other tables in the output directory are untouched. Empty tables keep their schema.
    """
    spark = next(iter(tables.values())).sparkSession
    publish(spark, output, {name: df.write.parquet for name, df in tables.items()})
    return {name: _read_back(df, f"{output}/{name}") for name, df in tables.items()}


def read_results(
    spark: SparkSession, output: str, names: Collection[str]
) -> dict[str, DataFrame]:
    """Read a consistent version of tables published together, even after an interrupted run."""
    return {name: spark.read.parquet(locate(spark, output, name)) for name in names}


def write_table(df: DataFrame, output: str, name: str) -> DataFrame:
    return write_tables({name: df}, output)[name]


def write_days(
    df: DataFrame, output: str, name: str, date_col: str, days: Collection[date]
) -> DataFrame:
    """Overwrite the given date partitions and read back the full table."""
    writer = df.hint("rebalance", date_col).write.partitionBy(date_col)
    publish(
        df.sparkSession,
        output,
        {name: writer.parquet},
        [f"{date_col}={day}" for day in days],
    )
    return _read_back(df, f"{output}/{name}").select(*df.columns)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)
