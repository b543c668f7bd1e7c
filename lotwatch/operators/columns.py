"""Helpers for DataFrames with arbitrary, externally supplied column names."""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lotwatch.schemas import require_columns


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def drop_columns_strict(
    df: DataFrame, columns: Collection[str], label: str
) -> DataFrame:
    """Drop columns, raising if any is missing, since that indicates the wrong input table."""
    require_columns(df, columns, label)
    return df.drop(*columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
