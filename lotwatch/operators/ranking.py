"""Top-N row selection per key.

These functions apply the per-key limit map-side, before the shuffle, so each task shuffles only a
few rows even for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

Columns = Sequence[Column | str]


def top_n_per_key(df: DataFrame, keys: Columns, order_by: Columns, n: int) -> DataFrame:
    """Return the top ``n`` rows per key with a 1-based ``position``. Null keys form a group too."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("position", position)
        .filter(col("position") <= n)
        .withColumn("position", col("position").cast("bigint"))
    )


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")
