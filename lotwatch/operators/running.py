"""Row numbers and running totals over groups of any size.

A window function processes each group in a single task. These functions instead range-partition
rows by the sort order, so a large group spans many partitions. Each partition is aggregated
independently and then offset by the totals of the preceding ones. Range boundaries come from a
sample, so the partitioned data is checkpointed before anything is counted.

The sort order must be total within each group: it has to end with a unique tiebreaker.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from lotwatch.operators.joins import join_on
from lotwatch.operators.ranking import Columns
from lotwatch.scratch import checkpoint_rows
from lotwatch.session import get_shuffle_partitions

# Part file numbers are padded to five digits, so more partitions would break file name ordering.
MAX_SORTED_FILES = 100_000
# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Columns, output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in ``output_col``, starting at ``first``.

    The result's partitions follow the sort order, as do any files written from it.
    """
    if get_shuffle_partitions(df.sparkSession) > MAX_SORTED_FILES:
        partitioned = df.repartitionByRange(MAX_SORTED_FILES, *order_by)
    else:
        partitioned = df.repartitionByRange(*order_by)
    position_cols = {
        "_slice": spark_partition_id(),
        "_index": monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1),
    }
    checkpointed = checkpoint_rows(
        partitioned.sortWithinPartitions(*order_by).withColumns(position_cols)
    )

    sizes = dict(checkpointed.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=first
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")
    return checkpointed.withColumn(output_col, offset + col("_index")).drop(
        *position_cols
    )


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Columns, **amounts: Column
) -> DataFrame:
    """For each integer amount ``name``, add a per-key running total including the current row.

    ``name_total`` holds the overall total for the key. Pass ``lit(1)`` to number each key's rows.
    """
    amounts = {name: amount.cast("bigint") for name, amount in amounts.items()}
    partitioned = df.repartitionByRange(*keys, *order_by)
    checkpointed = checkpoint_rows(
        partitioned.withColumn("_slice", spark_partition_id())
    )
    partition_keys = ["_slice", *keys]

    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        checkpointed.groupBy(*partition_keys)
        .agg(*(F.sum(amount).alias(f"_{name}") for name, amount in amounts.items()))
        .select(
            *partition_keys,
            count("*").over(key_window).alias("_slices"),
            *(
                F.sum(f"_{name}").over(preceding_window).alias(f"_{name}_before")
                for name in amounts
            ),
            *(
                F.sum(f"_{name}").over(key_window).alias(f"_{name}_all")
                for name in amounts
            ),
        )
        .filter(col("_slices") > 1)
    )

    partition_window = Window.partitionBy(*keys, "_slice")
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for name, amount in amounts.items():
        totals[name] = F.sum(amount).over(running_window) + coalesce(
            f"_{name}_before", lit(0)
        )
        totals[f"{name}_total"] = coalesce(
            f"_{name}_all", F.sum(amount).over(partition_window)
        )
    # Only a partition's first and last keys can span partitions, so the broadcast holds at most two
    # rows per partition.
    joined = join_on(checkpointed, broadcast(offsets), partition_keys, "left")
    return joined.select(
        *df.columns, *(total.alias(name) for name, total in totals.items())
    )
