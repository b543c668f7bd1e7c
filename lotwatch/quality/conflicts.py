"""Detect inspections with conflicting versions in the source workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_distinct,
    create_map,
    inline,
    lit,
    map_concat,
    sort_array,
)

from lotwatch.operators.joins import salted_join
from lotwatch.schemas import EXPORT_SHEET
from lotwatch.scratch import materialize
from lotwatch.sources.workbooks import filled_cells

_INSPECTION_NUMBER_COLUMN = "inspection_number"


def find_row_conflicts(ingested_rows: DataFrame) -> DataFrame:
    """Return inspection numbers with multiple row versions, and the columns that differ.

    Undeclared columns are also compared. A column missing from a file is treated as null.
    """
    declared_map_args = [
        arg
        for name in EXPORT_SHEET.columns
        for arg in (lit(name), col(name).cast("string"))
    ]
    cells = filled_cells(
        map_concat(create_map(*declared_map_args), "extra_columns")
    ).alias("cells")
    version_counts = materialize(
        ingested_rows.dropna(subset=_INSPECTION_NUMBER_COLUMN)
        .groupBy(_INSPECTION_NUMBER_COLUMN, "file_name", cells)
        .count()
    )
    conflicts = materialize(
        version_counts.groupBy(_INSPECTION_NUMBER_COLUMN)
        .agg(
            count_distinct("cells").alias("versions"),
            F.sum("count").alias("row_count"),
            count_distinct("file_name").alias("files"),
        )
        .filter(col("versions") > 1)
    )
    # A column differs if one of its values appears in only some of an inspection's rows.
    return (
        salted_join(
            version_counts,
            conflicts,
            [_INSPECTION_NUMBER_COLUMN],
            "inner",
            spread_by=["file_name", "cells"],
        )
        .select(*conflicts.columns, "count", inline("cells"))
        .groupBy(*conflicts.columns, "key", "value")
        .agg(F.sum("count").alias("holders"))
        .filter(col("holders") < col("row_count"))
        .groupBy(*conflicts.columns)
        .agg(array_join(sort_array(collect_set("key")), ",").alias("differing_columns"))
    )
