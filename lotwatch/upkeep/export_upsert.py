"""Upsert exports into a table that holds the latest version of each inspection."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, unix_date

from lotwatch import schemas
from lotwatch.session import run_concurrently
from lotwatch.sources.batches import BatchTable

_VALUE_COLUMNS = ("date", "supplier_number", "part_number", "result", "ncmr_number")
# Ties within an export are broken by these columns, ascending with nulls last.
_TIEBREAK_COLUMNS = ("result", "date", "supplier_number", "part_number", "ncmr_number")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per inspection number. Merges are idempotent and order-independent."""
    tiebreakers = (
        expr for name in _TIEBREAK_COLUMNS for expr in (isnull(name), col(name))
    )
    latest = F.min(struct(-unix_date("last_exported_on"), *tiebreakers))
    return versions.groupBy("inspection_number").agg(
        *(latest[name].alias(name) for name in _VALUE_COLUMNS),
        F.min("first_exported_on").alias("first_exported_on"),
        F.max("last_exported_on").alias("last_exported_on"),
    )


class CurrentInspectionsTable:
    """Table of current inspections, with a quarantine for rows missing an inspection number."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.table = BatchTable(
            spark, f"{output}/current_inspections", ["inspection_number"]
        )
        self.quarantine = BatchTable(
            spark, f"{output}/unnumbered_exports", schemas.EXPORTS.columns
        )

    def merge(self, exports_df: DataFrame) -> DataFrame:
        """Upsert export rows by inspection number and return the updated table."""
        has_key = col("inspection_number").isNotNull()
        versions = exports_df.filter(has_key).select(
            "inspection_number",
            *_VALUE_COLUMNS,
            col("exported_on").alias("first_exported_on"),
            col("exported_on").alias("last_exported_on"),
        )
        row_count = count("*").alias("copies")
        quarantine_df = (
            exports_df.filter(~has_key).groupBy(*self.quarantine.keys).agg(row_count)
        )
        writes = [
            partial(self.table.merge, versions, _get_latest_versions),
            partial(self.quarantine.commit, quarantine_df),
        ]
        run_concurrently(exports_df.sparkSession, writes)
        return self.table.read()
