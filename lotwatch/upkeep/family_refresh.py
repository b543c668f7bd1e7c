"""Upsert new product family workbooks into the material-to-family mapping table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, max_by, struct, when

from lotwatch import schemas
from lotwatch.plans.history import normalize_family_rows
from lotwatch.sources import workbooks
from lotwatch.sources.tables import write_table, write_tables


def family_changes(families_df: DataFrame, sheet_rows_df: DataFrame) -> DataFrame:
    """Return each material's new and previous family, using its last row in the latest file."""
    latest = max_by(struct("product_family"), struct(*workbooks.ORIGIN_COLUMNS))
    updates_df = (
        normalize_family_rows(sheet_rows_df)
        .groupBy("material_number")
        .agg(latest.alias("new"))
    )
    current_df = families_df.select(
        "material_number", struct("product_family").alias("old")
    )
    action = when(isnull("old"), "inserted").when(col("new") != col("old"), "updated")
    return current_df.join(updates_df, "material_number", "full").select(
        "material_number",
        coalesce("new", "old")["product_family"].alias("product_family"),
        col("old.product_family").alias("previous_family"),
        action.otherwise("unchanged").alias("action"),
    )


def refresh_families(
    families_df: DataFrame, files_df: DataFrame, output: str
) -> DataFrame:
    """Write ``family_changes``, the merged ``product_families`` and ``family_quarantine``.

    ``families_df`` must have one row per normalized material number, and may be the previous
    version of the merged table. Returns the changes.
    """
    sheets = workbooks.read_sheets(files_df, ["family"])["family"]
    changes_df = write_table(
        family_changes(families_df, sheets.rows), output, "family_changes"
    )
    merged_df = changes_df.select(*schemas.FAMILY_SHEET.columns)
    write_tables(
        {"product_families": merged_df, "family_quarantine": sheets.quarantine}, output
    )
    return changes_df
