"""Convert a history with string IDs and dates to the typed table the load and audit jobs read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, when

from lotwatch.functions.conversion import (
    DATE_FORMATS,
    raise_if_unparsed,
    parse_date,
    parse_integer,
)
from lotwatch.schemas import require_columns
from lotwatch.sources.tables import write_tables

_ERROR_FLAG_COLUMNS = {"id": "bad_id", "inspection_date": "bad_date"}


def convert_history(
    history_df: DataFrame,
    output: str,
    date_formats: Sequence[str] = DATE_FORMATS,
    quarantine: bool = False,
) -> DataFrame:
    """Write ``typed_history`` and return all rows parsed, with ``bad_id`` and ``bad_date`` flags.

    An unparseable value fails the run. With ``quarantine``, its row is instead written to
    ``conversion_quarantine`` with the raw values and the failure reason. Nulls are valid.
    """
    require_columns(history_df, _ERROR_FLAG_COLUMNS, "text history")
    parsed = {
        "id": parse_integer(col("id")),
        "inspection_date": parse_date(col("inspection_date"), date_formats),
    }
    flags = {
        flag: isnotnull(name) & parsed[name].isNull()
        for name, flag in _ERROR_FLAG_COLUMNS.items()
    }
    reason = concat_ws(
        ",", *(when(is_invalid, flag) for flag, is_invalid in flags.items())
    )
    is_quarantined = reason != "" if quarantine else lit(False)
    validated = {
        name: raise_if_unparsed(value, col(name), name)
        for name, value in parsed.items()
    }
    tables = {
        "typed_history": history_df.filter(~is_quarantined).withColumns(validated),
        "conversion_quarantine": history_df.filter(is_quarantined).withColumn(
            "reason", reason
        ),
    }
    typed_df, quarantine_df = write_tables(tables, output).values()
    valid_df = typed_df.withColumns(dict.fromkeys(flags, lit(False)))
    return valid_df.unionByName(
        quarantine_df.drop("reason").withColumns(flags).withColumns(parsed)
    )
