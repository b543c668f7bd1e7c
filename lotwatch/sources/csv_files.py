"""Read and write CSV files that round-trip losslessly and work with spreadsheets and databases.

The dialect is RFC 4180 with LF line endings. As in PostgreSQL, an empty field is null and ``""`` is
an empty string.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import StructType

from lotwatch.operators.columns import column
from lotwatch.sources.editions import publish

# Multiline CSV files are not splittable, so cap their size. This limit also fits one worksheet.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(
    df: DataFrame, output: str, name: str, headers: Mapping[str, str] | None = None
) -> str:
    """Write ``df`` as CSV to ``output/name``, replacing the previous version, and return the path.

    Columns in ``headers`` are renamed and written first, in mapping order. The remaining columns
    keep their names. Maps, arrays and structs are serialized as JSON.
    """
    json_cols = {
        field: to_json(column(field)) for field, dtype in df.dtypes if "<" in dtype
    }
    aliases = {
        field: header
        for field, header in (headers or {}).items()
        if field in df.columns
    }
    aliases |= {field: field for field in df.columns if field not in aliases}
    output_df = (
        df.withColumns(json_cols).select(*map(column, aliases)).toDF(*aliases.values())
    )
    writer = output_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    publish(df.sparkSession, output, {name: writer.csv})
    return f"{output}/{name}"


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files in this dialect, failing on a header mismatch or a malformed value."""
    # The parser substitutes this sentinel for empty fields. The default is the empty string,
    # which would also turn quoted empty strings into nulls.
    sentinel = uuid.uuid4().hex
    strict = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "enableDateTimeParsingFallback": False,
    }
    reader = spark.read.options(
        **_CSV_OPTIONS, **strict, multiLine=True, nullValue=sentinel
    )
    return reader.schema(schema).csv(path)
