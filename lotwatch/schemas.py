"""Table schema definitions and input schema validation."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lotwatch.functions.conversion import raise_if_unparsed, parse_date, parse_integer


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Collection[str], table_name: str) -> None:
    """Raise ``MissingColumnsError`` if ``df`` is missing any of the given columns."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


@dataclass(frozen=True)
class Schema:
    """A table's name, Spark column types and required columns."""

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast columns to the declared types and add missing optional columns as nulls.

        Undeclared columns pass through. Raises if a required column is missing or a string cannot
        be parsed as its declared integer or date type.
        """
        require_columns(df, self.required, self.name)
        source_types = dict(df.dtypes)
        casts = {
            name: self._converted(name, source_types.get(name))
            for name, dtype in self.types.items()
            if source_types.get(name) != dtype
        }
        return df.withColumns(casts) if casts else df

    def _converted(self, name: str, source_type: str | None) -> Column:
        value = col(name) if source_type else lit(None)
        dtype = self.types[name]
        if source_type != "string" or dtype not in ("int", "bigint", "date"):
            return value.cast(dtype)
        parsed = parse_date(value) if dtype == "date" else parse_integer(value, dtype)
        return raise_if_unparsed(parsed, value, f"{self.name}.{name}")


# The history columns that the audit reads.
AUDIT_COLUMNS = (
    "id",
    "po_number",
    "lot_number",
    "vendor_code",
    "vendor",
    "division",
    "inspection_date",
    "inspector",
    "item_number",
    "results",
    "reject_code",
    "path",
)

# Metadata columns of the offline list, which hold no inspection data.
LIST_ONLY_COLUMNS = ("document_links", "item_type", "combine_inspection")

_DELIVERY_TYPES = {
    "id": "bigint",
    "po_number": "string",
    "lot_number": "string",
    "vendor_code": "string",
    "vendor": "string",
    "factory": "string",
    "division": "string",
    "inspection_date": "date",
    "inspector": "string",
    "manufacture_date": "date",
    "item_number": "string",
    "qty_ea": "bigint",
    "results": "string",
    "reject_code": "string",
    "reject_description": "string",
}

_RECORD_TYPES = {
    **_DELIVERY_TYPES,
    "comments": "string",
    "created": "timestamp_ntz",
    "created_by": "string",
    "modified": "timestamp_ntz",
    "modified_by": "string",
    "path": "string",
    "shipping_destination": "string",
}

_EXPORT_TYPES = {
    "inspection_number": "bigint",
    "po_number": "string",
    "lot_number": "string",
    "supplier_number": "string",
    "supplier_name": "string",
    "division": "string",
    "date": "date",
    "inspector_name": "string",
    "manufacturing_year": "int",
    "manufacturing_month": "int",
    "part_number": "string",
    "total_quantity_received": "bigint",
    "result": "string",
    "shipping_destination": "string",
    "re_inspection": "string",
    "ncmr_number": "string",
}

_REPORT_TYPES = {
    "ncmr_number": "string",
    "description": "string",
    "defect_code": "string",
    "disposition_type": "string",
    "current_phase": "string",
}

_FAMILY_TYPES = {"material_number": "string", "product_family": "string"}

_WORKBOOK_TYPES = {
    "file_name": "string",
    "kind": "string",
    "saved_at": "timestamp_ntz",
    "content": "binary",
}

HISTORY = Schema(
    "inspection_history",
    {
        "seq": "bigint",
        **_DELIVERY_TYPES,
        "created": "timestamp_ntz",
        "path": "string",
        "shipping_destination": "string",
    },
    required=("seq", *AUDIT_COLUMNS),
)
HISTORY_SNAPSHOT = Schema(
    "history_snapshot",
    {name: HISTORY.types[name] for name in AUDIT_COLUMNS},
    AUDIT_COLUMNS,
)
NEW_RECORDS = Schema(
    "new_inspections", {**_RECORD_TYPES, "current_phase": "string"}, AUDIT_COLUMNS
)
OFFLINE = Schema(
    "offline_records",
    {
        **_RECORD_TYPES,
        **dict.fromkeys(LIST_ONLY_COLUMNS, "string"),
        "visit_type": "string",
    },
    required=LIST_ONLY_COLUMNS,
)
WORKBOOKS = Schema("export_workbooks", _WORKBOOK_TYPES, tuple(_WORKBOOK_TYPES))

# Sheet schemas describe a single workbook; the matching table schemas add provenance columns.
EXPORT_SHEET = Schema(
    "export", {**_EXPORT_TYPES, "remarks": "string"}, tuple(_EXPORT_TYPES)
)
REPORT_SHEET = Schema("defect_reports", _REPORT_TYPES, tuple(_REPORT_TYPES))
FAMILY_SHEET = Schema("family_sheet", _FAMILY_TYPES, tuple(_FAMILY_TYPES))
EXPORTS = Schema(
    "inspection_status",
    {**EXPORT_SHEET.types, "exported_on": "date"},
    required=(*_EXPORT_TYPES, "exported_on"),
)
REPORTS = Schema(
    "ncmr_reports",
    {**_REPORT_TYPES, "opened_on": "date"},
    required=(*_REPORT_TYPES, "opened_on"),
)
FAMILY_MAP = Schema(
    "product_family_map",
    {"seq": "bigint", **_FAMILY_TYPES},
    required=("seq", *_FAMILY_TYPES),
)
