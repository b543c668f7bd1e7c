"""Decode XLSX files into string cell values on executors. Casting and validation are left to Spark.

This module is pickled by value for the executors, so it must not import from this package.
"""

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa

# Each file yields one metadata row with a null row number, plus one per sheet row below the header.
DECODED_SCHEMA = pa.schema(
    {
        "row_number": pa.int64(),
        "cells": pa.map_(pa.string(), pa.string()),
        "date_cells": pa.list_(pa.string()),
        "error": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000
# Header characters that are replaced with underscores by default.
SEPARATORS = " -"

# Built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_ESCAPE_PATTERN = re.compile("_x(00[0-9A-Fa-f]{2})_")

# A cell's text, and whether it is a date cell.
Cell = tuple[str, bool]


def column_name(header: str, separators: str = SEPARATORS) -> str:
    """``Re-Inspection`` as a column name: ``re_inspection``."""
    return re.sub(f"[{re.escape(separators)}]", "_", header.lower())


def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode workbooks into rows for ``mapInArrow``, passing through any extra columns."""
    input_cols = ["content", "header_row", "separators"]
    for batch in batches:
        metadata = batch.drop_columns(input_cols)
        for index in range(batch.num_rows):
            for decoded in _decode_workbook(
                *(batch[name][index].as_py() for name in input_cols)
            ):
                columns = (
                    metadata.take([index] * decoded.num_rows).columns + decoded.columns
                )
                yield pa.RecordBatch.from_arrays(
                    columns, metadata.schema.names + DECODED_SCHEMA.names
                )


def _decode_workbook(
    content: bytes, header_row: int, separators: str
) -> list[pa.RecordBatch]:
    """Return all decoded rows of a workbook, or a single error row if parsing fails anywhere."""
    try:
        rows = _iter_named_rows(content, header_row, separators)
        chunks = iter(lambda: list(islice(rows, _ROWS_PER_BATCH)), [])
        return [pa.RecordBatch.from_pylist(chunk, DECODED_SCHEMA) for chunk in chunks]
    except MemoryError:
        raise
    except Exception as error:
        # The content is already in memory, so any other error indicates a malformed file.
        return [pa.RecordBatch.from_pylist([{"error": repr(error)}], DECODED_SCHEMA)]


def _iter_named_rows(
    content: bytes, header_row: int, separators: str
) -> Iterator[dict]:
    names: dict[int, str] = {}
    for row_num, cells in _read_first_sheet(content):
        if row_num == header_row:
            for col_num, (header, _) in cells.items():
                name = column_name(header, separators)
                names[col_num] = f"{name}_{col_num}" if name in names.values() else name
        elif row_num > header_row and cells:
            row = {
                names.get(col_num, f"unnamed_{col_num}"): cell
                for col_num, cell in cells.items()
            }
            values = {name: text for name, (text, _) in row.items()}
            yield {
                "row_number": row_num,
                "cells": dict.fromkeys(names.values()) | values,
                "date_cells": [name for name, (_, is_date) in row.items() if is_date],
            }
    yield {"cells": dict.fromkeys(names.values())}


def _read_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row of the first sheet as its row number and non-empty cells by column number."""
    with ZipFile(io.BytesIO(content)) as package:
        workbook = ElementTree.fromstring(package.read("xl/workbook.xml"))
        parts = {}
        for rel in ElementTree.fromstring(package.read("xl/_rels/workbook.xml.rels")):
            target = posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[1:]
            parts[rel.get("Id")] = parts[posixpath.basename(rel.get("Type"))] = target

        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(package, parts.get("sharedStrings"), "si")
        ]
        date_styles = _read_date_styles(package, parts.get("styles"))
        properties = workbook.find("{*}workbookPr")
        uses_1904_epoch = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        sheet = workbook.find("{*}sheets/{*}sheet")
        rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))

        row_num = 0
        for row in _iter_elements(package, parts[rel_id], "row"):
            row_num = int(row.get("r", row_num + 1))
            cells, col_num = {}, 0
            for cell in row:
                col_num = (
                    _parse_column_number(cell.get("r"))
                    if cell.get("r")
                    else col_num + 1
                )
                value = _parse_cell(cell, shared_strings, date_styles, uses_1904_epoch)
                if value[0]:
                    cells[col_num] = value
            yield row_num, cells


def _iter_elements(
    package: ZipFile, part: str | None, tag: str
) -> Iterator[ElementTree.Element]:
    if part is None:
        return
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith("}" + tag):
                yield element
                element.clear()


def _extract_text(element: ElementTree.Element) -> str:
    """Concatenate text runs, skipping phonetic hints and decoding escapes such as ``_x000D_``."""
    text = ""
    for child in element:
        if child.tag.endswith("}t"):
            text += _ESCAPE_PATTERN.sub(
                lambda match: chr(int(match[1], 16)), child.text or ""
            )
        elif child.tag.endswith(("}r", "}is")):
            text += _extract_text(child)
    return text


def _read_date_styles(package: ZipFile, part: str | None) -> set[str]:
    if part is None:
        return set()
    styles = ElementTree.fromstring(package.read(part))
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for num_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = re.sub(
            r'"[^"]*"|\[[^]]*]|[\\_*].', "", num_format.get("formatCode")
        )
        is_date[int(num_format.get("numFmtId"))] = bool(
            re.search("(?i)[ymdhs]", placeholders)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _parse_column_number(cell_ref: str) -> int:
    col_num = 0
    for letter in cell_ref.rstrip("0123456789"):
        col_num = col_num * 26 + ord(letter) - ord("A") + 1
    return col_num


def _parse_cell(
    cell: ElementTree.Element,
    shared_strings: list[str],
    date_styles: set[str],
    uses_1904_epoch: bool,
) -> Cell:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return _extract_text(cell), False
    value = cell.findtext(cell.tag.removesuffix("c") + "v")
    if not value:
        return "", False
    if cell_type == "s":
        return shared_strings[int(value)], False
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE", False
    if cell_type == "d":
        return (
            datetime.fromisoformat(value)
            .replace(tzinfo=None)
            .isoformat(" ", "seconds"),
            True,
        )
    if cell_type != "n":
        return value, False

    number = Decimal(value)
    if cell.get("s", "0") in date_styles and (
        dt := _serial_to_datetime(number, uses_1904_epoch)
    ):
        return dt.isoformat(" "), True
    is_integer = float(value).is_integer() and number == number.to_integral_value()
    return str(int(number)) if is_integer else value, False


def _serial_to_datetime(serial: Decimal, uses_1904_epoch: bool) -> datetime | None:
    """Convert an Excel date serial to a datetime rounded to seconds, or None if out of range."""
    if serial < 0:
        return None
    # The 1900 date system counts the nonexistent 29 February 1900 as serial 60.
    epoch = (
        datetime(1904, 1, 1)
        if uses_1904_epoch
        else datetime(1899, 12, 31 if serial < 60 else 30)
    )
    try:
        return epoch + timedelta(seconds=round(serial * 86400))
    except OverflowError:
        return None
