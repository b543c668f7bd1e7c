"""Helpers for building small XLSX files in tests."""

import io
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape
from zipfile import ZipFile, ZipInfo

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Styles: 1 = built-in date, 2 = custom datetime, 3 = number with date format letters in its unit.
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}><numFmts>
<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


@dataclass(frozen=True)
class RawCell:
    """The raw XML attributes and content of a cell element."""

    attributes: str
    content: str


def header(column: str) -> str:
    return (
        "Re-Inspection"
        if column == "re_inspection"
        else column.replace("_", " ").title()
    )


def make_sheet(
    columns: Sequence[str], records: Sequence[dict], header_row: int = 1
) -> list[list]:
    """Build sheet rows with the header at ``header_row``, adding a title if row 1 is free."""
    title_rows = [["Weekly export"], *[[]] * (header_row - 2)] if header_row > 1 else []
    data_rows = [[record.get(column) for column in columns] for record in records]
    return [*title_rows, list(map(header, columns)), *data_rows]


def workbook(
    rows: Sequence[Sequence],
    use_shared_strings: bool = True,
    use_1904_epoch: bool = False,
    ending: str = "",
) -> bytes:
    """Build an XLSX file with ``rows`` in its first sheet, which is not stored as ``sheet1.xml``."""
    shared_strings: list[str] = []
    epoch = datetime(1904, 1, 1) if use_1904_epoch else datetime(1899, 12, 30)

    def to_raw_cell(value: object) -> RawCell:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, datetime):
            return RawCell('s="2"', f"<v>{(value - epoch) / timedelta(days=1)}</v>")
        if isinstance(value, date):
            return RawCell('s="1"', f"<v>{(value - epoch.date()).days}</v>")
        if not isinstance(value, str):
            return RawCell("", f"<v>{value}</v>")
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if not use_shared_strings:
            return RawCell('t="inlineStr"', f"<is>{text}</is>")
        shared_strings.append(f"<si>{text}</si>")
        return RawCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")

    def render_cell(row_number: int, column_index: int, cell: RawCell) -> str:
        column_letters = "A" * (column_index // 26) + chr(ord("A") + column_index % 26)
        return (
            f'<c r="{column_letters}{row_number}" {cell.attributes}>{cell.content}</c>'
        )

    rows_xml = ""
    for row_number, row in enumerate(rows, start=1):
        cells = (
            render_cell(row_number, n, to_raw_cell(value))
            for n, value in enumerate(row)
            if value is not None
        )
        rows_xml += f'<row r="{row_number}">{"".join(cells)}</row>' if row else ""

    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
        ("styles", "styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    relationships_xml = "".join(
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets, start=1)
    )
    parts = {
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">
            <workbookPr date1904="{int(use_1904_epoch)}"/>
            <sheets><sheet name="Data" r:id="r2"/><sheet name="Notes" r:id="r1"/></sheets>
            </workbook>""",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}{ending}</sheetData></worksheet>"
        ),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as package:
        for name, xml in parts.items():
            package.writestr(ZipInfo(name), xml)
    return buffer.getvalue()
