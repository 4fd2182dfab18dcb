"""Builders for small test tables and workbooks. All names and values in the tests are synthetic."""

import io
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaplake.sources.tables import SCHEMAS

# Test-only salt. It must match the value that the SQL files assume.
DEMO_SALT = "demo-salt"

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Styles 1 to 3 are date formats. Style 4 is a number format whose quoted unit resembles date codes.
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd\\-mmm\\-yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="22"/>'
    '<xf numFmtId="165"/></cellXfs>'
)


def june_timestamp(
    day: int, hour: int = 0, minute: int = 0, microsecond: int = 0
) -> datetime:
    return datetime(2026, 6, day, hour, minute, 0, microsecond, UTC)


def date_partition(day: str) -> dict:
    """Split a 'YYYY-MM-DD' date into year, month and day partition values."""
    return dict(zip(("year", "month", "day"), day.split("-")))


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table given a DDL schema or a standard table name. Missing values are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def make_file_row(
    version_id: int, path: str, content: bytes, modified_at: datetime | None = None
) -> dict:
    """Build a row holding a file's metadata and content."""
    return {
        "version_id": version_id,
        "path": path,
        "modified_at": modified_at or june_timestamp(1),
        "size_bytes": len(content),
        "content": content,
    }


def make_sheet_xml(rows: list[list]) -> str:
    """Render rows of strings and numbers as `sheetData` XML. None becomes a cell with no value."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            return f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'
        return (
            f'<c r="{address}"/>'
            if value is None
            else f'<c r="{address}"><v>{value}</v></c>'
        )

    return "".join(
        f'<row r="{row_num}">'
        + "".join(
            render_cell(f"{chr(ord('A') + col_idx)}{row_num}", value)
            for col_idx, value in enumerate(row)
        )
        + "</row>"
        for row_num, row in enumerate(rows, start=1)
        if row
    )


def make_workbook(
    sheets: dict[str, list[list] | str],
    shared_strings: str = "",
    workbook_props: str = "",
) -> bytes:
    """Build an XLSX file. Each sheet is a list of rows or the raw XML inside its `sheetData`."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="{target}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_type, target in targets
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(entries)}</Relationships>'

    sheet_paths = {
        name: f"worksheets/sheet{len(sheets) - i}.xml" for i, name in enumerate(sheets)
    }
    sheet_entries = "".join(
        f'<sheet name={quoteattr(name)} r:id="{sheet_paths[name]}"/>' for name in sheets
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><workbookPr {workbook_props}/>'
            f"<sheets>{sheet_entries}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("styles", "/xl/styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            *(("worksheet", path) for path in sheet_paths.values()),
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{STYLES_XML}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for name, rows in sheets.items():
        sheet_data = rows if isinstance(rows, str) else make_sheet_xml(rows)
        sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'
        parts[f"xl/{sheet_paths[name]}"] = sheet_xml
    return make_zip(parts)


def make_zip(parts: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()
