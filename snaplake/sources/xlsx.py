"""Parse the cells of an XLSX file (ECMA-376) as text. Runs on executors via `decode_workbooks`."""

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import lru_cache
from itertools import repeat
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

Cells = list[str | None]

# Exceptions raised by corrupt, encrypted or non-XLSX files.
UNREADABLE_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_MAX_ROWS = 1_048_576
_MAX_COLUMNS = 16_384
_BYTES_PER_READ = 16 * 1024
# IDs of the built-in date and time formats in ECMA-376.
_DATE_FORMAT_IDS = frozenset([*range(14, 23), *range(45, 48)])
# Quoted text, escaped characters, padding, and colours or locales in brackets.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')


def read_sheets(content: bytes) -> Iterator[tuple[str, Iterator[Cells]]]:
    """Yield each worksheet's name and row iterator. A row ends at its last stored cell."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = _Workbook(archive)
        # Read each part to the end to verify its CRC. Sheets are verified later, as they are parsed.
        for non_sheet_part in sorted(
            set(archive.namelist()) - {part for _, part in workbook.sheets}
        ):
            with archive.open(non_sheet_part) as stream:
                while stream.read(io.DEFAULT_BUFFER_SIZE):
                    pass
        for name, part in workbook.sheets:
            yield name, workbook.rows(part)


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile):
        self.archive = archive
        workbook_part = next(
            iter(self._related("").get("officeDocument", {}).values()),
            "xl/workbook.xml",
        )
        root = self._parse(workbook_part)
        parts = self._related(workbook_part)
        if not root.tag.endswith("workbook"):
            raise ValueError("Not a workbook")
        self.ns = root.tag.removesuffix("workbook")
        self.value_tag, self.text_tag = self.ns + "v", self.ns + "t"
        self.sheets = []
        for sheet in root.iter(self.ns + "sheet"):
            rel_id = next(
                (value for key, value in sheet.items() if key.endswith("}id")), None
            )
            if rel_id not in parts.get("chartsheet", {}):
                self.sheets.append((sheet.attrib["name"], parts["worksheet"][rel_id]))
        settings = root.iter(self.ns + "workbookPr")
        self.from_1904 = any(
            setting.get("date1904") in ("1", "true") for setting in settings
        )
        self.strings = [
            self._string(item)
            for part in parts.get("sharedStrings", {}).values()
            for item in self._stream(part, "si")
        ]
        self.date_styles = {
            style
            for part in parts.get("styles", {}).values()
            for style in self._date_styles(part)
        }

    def rows(self, part: str) -> Iterator[Cells]:
        row_number = rows_yielded = 0
        for row in self._stream(part, "row"):
            row_number = int(row.get("r", row_number + 1))
            if not rows_yielded < row_number <= rows_yielded + _MAX_ROWS:
                raise ValueError(f"Row {row_number} is out of place")
            if cells := self._cells(row):
                yield from repeat([], row_number - rows_yielded - 1)
                yield cells
                rows_yielded = row_number

    def _cells(self, row: Element) -> Cells:
        cells, column = [], 0
        for cell in row.findall(self.ns + "c"):
            address = cell.get("r", "")
            if len(letters := address.rstrip("0123456789")) > 3:
                raise ValueError(f"No such cell: {address}")
            column = _column_number(letters) or column + 1
            if column == len(cells) + 1:
                cells.append(self._text(cell))
            else:
                cells.extend([None] * (column - len(cells)))
                cells[column - 1] = self._text(cell)
        return cells

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self.ns + "is")
            return None if item is None else self._string(item)
        value = cell.findtext(self.value_tag)
        if cell_type in ("str", "e"):
            return value
        if not value:
            return None
        if cell_type == "s":
            return self.strings[int(value)]
        if cell_type == "b":
            return str(value in ("1", "true"))
        if cell_type == "d":
            return _format_datetime(datetime.fromisoformat(value))
        if cell.get("s", "0") in self.date_styles:
            return _format_serial_date(value, self.from_1904)
        return _format_number(value)

    def _string(self, item: Element) -> str:
        """Return the text of a plain or rich-text string, excluding phonetic hints."""
        if len(item) == 1 and item[0].tag == self.text_tag:
            return item[0].text or ""
        runs = [item, *item.findall(self.ns + "r")]
        return "".join(run.findtext(self.text_tag, "") for run in runs)

    def _date_styles(self, part: str) -> Iterator[str]:
        styles = self._parse(part)
        is_date = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
        for custom_format in styles.findall(f"{self.ns}numFmts/{self.ns}numFmt"):
            format_code = _FORMAT_LITERALS.sub(
                "", custom_format.get("formatCode", "")
            ).partition(";")[0]
            is_date[custom_format.get("numFmtId")] = bool(
                re.search("[dmyhs]", format_code, re.IGNORECASE)
            )
        for index, style in enumerate(styles.findall(f"{self.ns}cellXfs/{self.ns}xf")):
            if is_date.get(style.get("numFmtId")):
                yield str(index)

    def _related(self, part: str) -> dict[str, dict[str, str]]:
        """Return a part's relationship targets, keyed by relationship type and then by ID."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        parts = {}
        for rel in (
            self._parse(rels_path) if rels_path in self.archive.namelist() else ()
        ):
            target = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"]))
            rel_type = posixpath.basename(rel.attrib["Type"])
            parts.setdefault(rel_type, {})[rel.get("Id")] = target.lstrip("/")
        return parts

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self.archive.read(part))

    def _stream(self, part: str, tag_name: str) -> Iterator[Element]:
        """Yield matching elements incrementally, without loading the whole XML tree into memory."""
        tag = self.ns + tag_name
        builder = ElementTree.TreeBuilder()
        tree = builder.start("part", {})
        parser = ElementTree.XMLParser(target=builder)
        with self.archive.open(part) as stream:
            while data := stream.read(_BYTES_PER_READ):
                yield from _drain_completed_elements(tree, tag)
                parser.feed(data)
        parser.close()
        yield from tree.iter(tag)


def _drain_completed_elements(node: Element, tag: str) -> Iterator[Element]:
    """Yield completed `tag` elements and prune all but the last branch, which may still be open."""
    while len(node) and node.tag != tag:
        for completed in node[:-1]:
            yield from completed.iter(tag)
        del node[:-1]
        node = node[0]


@lru_cache(_MAX_COLUMNS)
def _column_number(letters: str) -> int:
    """Convert column letters to a 1-based number: 'A' is 1, 'AB' is 28 and '' is 0."""
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    return number


def _format_number(value: str) -> str:
    if value.lstrip("-").isdigit():
        return str(int(value))
    # Adding zero drops the sign of -0.0.
    return f"{Decimal(repr(float(value) + 0.0)).normalize():f}"


def _format_serial_date(value: str, from_1904: bool) -> str:
    serial = float(value)
    if from_1904:
        epoch = datetime(1904, 1, 1)
    else:
        # The 1900 date system treats 1900 as a leap year, shifting dates after 28 February by a day.
        epoch = datetime(1899, 12, 31 if 0 < serial < 60 else 30)
    try:
        return _format_datetime(epoch + timedelta(days=serial))
    except OverflowError:
        return _format_number(value)


def _format_datetime(timestamp: datetime) -> str:
    rounded = timestamp.replace(tzinfo=None) + timedelta(milliseconds=500)
    return rounded.isoformat(sep=" ", timespec="seconds")
