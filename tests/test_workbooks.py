"""Tests for workbook decoding. The XML is handwritten so a writer bug cannot mask a reader bug."""

import io
import math
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snaplake.sources.workbooks import (
    ROWS_PER_BLOCK,
    data_rows,
    filter_sheets_with_data,
    decode_latest_readable,
    decode_workbooks,
)
from snaplake.sources.xlsx import UNREADABLE_WORKBOOK_ERRORS, read_sheets
from tests.builders import (
    DOCUMENT_RELS_NS,
    SPREADSHEET_NS,
    make_df,
    make_file_row,
    make_workbook,
    make_zip,
)
from tests.compare import assert_rows

SHARED_STRINGS_XML = (
    '<si><t xml:space="preserve"> a &amp; b </t></si>'
    "<si><r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
)
XML_TEXTS = st.text(
    st.characters(exclude_categories=["C"], include_characters="\t\r\n")
)


def read_grids(content):
    return [(name, list(rows)) for name, rows in read_sheets(content)]


def read_cell_text(cell_xml, workbook_properties=""):
    [(_, [[text]])] = read_grids(
        make_workbook(
            {"s": f"<row>{cell_xml}</row>"}, SHARED_STRINGS_XML, workbook_properties
        )
    )
    return text


def edit_workbook(content, edit):
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name: edit(name, archive.read(name).decode()) for name in archive.namelist()
        }
    return make_zip({name: text for name, text in parts.items() if text is not None})


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " a & b "),
        ('<c t="s"><v>1</v></c>', "rich"),
        ('<c t="s"><v>2</v></c>', ""),
        ('<c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c>', "inline"),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="e"><v>#DIV/0!</v></c>', "#DIV/0!"),
        ('<c t="str"><f>A2</f><v>cached</v></c>', "cached"),
        ("<c><f>1+1</f><v>2</v></c>", "2"),
        ("<c><f>1+1</f></c>", None),
        ('<c s="1"/>', None),
        ("<c><v>12.0</v></c>", "12"),
        ("<c><v>-0.0</v></c>", "0"),
        ("<c><v>1.2E+21</v></c>", "1200000000000000000000"),
        ("<c><v>123456789012345678901</v></c>", "123456789012345678901"),
        ("<c><v>1.0000000000000001E-5</v></c>", "0.00001"),
        ('<c s="4"><v>435.99000000000001</v></c>', "435.99"),
        ('<c s="1"><v>1</v></c>', "1900-01-01 00:00:00"),
        ('<c s="2"><v>61</v></c>', "1900-03-01 00:00:00"),
        ('<c s="3"><v>46146.572916666664</v></c>', "2026-05-04 13:45:00"),
        ('<c s="3"><v>46146.999999</v></c>', "2026-05-05 00:00:00"),
        ('<c s="1"><v>99999999</v></c>', "99999999"),
        ('<c t="d"><v>2026-06-24T12:30:00Z</v></c>', "2026-06-24 12:30:00"),
    ],
)
def test_decodes_cell_values_as_text(cell, text):
    assert read_cell_text(cell) == text


def test_supports_1904_date_system():
    assert (
        read_cell_text('<c s="1"><v>1.5</v></c>', 'date1904="true"')
        == "1904-01-02 12:00:00"
    )


def test_sparse_rows_and_cells_preserve_positions():
    sheet_xml = '<row r="2"><c r="B2"><v>1</v></c><c><v>2</v></c></row><row><c r="AA3"/></row><row r="9"/>'

    assert read_grids(make_workbook({"s": sheet_xml})) == [
        ("s", [[], [None, "1", "2"], [None] * 27])
    ]


def test_supports_strict_namespaces_and_skips_chart_sheets():
    def edit_part(name, text):
        text = text.replace(
            '/worksheet" Target="worksheets/sheet2', '/chartsheet" Target="chart'
        )
        strict_xml = text.replace(
            SPREADSHEET_NS, "http://purl.oclc.org/ooxml/spreadsheetml/main"
        )
        return strict_xml.replace(
            DOCUMENT_RELS_NS, "http://purl.oclc.org/ooxml/officeDocument/relationships"
        )

    content = edit_workbook(make_workbook({"chart": [], "data": [["x"]]}), edit_part)

    assert read_grids(content) == [("data", [["x"]])]


# Each case deliberately corrupts a synthetic workbook.
@pytest.mark.parametrize(
    "edit",
    [
        lambda name, text: None if "sheet1" in name else text,
        lambda name, text: text[:-5] if "sheet1" in name else text,
        lambda name, text: text.replace('<c r="A1">', '<c r="A1" t="s">'),
        lambda name, text: text.replace('<row r="1">', '<row r="9000000000">'),
        lambda name, text: text.replace("<workbook ", "<memo ").replace(
            "</workbook>", "</memo>"
        ),
    ],
    ids=[
        "sheet missing",
        "sheet cut short",
        "string missing",
        "absurd row",
        "no workbook",
    ],
)
def test_corruption_makes_entire_workbook_unreadable(edit):
    with pytest.raises(UNREADABLE_WORKBOOK_ERRORS):
        read_grids(
            edit_workbook(make_workbook({"fine": [["x"]], "damaged": [[7]]}), edit)
        )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.none() | XML_TEXTS, min_size=1, max_size=5), max_size=5))
def test_arbitrary_text_grid_round_trips(grid):
    assert read_grids(make_workbook({"s": grid})) == [("s", grid)]


def test_every_block_of_large_sheet_includes_header():
    rows = [
        ["Title"],
        ["n", "text"],
        *([n] if n % 2 else [n, "x"] for n in range(25_000)),
    ]
    blocks_df = filter_sheets_with_data(
        decode_workbooks(
            make_df(
                "raw_files",
                [make_file_row(1, "raw/a.xlsx", make_workbook({"s": rows}))],
            )
        )
    )

    assert blocks_df.count() == math.ceil(len(rows) / ROWS_PER_BLOCK) > 1
    assert_rows(
        data_rows(blocks_df, "header"),
        [
            (["n", "text"], n + 2, [str(n), None if n % 2 else "x"])
            for n in range(25_000)
        ],
    )


def test_falls_back_to_latest_readable_version_after_many_corrupt_versions():
    valid_workbook = make_workbook({"s": [["a", "b"], [1, 2]]})
    uploads = [
        make_file_row(n, "raw/a.xlsx", valid_workbook if n < 3 else b"")
        for n in range(15)
    ]
    uploads += [
        make_file_row(20, "raw/never.xlsx", b""),
        make_file_row(21, "raw/fine.xlsx", valid_workbook),
    ]

    blocks_df = decode_latest_readable(make_df("raw_files", uploads))

    assert_rows(blocks_df.filter("error IS NULL").select("version_id"), [(2,), (21,)])
    assert_rows(
        blocks_df.filter("error IS NOT NULL").select("version_id"),
        zip([*range(3, 15), 20]),
    )
