"""Naive reference implementations of the file-based jobs.

This module shares no code with the library. Functions named after a query take a data directory
and return that query's expected rows.
"""

import csv
import io
import json
import re
import zipfile
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from functools import cache
from xml.dom import minidom

import pyarrow.parquet as pq

# Strings that are parsed as null.
NULL_MARKERS = {
    *(
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
    ),
    *("<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"),
}
PARTITION_PATTERN = re.compile(r"year=(\d{4})/month=(\d\d)/day=(\d\d)")


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def unmarked(text):
    return None if text in NULL_MARKERS else text


def plain_name(text):
    return re.sub("[ .]", "_", (text or "").lower().strip())


def normalize_header(header):
    seen, names = Counter(), []
    for idx, cell in enumerate(header):
        label = cell or f"Unnamed: {idx}"
        names.append(plain_name(f"{label}.{seen[label]}" if seen[label] else label))
        seen[label] += 1
    return names


@cache
def grids(content):
    """Return each sheet's name and rectangular cell grid, or None if the workbook is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
        workbook = parts["xl/workbook.xml"]
        rels = parts["xl/_rels/workbook.xml.rels"]
        targets = {
            rel.getAttribute("Id"): "xl/"
            + rel.getAttribute("Target").removeprefix("/xl/")
            for rel in rels.getElementsByTagName("Relationship")
        }
        return [
            (
                sheet.getAttribute("name"),
                _parse_sheet_grid(parts[targets[sheet.getAttribute("r:id")]], parts),
            )
            for sheet in workbook.getElementsByTagName("sheet")
        ]
    except (zipfile.BadZipFile, KeyError):
        return None


def _get_inner_text(node, tag):
    elements = node.getElementsByTagName(tag)
    return (
        "".join(text.data for element in elements for text in element.childNodes)
        if elements
        else None
    )


def _parse_sheet_grid(sheet, parts):
    strings_xml = parts.get("xl/sharedStrings.xml")
    shared_strings = (
        [_get_inner_text(item, "t") for item in strings_xml.getElementsByTagName("si")]
        if strings_xml
        else []
    )
    styles = parts["xl/styles.xml"].getElementsByTagName("cellXfs")[0].childNodes
    uses_1904_epoch = 'date1904="1"' in parts["xl/workbook.xml"].toxml()
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
    cells = {}
    for cell in sheet.getElementsByTagName("c"):
        cell_type = cell.getAttribute("t")
        value = _get_inner_text(cell, "v")
        format_id = styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId")
        if cell_type == "inlineStr":
            value = _get_inner_text(cell, "t")
        elif cell_type == "s":
            value = shared_strings[int(value)]
        elif cell_type == "b":
            value = ("False", "True")[int(value)]
        elif not cell_type and value and format_id in ("14", "22", "164"):
            value = str(epoch + timedelta(seconds=round(float(value) * 86400)))
        elif not cell_type and value:
            value = repr(float(value)).removesuffix(".0")
        address = cell.getAttribute("r")
        cells[int(address[1:]) - 1, ord(address[0]) - ord("A")] = value
    height, width = (
        max((position[axis] + 1 for position in cells), default=0) for axis in (0, 1)
    )
    return [
        [cells.get((row, column)) for column in range(width)] for row in range(height)
    ]


def read_data_sheets(upload):
    """Yield the name, header and data rows of each sheet that has data."""
    for name, grid in grids(upload["content"]) or []:
        rows = grid[1:] if grid and len(grid[0]) - grid[0].count(None) < 2 else grid
        if rows[1:]:
            yield name, rows[0], rows[1:]


def get_latest_uploads(data_dir, as_of_june_day=None, readable=False):
    latest_by_path = {}
    uploads = table(data_dir, "raw_files")
    for upload in sorted(
        uploads, key=lambda row: (row["modified_at"], row["version_id"])
    ):
        if not re.fullmatch(r"(?s)raw/.*\.(?i:xlsx)", upload["path"]):
            continue
        if as_of_june_day and upload["modified_at"] > datetime(
            2026, 6, as_of_june_day, 12, 30, tzinfo=UTC
        ):
            continue
        if not readable or grids(upload["content"]) is not None:
            latest_by_path[upload["path"]] = upload | {"source": upload["path"][4:]}
    return [latest_by_path[path] for path in sorted(latest_by_path)]


def workbook_scan(data_dir):
    return [
        (upload["source"], sheet, row_idx, cells)
        for upload in get_latest_uploads(data_dir)
        for sheet, grid in grids(upload["content"]) or []
        for row_idx, cells in enumerate(grid)
    ]


def broken_uploads(data_dir):
    """Return each unreadable workbook and its fallback version, omitting the error message."""
    readable = get_latest_uploads(data_dir, readable=True)
    fallback_versions = {upload["path"]: upload["version_id"] for upload in readable}
    unreadable = (
        upload
        for upload in get_latest_uploads(data_dir)
        if grids(upload["content"]) is None
    )
    return [
        (upload["path"], upload["version_id"], fallback_versions.get(upload["path"]))
        for upload in unreadable
    ]


def exported_sheets(data_dir):
    """Map each object key in the processed zone to its source path, sheet name and rows."""
    sheets_by_key = {}
    for upload in get_latest_uploads(data_dir):
        folder, _, filename = upload["source"].rpartition("/")
        for sheet, header, rows in read_data_sheets(upload):
            key_suffix = "_".join(
                f"{''.join(filename.split('.xlsx'))}/{sheet}".split(" ")
            )
            sheets_by_key[f"processed/{folder}/{key_suffix}.csv"] = (
                upload["path"],
                sheet,
                [header, *rows],
            )
    return sheets_by_key


def workbooks_to_csv(data_dir):
    return [
        (key, path, sheet, len(rows), len(rows[0]))
        for key, (path, sheet, rows) in exported_sheets(data_dir).items()
    ]


def incremental_ingest(data_dir):
    bookmarks_by_path = defaultdict(list)
    for bookmark in table(data_dir, "ingest_bookmarks"):
        bookmarks_by_path[bookmark["path"]].append(bookmark)
    for upload in get_latest_uploads(data_dir):
        bookmarks = bookmarks_by_path[upload["path"]]
        same_mtime = [b for b in bookmarks if b["modified_at"] == upload["modified_at"]]
        if ("written", upload["size_bytes"]) in [
            (b["status"], b["size_bytes"]) for b in same_mtime
        ]:
            continue
        row_counts = [len(rows) for _, _, rows in read_data_sheets(upload)]
        reason = "retry" if same_mtime else "changed" if bookmarks else "new"
        status = "failed" if grids(upload["content"]) is None else "written"
        yield upload["path"], upload["version_id"], reason, status, len(
            row_counts
        ), sum(row_counts)


def stream_workbook_ingest(data_dir, as_of_june_day=None):
    return [
        (upload["source"], sheet, upload["version_id"], len(rows))
        for upload in get_latest_uploads(data_dir, as_of_june_day, readable=True)
        for sheet, _, rows in read_data_sheets(upload)
    ]


def snapshot_backfill(data_dir):
    return [
        ("2026", "06", str(day), *sheet)
        for day in range(20, 27)
        for sheet in stream_workbook_ingest(data_dir, day)
    ]


def workbook_membership_diff(data_dir):
    def iter_team_members(day):
        for upload in get_latest_uploads(data_dir, day, readable=True):
            for _, header, rows in read_data_sheets(upload):
                for row in rows if upload["source"].startswith("Teams/") else []:
                    cells = dict(reversed(list(zip(map(plain_name, header), row))))
                    if key_match := re.fullmatch(
                        r" *([0-9]{1,18})(\.0)? *", cells.get("s_no") or ""
                    ):
                        name = unmarked(cells.get("names"))
                        domain = unmarked(cells.get("domain"))
                        yield int(key_match[1]), name, domain, upload["source"]

    for day, other_day, status in ((24, 22, "ONBOARDED"), (22, 24, "OFFBOARDED")):
        other_keys = {member[0] for member in iter_team_members(other_day)}
        yield from (
            (*member, status)
            for member in iter_team_members(day)
            if member[0] not in other_keys
        )


def lake_refresh(data_dir):
    for upload in get_latest_uploads(data_dir, 24):
        for sheet, header, rows in read_data_sheets(upload):
            rows = [
                tuple(unmarked((cell or "").strip(" ")) for cell in row) for row in rows
            ]
            key_indices = [
                idx
                for idx, h in enumerate(header)
                if plain_name(h) in ("s_no", "service_name")
            ]
            valid = [
                row
                for row in rows
                if (row[key_indices[0]] if key_indices else any(row))
            ]
            counts = (
                len(rows),
                len(set(valid)),
                len(rows) - len(valid),
                len(valid) - len(set(valid)),
            )
            yield upload["source"], sheet, "year=2026/month=06/day=24", *counts


def _list_csv_files(data_dir):
    files = table(data_dir, "processed_files")
    return [
        file
        for file in files
        if re.fullmatch(r"(?s)processed/.*\.(?i:csv)", file["path"])
    ]


def _iter_csv_records(text):
    return (
        record
        for record in csv.reader(io.StringIO(text, newline=""), strict=True)
        if record
    )


def parse_csv(content, distinct_names=False):
    """Return the header and padded records (null markers as None), or None for a malformed file."""
    try:
        header, *records = _iter_csv_records(content.decode("utf-8-sig"))
    except (ValueError, csv.Error):
        return None
    if any(len(record) > len(header) for record in records):
        return None
    if distinct_names and len(set(normalize_header(header))) < len(header):
        return None
    padding = [None] * len(header)
    return header, [
        [*map(unmarked, record), *padding][: len(header)] for record in records
    ]


def read_valid_csv_files(data_dir, distinct_names=False):
    parsed = (
        (f["path"], parse_csv(f["content"], distinct_names))
        for f in _list_csv_files(data_dir)
    )
    return [(path, *content) for path, content in parsed if content]


def csv_scan(data_dir):
    return [
        (path, row_idx, header, record)
        for path, header, records in read_valid_csv_files(data_dir)
        for row_idx, record in enumerate(records)
    ]


def infer_column_type(raw_values):
    values = [text for text in raw_values if text is not None]

    def all_match(pattern):
        return values and all(
            re.fullmatch(pattern, value, re.ASCII) for value in values
        )

    if all_match(r" *[-+]?\d+ *"):
        return (
            "long"
            if all(-(2**63) <= int(value) < 2**63 for value in values)
            else "string"
        )
    if all_match(r" *[-+]?(\d+|\d+\.\d*|\.\d+)([eE][-+]?\d+)? *"):
        return "double"
    return "boolean" if all_match("(?i)true|false") else "string"


def type_inference(data_dir):
    for path, header, records in read_valid_csv_files(data_dir):
        for col_idx in range(len(header)):
            values = [record[col_idx] for record in records]
            yield path, col_idx, infer_column_type(values), values.count(None), len(
                values
            ) - values.count(None)


def type_conflicts(data_dir):
    columns_by_path = {
        path: normalize_header(header)
        for path, header, _ in read_valid_csv_files(data_dir)
    }
    type_counts = defaultdict(Counter)
    for path, col_idx, data_type, _, non_null_count in type_inference(data_dir):
        if non_null_count and path.count("/") > 1:
            type_counts[path.split("/")[1], columns_by_path[path][col_idx]][
                data_type
            ] += 1
    return [
        (*column, counts["long"], counts["double"], counts["boolean"], counts["string"])
        for column, counts in type_counts.items()
        if len(counts) > 1
    ]


def convert_csv_zone(data_dir):
    """Yield the conversion result for each file, omitting the error message."""
    for file in _list_csv_files(data_dir):
        path = file["path"]
        parsed = parse_csv(file["content"], distinct_names=True)
        if parsed:
            key = "curated-parquet/" + ".parquet".join(
                path.partition("/")[2].split(".csv")
            )
            yield path, "converted", key, len(parsed[1]), normalize_header(parsed[0])
        else:
            yield path, "failed", None, None, None


def stream_csv_convert(data_dir):
    totals = defaultdict(Counter)
    for path, status, _, row_count, _ in convert_csv_zone(data_dir):
        if path.count("/") > 1:
            partition_match = PARTITION_PATTERN.search(path)
            group_key = path.split("/")[1], (
                partition_match[0] if partition_match else "undated"
            )
            totals[group_key].update([status], rows=row_count or 0)
    return [
        (*key, counts["converted"], counts["failed"], counts["rows"])
        for key, counts in totals.items()
    ]


def schema_merge(data_dir):
    output_columns = (
        "s_no names skill_set domain doj location billable experience notes".split()
    )
    for path, header, records in read_valid_csv_files(data_dir, distinct_names=True):
        partition_match = PARTITION_PATTERN.search(path)
        lineage = (
            path[10:],
            path.split("/")[-1][:-4],
            *(partition_match.groups() if partition_match else [None] * 3),
        )
        for record in records if path.startswith("processed/Teams/") else []:
            yield *lineage, *map(
                dict(zip(normalize_header(header), record)).get, output_columns
            )


def crawl_processed_zone(data_dir):
    partitions_by_column = defaultdict(list)
    for file in _list_csv_files(data_dir):
        try:
            header = next(
                _iter_csv_records(
                    file["content"].decode("utf-8-sig", "surrogateescape")
                )
            )
            ",".join(header).encode()
        except (StopIteration, csv.Error, UnicodeError):
            continue
        partition_match = PARTITION_PATTERN.search(file["path"])
        for name in (
            set(normalize_header(header)) if file["path"].count("/") > 1 else []
        ):
            partitions_by_column[file["path"].split("/")[1], name].append(
                partition_match and partition_match[0]
            )
    for key, file_partitions in partitions_by_column.items():
        partitions = set(file_partitions) - {None}
        yield *key, len(file_partitions), len(partitions), min(
            partitions, default=None
        ), max(partitions, default=None)


def audit_sidecar_load(data_dir):
    string_fields = "source", "sheet", "processed_at", "partition"
    count_fields = "total_rows", "valid_rows", "rejected_rows", "duplicates_removed"
    for file in table(data_dir, "processed_files"):
        if not re.fullmatch(r"(?s)processed/(.*/)?schema\.json", file["path"]):
            continue
        try:
            sidecar = json.loads(file["content"].decode(), parse_constant=int)
        except ValueError:
            sidecar = None
        status, sidecar = (
            ("loaded", sidecar) if isinstance(sidecar, dict) else ("malformed", {})
        )
        strings = {name: value for name, value in sidecar.items() if type(value) is str}
        longs = {
            name: n
            for name, n in sidecar.items()
            if type(n) is int and -(2**63) <= n < 2**63
        }
        yield file["path"], status, *map(strings.get, string_fields), *map(
            longs.get, count_fields
        )


def greedy_picks(candidate_sets):
    """Compute a greedy set cover from a mapping of candidate IDs to their item sets."""
    covered, picks = set(), []
    while gains := {
        set_id: uncovered
        for set_id, items in candidate_sets.items()
        if (uncovered := items - covered)
    }:
        best = max(sorted(gains), key=lambda set_id: len(gains[set_id]))
        covered |= gains[best]
        picks.append((len(picks) + 1, best, sorted(gains[best]), len(covered)))
    return picks


def covering_team(data_dir):
    def read_snapshot(name):
        rows = table(data_dir, name)
        return [
            row for row in rows if row["year"] + row["month"] + row["day"] == "20260624"
        ]

    services = {
        (row["service_name"] or "").strip(" ").lower()
        for row in read_snapshot("services")
    }
    services_by_member = defaultdict(set)
    for row in read_snapshot("roster"):
        if row["s_no"] is not None:
            skills = (row["skill_set"] or "").lower()
            services_by_member[row["s_no"]] |= {
                service for service in services if service and service in skills
            }
    return greedy_picks(services_by_member)
