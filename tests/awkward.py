"""Generators for small versions of all standard tables, consisting mostly of edge cases.

All data is synthetic, including the deliberately corrupted files.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    june_timestamp,
    date_partition,
    make_file_row,
    make_workbook,
    make_zip,
)

DAYS = (
    "2025-12-31 2026-01-01 2026-03-15 2026-05-30 2026-05-31 2026-06-01 2026-06-02 2026-06-22 "
    "2026-06-23 2026-06-24 2026-06-26 2026-06-30 2026-07-01"
).split()
NAMES = ["Ann Oak", " ann oak", "ANN OAK ", "Émile Fir", "Bo", "😀", "", " ", None]
DOMAINS = [
    "Cloud",
    " Cloud",
    "cloud",
    "Data",
    "Not Specified",
    "\tData",
    "Étude",
    "",
    " ",
    None,
]
JOIN_DATES = [
    *("2020-01-02", " 2020-01-02 ", "2024-02-29 00:00:00", "2026-06-24", "2026-06-25"),
    *(
        "2023-02-29",
        "2020-1-2",
        "02/01/2020",
        "2020-01-02\n",
        "2020-01-02 08:00:00",
        "",
        None,
    ),
]
SKILLS = [
    *(
        "AWS",
        "aws",
        "Laws",
        '"Azure"',
        "Docker",
        "Go",
        "R",
        "C++",
        "Spark",
        "S_ark",
        "MODÈLE",
    ),
    *(
        "\tGit",
        "Git ",
        "Git",
        "a\\b",
        "SQL\nLinux",
        "100% Up",
        "😀😀",
        "😀😀😀",
        "ｚｚｚ",
        "",
    ),
]
SERVICES = [
    *(
        "AWS",
        " aws ",
        "AWS Docker",
        "Azure",
        "R",
        "Go",
        "C++",
        "S_ark",
        "Sp%k",
        "sql%linux",
        "%",
    ),
    *(
        "modèle",
        "a\\b",
        "a\\",
        "100%",
        "(x)",
        "S.ark",
        "Git ",
        "😀",
        "_",
        "Flink",
        "",
        " ",
        None,
    ),
]
SOURCES = [
    "Teams/A B.xlsx",
    "Teams/A_B.xlsx",
    "É.XLSX",
    "Teams/x.xlsx y.xlsx",
    "T.csv/a.xlsx",
]
SHEETS = ["Sheet 1", "Sheet_1"]
KEYS = [
    *(
        "1",
        "01",
        "1.0",
        " 1 ",
        "2",
        "3",
        "4",
        "41",
        "42",
        "9" * 18,
        "9" * 19,
        "5000000000",
    ),
    *("1.00", "-1", "+1", "1\n", "\t1", "١", "TBD", "", None),
]
CELLS = [
    "k",
    "k",
    "k.1",
    "S.No",
    " s no\t",
    "É",
    'a"b',
    "a,b",
    "a\rb",
    "a\nb",
    "\\",
    " ",
    "",
    None,
]
HEADERS = [
    ["S.No", "Names", "Domain"],
    [" names ", "S No", "s_no"],
    ["Service Name", None],
    ["Names"],
]
COLUMN_TYPES = ["long", "double", "string", "boolean", None]

CSV_TEXTS = [
    b'S.No,Names,Skill Set\r\n1,Ann,"AWS, ""Git""\r\nSQL"\r\n\r\n2,NA\r\n,,\r\n',
    b'\xef\xbb\xbf\n\r\n"Names", S.No ,Odd #1\nBo, 007 ,5" disk\n"N/A",+3,"null"\n"", 4, NA',
    b"k,k,,z,k\n1.5,true,9223372036854775807,9223372036854775808,1e2\n.5,FALSE,-1,1,3\n",
    b'a,b,c,d,e,f\ny,1d,"1,200", true,99999999999999999999,inf\nn,2,3,true,0.5,1\n',
    b'only\n""\n \nx\n',
    b"Domain,DOJ\n",
    b"s_no,k\nTBD,\n",
    b"A B,a.b\n1,2\n",
    b"a,b\n1,2,\n",
    b'a,b\n1,"open\n2,3\n',
    b'"a,b\n1,2\n',
    b"a,b\n\xff,2\n",
    b"a\xe9,b\n1,2\n",
    "�, Notes \n ,\u0085\n".encode(),
    b"\xef\xbb\xbf\r\n",
    b"",
]
JSON_TEXTS = [
    b'{"source":"a\\u00e9\\n","sheet":"s","total_rows":3,"valid_rows":-2,"job":{"sheet":1}}',
    b'\n{\n "source": 5, "sheet": null, "Sheet": "x", "total_rows": "3", "valid_rows": 2.0,\n'
    b' "rejected_rows": 9223372036854775808, "duplicates_removed": true, "partition": ["p"]\n}\n',
    b'{"total_rows":1e2,"valid_rows":1,"valid_rows":2,"processed_at":""}',
    *(
        b"{}",
        b"",
        b"null",
        b'[{"sheet":"s"}]',
        b'{"sheet":"s"} x',
        b'{"sheet":"s"}{}',
        b"{}}",
    ),
    *(
        b'{"sheet":"s",',
        b"{'sheet':'s'}",
        b'{"sheet":"\xff"}',
        b'{"a":NaN}',
        b'{},"a":1',
    ),
]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every standard table, keyed by table name."""
    rng = random.Random(seed)
    raw_files = _generate_raw_files(rng)
    return {
        "roster": _generate_roster(rng),
        "services": [
            {
                "category": rng.choice(DOMAINS),
                "service_name": rng.choice(SERVICES),
                **date_partition(day),
            }
            for day in [*DAYS[2:], "2026-06-27"]
            for _ in range(30)
        ],
        "roster_feed": _generate_feed(rng),
        "audit_runs": _generate_audit_runs(rng),
        "raw_files": raw_files,
        "ingest_bookmarks": _generate_bookmarks(rng, raw_files),
        "sheet_rows": _generate_sheet_rows(rng),
        "processed_files": _generate_processed_files(rng),
        **_generate_curated_zone(rng),
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write each table as Parquet under `data_dir` and return the directory path."""
    for name, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_member(rng) -> dict:
    skills = rng.choice([",", ", ", " | ", "|", ' "| ']).join(
        rng.sample(SKILLS, rng.randrange(6))
    )
    return {
        "names": rng.choice(NAMES),
        "skill_set": rng.choice(
            [skills, skills, skills, skills, ",".join(SKILLS[3:]), None]
        ),
        "domain": rng.choice(DOMAINS),
        "doj": rng.choice(JOIN_DATES),
    }


def _generate_roster(rng) -> list[dict]:
    def generate_record() -> dict:
        origin = {
            "source": rng.choice([*SOURCES, None]),
            "sheet": rng.choice([*SHEETS, None]),
        }
        return _generate_member(rng) | origin

    members = {key: generate_record() for key in [None, -5, 5_000_000_000, *range(25)]}
    rows = [
        {"s_no": None, **generate_record(), **date_partition(day)}
        for day in ("2026-06-27", "2026-07-02")
    ]
    for day in DAYS:
        missing_source = rng.choice(SOURCES)
        key_a, key_b = rng.sample(list(members), 2)
        members[key_a], members[key_b] = members[key_b], members[key_a]
        for key in members:
            if rng.random() < 0.15:
                members[key] = members[key] | dict(
                    rng.sample(list(generate_record().items()), 2)
                )
            copies = [members[key]] * rng.choice([0, 1, 1, 1, 1, 3])
            variants = copies + [generate_record()] * (rng.random() < 0.1)
            rows += [
                {"s_no": key, **row, **date_partition(day)}
                for row in variants
                if row["source"] != missing_source
            ]
    return rows


def _generate_feed(rng) -> list[dict]:
    run_times = [
        june_timestamp(24),
        june_timestamp(24, 6, 30),
        june_timestamp(24, 23, 59, 999_999),
        june_timestamp(25),
        june_timestamp(28, 12, 30),
    ]
    members = [_generate_member(rng) for _ in range(6)]
    deliveries = [
        (rng.choice(SOURCES), rng.choice(SHEETS), rng.choice(run_times))
        for _ in range(18)
    ]
    return [
        {
            "row_id": row_id,
            **dict(zip(("source", "sheet", "processed_at"), rng.choice(deliveries))),
            "received_at": june_timestamp(rng.randrange(24, 30)),
            "s_no": rng.choice(KEYS),
            **rng.choice(members),
        }
        for row_id in range(500)
    ]


def _generate_column_list(rng) -> list | None:
    names = ["a", "A", "b", None]
    random_cols = [
        {"name": rng.choice(names), "type": rng.choice(COLUMN_TYPES)} for _ in range(3)
    ]
    stable_cols = [{"name": "a", "type": "long"}, {"name": "c", "type": "double"}]
    return rng.choice(
        [
            stable_cols,
            stable_cols,
            stable_cols[::-1],
            random_cols,
            [*random_cols, None],
            [],
            None,
        ]
    )


def _generate_audit_runs(rng) -> list[dict]:
    counters = ("total_rows", "valid_rows", "rejected_rows", "duplicates_removed")
    runs = [
        {
            "source": rng.choice([*SOURCES[:3], None]),
            "sheet": rng.choice(SHEETS),
            "processed_at": rng.choice(
                ["2026-06-01T00:30:00", "2026-07-09T12:30:00", None]
            ),
            "partition": rng.choice(
                ["year=2026/month=06/day=01", "YEAR=2026", "year=2025", None]
            ),
            **{
                name: rng.choice([0, 1, 3, 4, 5, 6, 10, 15, 16, None])
                for name in counters
            },
            "sheet_columns": _generate_column_list(rng),
            **date_partition(rng.choice(DAYS)),
        }
        for _ in range(220)
    ]
    rounding_tie_run = {
        "total_rows": 20_000,
        "valid_rows": 201,
        **date_partition("2026-08-01"),
    }
    return [
        *runs,
        *runs[:20],
        rounding_tie_run,
        {"total_rows": 0, **date_partition("2026-08-02")},
        date_partition("2026-08-03"),
    ]


def _generate_sheet(rng) -> list[list]:
    header = rng.choice(HEADERS)
    values = [*rng.sample(range(1, 40), 4), *KEYS, "N/A", " NA ", "Ann Oak", "Ann Oak "]
    rows = [
        rng.choices(values, k=rng.choice([0, 1, len(header)]))
        for _ in range(rng.randrange(9))
    ]
    title_rows = rng.choice(
        [[], [], [["Overview", None]], [[]], [["Overview"], ["Draft"]]]
    )
    return [*title_rows, header, *rows, *rows[:2]]


def _generate_raw_files(rng) -> list[dict]:
    def generate_content() -> bytes:
        workbook = make_workbook({name: _generate_sheet(rng) for name in SHEETS})
        invalid_files = [
            b"",
            workbook[:-30],
            make_zip({"notes.xml": "<a/>"}),
            make_workbook({"Empty": []}),
        ]
        return workbook if rng.random() < 0.7 else rng.choice(invalid_files)

    paths = [f"raw/{source}" for source in SOURCES]
    paths += [
        "raw/Teams/Deep/Er/_100% +.xlsx",
        "raw/Services/~$s.xlsx",
        "raw/Teams/c.xlsx",
    ]
    paths += ["raw/Teams/old.xls", "raw/Teams/a.xlsx.bak", "RAW/Teams/b.xlsx"]
    modified_times = [
        june_timestamp(1),
        june_timestamp(21),
        june_timestamp(22, 12, 30),
        june_timestamp(22, 12, 30, 1),
        june_timestamp(24, 12, 30),
        june_timestamp(25),
    ]
    return [
        make_file_row(
            version_id,
            paths[i % len(paths)],
            generate_content(),
            rng.choice(modified_times),
        )
        for i, version_id in enumerate(rng.sample(range(100), 55))
    ]


def _generate_bookmarks(rng, raw_files: list[dict]) -> list[dict]:
    deleted_files = [
        make_file_row(0, "raw/Teams/gone.xlsx", b"", june_timestamp(day))
        for day in (1, 2)
    ]
    return [
        {
            "path": file["path"],
            "modified_at": file["modified_at"],
            "size_bytes": rng.choice([file["size_bytes"], file["size_bytes"], 1, None]),
            "status": rng.choice(["written", "failed", None]),
            "processed_at": june_timestamp(26) + timedelta(hours=rng.randrange(2)),
        }
        for file in [*deleted_files, *rng.choices(raw_files, k=50)]
        if file["path"] != "raw/Teams/c.xlsx"
    ]


def _generate_sheet_rows(rng) -> list[dict]:
    return [
        {
            "source": source,
            "sheet": sheet,
            "row_idx": row_idx,
            "cells": rng.choices(CELLS, k=rng.choice([0, 1, 1, 3, 6, 6])),
        }
        for source in SOURCES
        for sheet in [*SHEETS, "a.csv", "..", "a/b", "a%2Fb"]
        for row_idx in rng.sample([0, 1, 2, 7, 4095, 4096, 10_000], rng.randrange(1, 7))
    ]


def _generate_processed_files(rng) -> list[dict]:
    partition_dirs = ["", "year=2026/month=06/day=22/", "year=2025/month=12/day=31/"]
    files = [
        (
            f"{prefix}{i}/{rng.choice(partition_dirs)}v1.csv.{rng.choice(['csv', 'CSV'])}",
            content,
        )
        for prefix in ("processed/Teams/Site 1/_", "processed/Assets/100%")
        for i, content in enumerate(CSV_TEXTS)
    ]
    files += [
        (f"processed/Teams/{i}/schema.json", text) for i, text in enumerate(JSON_TEXTS)
    ]
    unexpected_paths = [
        "processed/top.csv",
        "processed/Teams/a.csv.tmp",
        "other/Teams/a.csv",
    ]
    files += [
        (path, CSV_TEXTS[0])
        for path in [*unexpected_paths, "processed/Teams/my_schema.json"]
    ]
    return [make_file_row(0, path, content) for path, content in files]


def _generate_curated_zone(rng) -> dict[str, list[dict]]:
    partition_dirs = [
        "year={}/month={}/day={}/".format(*day.split("-")) for day in DAYS[:4]
    ]
    partition_dirs += ["", f"old/{partition_dirs[0]}", "year=2026/month=6/day=1/"]
    files = [
        {
            "path": f"curated/{rng.choice('abcdefgA')}/{rng.choice(partition_dirs)}{i}.{suffix}",
            "size_bytes": i,
            "file_columns": _generate_column_list(rng),
        }
        for i, suffix in enumerate(
            rng.choices(["parquet", "parquet", "json", "JSON"], k=45)
        )
    ]
    numeric_schemas = [[{"name": "n", "type": dtype}] for dtype in ("long", "double")]
    files += [
        {
            "path": "curated/loose.parquet",
            "size_bytes": 1,
            "file_columns": numeric_schemas[0],
        },
        {"path": f"curated/x/{partition_dirs[0]}schema.json", "size_bytes": 1},
        {"path": "curated/bare/0.parquet", "size_bytes": 1, "file_columns": []},
        {
            "path": "curated/n/0.parquet",
            "size_bytes": 1,
            "file_columns": numeric_schemas[0],
        },
        {
            "path": "curated/n/1.parquet",
            "size_bytes": 1,
            "file_columns": numeric_schemas[1],
        },
    ]
    return {
        "curated_files": [file | {"modified_at": june_timestamp(1)} for file in files],
        "catalog_columns": [
            (table, column, 3 * i, rng.choice(COLUMN_TYPES[:-1]))
            for table in "abcxy"
            for i, column in enumerate(rng.sample("abcz", 2))
        ],
        "catalog_partitions": [
            {
                "table_name": table,
                **date_partition(day),
                "registered_at": june_timestamp(1),
            }
            for table in "abdxz"
            for day in rng.sample(DAYS[:5], 3)
        ],
    }
