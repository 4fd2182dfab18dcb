"""Tests for reading, writing and converting CSV. The malformed files are synthetic."""

import csv
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from snaplake.functions.csv_format import format_record
from snaplake.plans.ingest import queries
from snaplake.plans.ingest.conversion import convert_zone, merge_dataset
from snaplake.sinks.daily import DailyTable
from snaplake.sources import csv_files, csv_pieces
from snaplake.sources.zones import read_zone
from tests import naive
from tests.builders import make_df, make_file_row
from tests.compare import assert_rows, read_files, collect_rows


def make_processed_zone(**contents):
    files = [
        make_file_row(0, f"processed/T/{name}.csv", content)
        for name, content in contents.items()
    ]
    return make_df("processed_files", files)


def to_csv(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def generate_records(rng, num_records, num_fields):
    def generate_field():
        return "".join(rng.choices('a,"\r\n \\é😀\0\u2028', k=rng.randrange(5)))

    return [[generate_field() for _ in range(num_fields)] for _ in range(num_records)]


def test_format_record_matches_stdlib_csv_writer():
    rng = random.Random(1)
    records = [
        record
        for num_fields in range(4)
        for record in generate_records(rng, 100, num_fields)
    ]
    records += [[None], [None, None]]

    formatted_df = make_df("cells array<string>", zip(records)).select(
        format_record(col("cells"))
    )

    assert_rows(formatted_df, [(to_csv([record]),) for record in records])


def test_stdlib_csv_output_round_trips():
    rng = random.Random(2)
    tables = {f"f{n}": generate_records(rng, 1 + n % 7, 1 + n % 4) for n in range(200)}
    quoting_modes = (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    files = {
        name: to_csv(tables[name], quoting=rng.choice(quoting_modes)).encode()
        for name in tables
    }

    assert_rows(
        csv_files.read_csv_records(make_processed_zone(**files)).drop("column_names"),
        [
            (
                f"processed/T/{name}.csv",
                idx,
                header,
                [field or None for field in record],
            )
            for name, (header, *records) in tables.items()
            for idx, record in enumerate(records)
        ],
    )


def test_reads_very_long_fields_and_very_wide_records():
    long_rows = [["a", "b"], ['say ""\n' * 100_000, "x" * 500_000]]
    wide_rows = [[f"c{n}" for n in range(3000)], [f'"{n}' for n in range(3000)]]

    records_df = csv_files.read_csv_records(
        make_processed_zone(
            long=to_csv(long_rows).encode(), wide=to_csv(wide_rows).encode()
        )
    )

    assert_rows(records_df.select("header", "fields"), [long_rows, wide_rows])


def test_malformed_files_report_errors_and_write_no_data(tmp_path):
    content_by_error = {
        "The file is not valid UTF-8": b"a\n\xc3",
        "The file has no header": b"\n\n",
        "A quote is not closed": b'a\n"x""\n',
        "A record has more fields than the header": b"a\n1\n2,\n",
        "Two headers give the same column name": b"a b,A.B\n",
    }
    files_df = make_processed_zone(
        **{f"f{idx}": content for idx, content in enumerate(content_by_error.values())}
    )

    log_df = convert_zone(files_df, str(tmp_path))

    assert collect_rows(log_df.orderBy("path").select("error")) == list(
        zip(content_by_error)
    )
    assert [path.name for path in tmp_path.iterdir()] == ["_manifest"]


def test_colliding_and_unwritable_destinations_do_not_affect_other_files(tmp_path):
    colliding_files = {
        "a.csv": b"x\n1\n",
        "a.parquet": b"y,z\n1,2\n3,4\n",
        "b.csv": b"w\n5\n",
    }
    files_df = make_processed_zone(
        **colliding_files, **{"b.parquet": b'"', "n" * 250: b"x\n1\n"}
    )

    log_rows = (
        convert_zone(files_df, str(tmp_path / "curated-parquet"))
        .orderBy("path")
        .collect()
    )

    assert [row.status for row in log_rows] == ["converted"] * 3 + ["failed"] * 2
    assert [
        (row.dest_key, collect_rows(pq.read_table(tmp_path / row.dest_key)))
        for row in log_rows[:3]
    ] == [
        ("curated-parquet/T/a.csv.csv.parquet", [(1,)]),
        ("curated-parquet/T/a.parquet.parquet", [(1, 2), (3, 4)]),
        ("curated-parquet/T/b.parquet.parquet", [(5,)]),
    ]
    assert (
        "too long" in log_rows[4].error
        and len(read_files(tmp_path / "curated-parquet/T")) == 3
    )


def test_chunked_reads_return_same_records_and_failures(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 0)
    monkeypatch.setattr(csv_files, "PIECE_BYTES", 5)
    monkeypatch.setattr(csv_pieces, "FIRST_READ_BYTES", 1)

    assert_rows(queries.csv_scan(spark, awkward_dir), naive.csv_scan(awkward_dir))
    log_df = queries.convert_csv_zone(spark, awkward_dir).drop("error")
    assert_rows(log_df, naive.convert_csv_zone(awkward_dir))


def test_reads_header_without_scanning_whole_file(spark, tmp_path):
    content = b'A,"b\nc"\r\n' + b"1,2\r\n" * 100_000
    (tmp_path / "long.csv").write_bytes(content)
    file = pa.BufferReader(content)

    assert list(csv_pieces.header_only(file)) == [b'A,"b\nc"\r'] and file.tell() < 5000
    headers_df = csv_files.read_csv_headers(
        read_zone(spark, str(tmp_path), "processed/")
    )
    assert_rows(headers_df, [("processed/long.csv", ["a", "b\nc"])])


def test_converted_files_contain_typed_values(spark, awkward_dir, tmp_path):
    parsers = {
        "long": int,
        "double": float,
        "boolean": lambda text: text.lower() == "true",
    }
    arrow_types = {"long": "int64", "boolean": "bool"}
    for _ in range(2):
        log_df = queries.convert_csv_zone(
            spark, awkward_dir, str(tmp_path / "curated-parquet")
        )
    dest_keys = dict(collect_rows(log_df.select("path", "dest_key")))

    valid_files = naive.read_valid_csv_files(awkward_dir, distinct_names=True)
    for path, header, records in valid_files:
        parquet_file = pq.ParquetFile(tmp_path / dest_keys[path])
        assert parquet_file.schema_arrow.names == naive.normalize_header(header)
        assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"
        for idx, column in enumerate(parquet_file.read().columns):
            raw_values = [record[idx] for record in records]
            column_type = naive.infer_column_type(raw_values)
            assert str(column.type) == arrow_types.get(column_type, column_type)
            assert column.to_pylist() == [
                text and parsers.get(column_type, str)(text) for text in raw_values
            ]
    assert len(
        [name for name in read_files(tmp_path) if "_manifest" not in name]
    ) == len(valid_files)


def test_large_file_preserves_row_order_and_infers_types_from_all_blocks(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 100)
    monkeypatch.setattr(csv_files, "PIECE_BYTES", 300)
    monkeypatch.setattr(csv_files, "BLOCK_RECORDS", 7)
    monkeypatch.setattr("snaplake.sinks.files.ROW_GROUP_BYTES", 1000)
    records = [[n, n, n] for n in range(499)] + [[499, 0.5, "late text"]]
    files_df = make_processed_zone(
        large=to_csv([["a", "b", "c"], *records]).encode(), small=b"a\n" + b"1\n" * 20
    )

    convert_zone(files_df, str(tmp_path))

    assert collect_rows(pq.read_table(tmp_path / "T/large.parquet")) == [
        (a, float(b), str(c)) for a, b, c in records
    ]
    assert pq.ParquetFile(tmp_path / "T/large.parquet").num_row_groups > 5
    assert pq.read_table(tmp_path / "T/small.parquet").num_rows == 20
    records_df = csv_files.read_csv_records(files_df).filter(
        col("path").contains("large")
    )
    assert_rows(
        records_df.select("record_idx", col("fields")[0]),
        enumerate(map(str, range(500))),
    )


def test_merge_dataset_preserves_all_columns(spark, tmp_path):
    files_df = make_processed_zone(
        old=b"Names,Desk\nAnn,4\n", new=b"50% only,Source,NAMES\nx,hr,Bo\n"
    )

    merge_dataset(files_df, "T", DailyTable(spark, str(tmp_path)), required=["s_no"])

    merged_df = DailyTable(spark, str(tmp_path)).read()
    assert_rows(
        merged_df.select(
            "sheet", "s_no", "names", "desk", "50%_only", "`sheet.source`"
        ),
        [("old", None, "Ann", "4", None, None), ("new", None, "Bo", None, "x", "hr")],
    )
