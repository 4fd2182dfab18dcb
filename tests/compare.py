"""Helpers for comparing results with expected rows as multisets, ignoring row order."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order as tuples. Timestamps are timezone-aware in any session time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {unexpected[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with a view for each Parquet table in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def read_files(folder: Path | str, pattern: str = "*") -> dict[str, bytes]:
    """Return file contents keyed by relative path, excluding Hadoop checksum files."""
    files = (file for file in Path(folder).rglob(pattern) if file.is_file())
    return {
        str(f.relative_to(folder)): f.read_bytes() for f in files if f.suffix != ".crc"
    }


def dump_folder_text(folder: Path | str) -> str:
    """Return all file paths and contents under `folder` as one string, decoding Parquet files."""
    parts = []
    for path, content in read_files(folder).items():
        parts += [path, content]
        if content.startswith(b"PAR1"):
            parts += pq.read_table(pa.BufferReader(content)).to_pylist()
    return str(parts)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After `collect` or `toArrow`, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()
