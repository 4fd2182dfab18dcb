"""Temporary views that read the processed zone's CSV files in place, aligning columns by name.

Spark's built-in CSV source would map the columns of all files by position against a single header.
These views parse each file with its own header, lazily at query time. Their plans cannot be stored
in a metastore, so they are session-scoped; use `datasets.publish_datasets` for persistent tables.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from snaplake.functions.paths import PROCESSED_PREFIX
from snaplake.operators.layout import stored_name, pivot_to_columns
from snaplake.plans.ingest.conversion import csv_lineage_columns
from snaplake.sinks.registry import to_table_name
from snaplake.sources.csv_files import read_csv_records
from snaplake.workspace import run_concurrently


def register_csv_views(
    csv_files: DataFrame, catalog_columns: DataFrame, database: str
) -> None:
    """Register a temporary view `<database>_<dataset>_csv` for each dataset in `catalog_columns`.

    The views read only the given files, excluding those reported by `find_csv_errors`. Columns
    missing from a file are null.
    """

    def register_view(dataset: str, table: str, column_names: list[str]) -> None:
        files = csv_files.filter(
            col("path").startswith(f"{PROCESSED_PREFIX}{dataset}/")
        )
        records = read_csv_records(files, distinct_names=True, deferred=True)
        view = pivot_to_columns(
            records.select("*", *csv_lineage_columns()), "fields", column_names
        )
        view.createOrReplaceTempView(f"{database}_{table}_csv")

    column_spec = struct("column_idx", stored_name(col("column_name")).alias("name"))
    by_table = catalog_columns.groupBy("table_name", to_table_name(col("table_name")))
    layouts = by_table.agg(sort_array(collect_list(column_spec))["name"]).collect()
    run_concurrently(
        catalog_columns.sparkSession,
        (partial(register_view, *layout) for layout in layouts),
    )
