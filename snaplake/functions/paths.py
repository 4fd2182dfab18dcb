"""Path conventions for the lake, with expressions to build and parse paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    replace,
    substr,
    substring_index,
    translate,
    when,
)

from snaplake.functions.days import parse_partition_path

# Path prefix for each zone.
RAW_PREFIX = "raw/"
PROCESSED_PREFIX = "processed/"
CURATED_PREFIX = "curated/"
CONVERTED_PREFIX = "curated-parquet/"

# Per-zone table recording what the last run wrote and what it failed to read. Spark readers
# ignore names that start with '_'.
MANIFEST_DIR = "_manifest"
# Table listing the files superseded by later runs.
RETIRED_DIR = "_retired"

_DATE_PARTITION_PATTERN = r"/(year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2})/"


def _matches_prefix_and_extension(prefix: str, extension: str) -> Column:
    return col("path").startswith(prefix) & col("path").rlike(rf"(?i)\.{extension}\z")


def is_workbook(prefix: str = RAW_PREFIX) -> Column:
    """Check whether `path` is a workbook at any depth under the prefix."""
    return _matches_prefix_and_extension(prefix, "xlsx")


def is_csv(prefix: str = PROCESSED_PREFIX) -> Column:
    """Check whether `path` is a CSV file at any depth under the prefix."""
    return _matches_prefix_and_extension(prefix, "csv")


def strip_zone_prefix(prefix: str, path: Column | str = "path") -> Column:
    """Remove the zone prefix from a path."""
    return substr(path, lit(len(prefix) + 1))


def extract_top_folder() -> Column:
    """Extract the first folder of `path` within its zone (the dataset or table name), or null."""
    path_prefix = substring_index("path", "/", 2)
    folder = substring_index(path_prefix, "/", -1)
    return when((path_prefix != col("path")) & (folder != ""), folder)


def extract_partition_path(directly_in_table: bool = False) -> Column:
    """Extract 'year=YYYY/month=MM/day=DD' from `path`, or null if it has no date partition."""
    pattern = (
        r"\A[^/]++/[^/]++" if directly_in_table else ""
    ) + _DATE_PARTITION_PATTERN
    return nullif(regexp_extract("path", pattern, 1), lit(""))


def extract_partition_columns() -> list[Column]:
    """Extract the `year`, `month` and `day` partition columns from `path`."""
    return parse_partition_path(extract_partition_path())


def escape_file_name(name: Column | str) -> Column:
    """Escape a name for use as a single path segment. Distinct names never collide."""
    return replace(replace(name, lit("%"), lit("%25")), lit("/"), lit("%2F"))


def unique_sheet_key() -> Column:
    """Build a `key` column of the form '<source>/<sheet>.csv' that is unique per sheet."""
    return concat("source", lit("/"), escape_file_name("sheet"), lit(".csv")).alias(
        "key"
    )


def sheet_export_key(source: Column | str, sheet: Column | str) -> Column:
    """Build a sheet's export path, 'processed/<folder>/<stem>/<sheet>.csv'.

    Spaces in the stem and sheet name become '_', so paths of different sheets can collide. A
    top-level workbook gets a double slash, because existing consumers depend on that key.
    """
    folder = regexp_extract(source, r"(?s)\A(.*)/", 1)
    stem = replace(substring_index(source, "/", -1), lit(".xlsx"), lit(""))
    sheet_path = translate(concat(stem, lit("/"), sheet, lit(".csv")), " ", "_")
    return concat(lit(PROCESSED_PREFIX), folder, lit("/"), sheet_path)


def parquet_key(csv_path: Column | str) -> Column:
    """Build the Parquet output path for a processed CSV file."""
    relative_path = replace(
        strip_zone_prefix(PROCESSED_PREFIX, csv_path), lit(".csv"), lit(".parquet")
    )
    return concat(lit(CONVERTED_PREFIX), relative_path)


def spare_parquet_key(csv_path: Column | str) -> Column:
    """Build the fallback output path used when `parquet_key` collides with another file's."""
    return concat(
        lit(CONVERTED_PREFIX),
        strip_zone_prefix(PROCESSED_PREFIX, csv_path),
        lit(".parquet"),
    )
