"""Helpers for snapshot dates and date partitions.

Tables store the snapshot date as zero-padded `year`, `month` and `day` strings, which are also the
partition columns. The filters here compare those strings directly to enable partition pruning.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    make_date,
    regexp_extract,
    substring,
    trim,
    unix_seconds,
)

DATE_PARTITION_COLUMNS = ("year", "month", "day")

_SECONDS_PER_DAY = 86_400


def _format_partition_values(day: date) -> list[str]:
    return [f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}"]


def is_on_date(day: date) -> Column:
    """Return a predicate matching rows on the given date."""
    year, month, day_of_month = _format_partition_values(day)
    return (
        (col("year") == year) & (col("month") == month) & (col("day") == day_of_month)
    )


def is_in_dates(dates: Iterable[date]) -> Column:
    """Return a predicate matching rows on any of the given dates."""
    partitions = [_format_partition_values(day) for day in dates]
    predicate = concat(*DATE_PARTITION_COLUMNS).isin(
        ["".join(parts) for parts in partitions]
    )
    # Logically redundant, but these filters let Spark skip row groups in tables that are not
    # partitioned by date.
    for name, values in zip(DATE_PARTITION_COLUMNS, zip(*partitions)):
        predicate = col(name).isin(sorted(set(values))) & predicate
    return predicate


def is_in_month(year_month: str) -> Column:
    """Return a predicate matching rows in a month given as 'YYYY-MM'."""
    year, month, _ = _format_partition_values(date.fromisoformat(f"{year_month}-01"))
    return (col("year") == year) & (col("month") == month)


def partition_date() -> Column:
    """Build a `date` column from the date partition columns."""
    return make_date(*(col(name).cast("int") for name in DATE_PARTITION_COLUMNS)).alias(
        "date"
    )


def date_to_partition_columns(day: Column | str = "date") -> list[Column]:
    """Split a date into zero-padded `year`, `month` and `day` columns."""
    components = {
        "year": (F.year(day), 4),
        "month": (F.month(day), 2),
        "day": (F.day(day), 2),
    }
    return [
        lpad(value.cast("string"), width, "0").alias(name)
        for name, (value, width) in components.items()
    ]


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def format_partition_path() -> Column:
    """Build a `partition` column of the form 'year=YYYY/month=MM/day=DD'."""
    path = concat(lit("year="), "year", lit("/month="), "month", lit("/day="), "day")
    return path.alias("partition")


def parse_partition_path(partition_path: Column | str) -> list[Column]:
    """Parse the output of `format_partition_path` into `year`, `month` and `day` columns."""
    spans = {"year": (6, 4), "month": (17, 2), "day": (24, 2)}
    return [
        substring(partition_path, *span).alias(name) for name, span in spans.items()
    ]


def partition_folder(day: date) -> str:
    """Return the partition directory for a date, relative to the table root."""
    return "/".join(
        f"{name}={value}"
        for name, value in zip(DATE_PARTITION_COLUMNS, _format_partition_values(day))
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse 'YYYY-MM-DD[ 00:00:00]' as a date. Return null for invalid dates and other formats."""
    pattern = r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?: 00:00:00)?\z"
    return regexp_extract(trim(text), pattern, 1).try_cast("date")
