"""String cleaning for cell values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    rlike,
    substring_index,
    trim,
    when,
)

# Strings that represent missing values in spreadsheet exports.
NULL_MARKERS = (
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
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

NOT_SPECIFIED = "Not Specified"

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def blank_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces and return null if the result is empty. Tabs are not trimmed."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def marker_to_null(text: Column) -> Column:
    """Replace values that exactly match one of `NULL_MARKERS` with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def display_label(text: Column | str, default: str = NOT_SPECIFIED) -> Column:
    """Return the trimmed text for display, or `default` if it is null or blank."""
    return coalesce(blank_to_null(text), lit(default))


def parse_integer_key(text: Column | str) -> Column:
    """Parse a key such as '12', ' 0012' or '12.0' as an integer. Return null if it is invalid."""
    is_valid_key = rlike(text, lit(r"\A *+[0-9]{1,18}+(?:\.0)? *+\z"))
    return when(is_valid_key, substring_index(text, ".", 1).try_cast("long"))
