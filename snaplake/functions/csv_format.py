"""Parsing and formatting for the lake's CSV dialect.

Spark's CSV source applies a single header to all files by position and silently repairs malformed
input. Here each file has its own header and a malformed file must fail as a whole, so records are
parsed with regexes instead. All quantifiers are possessive, which keeps matching linear in the
input length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    size,
    split,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
# A quote is special only at the start of a field.
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\r\n]*+'
_NON_EMPTY_LOOKAHEAD = r"(?=[^\r\n])"
RECORD_PATTERN = rf"{_NON_EMPTY_LOOKAHEAD}{_FIELD}(?:,{_FIELD})*+"
# Empty lines are not records, so they are consumed with the preceding line terminator.
_LINE_END = r"(?:[\r\n]++|\z)"
_PREAMBLE = r"\A\x{FEFF}?+[\r\n]*+"


def extract_header_line(text: Column) -> Column:
    """Return the text before the second record, or '' if there is no complete first record."""
    return regexp_extract(text, _PREAMBLE + RECORD_PATTERN + _LINE_END, 0)


def parse_header_fields(line: Column) -> Column:
    """Split the output of `extract_header_line` into fields."""
    return split_fields(regexp_extract(line, f"{_PREAMBLE}({RECORD_PATTERN})", 1))


def is_blank(text: Column) -> Column:
    """Check whether the text contains only an optional byte-order mark and empty lines."""
    return text.rlike(rf"{_PREAMBLE}\z")


def is_well_formed(text: Column, max_fields: Column | None = None) -> Column:
    """Check that all quotes are closed and no record has more than `max_fields` fields."""
    quantifier = (
        lit("*") if max_fields is None else format_string("{0,%d}", max_fields - 1)
    )
    prefix = rf"\A(?:{_NON_EMPTY_LOOKAHEAD}{_FIELD}(?:,{_FIELD})"
    suffix = rf"+{_LINE_END})*+\z"
    return rlike(text, concat(lit(prefix), quantifier, lit(suffix)))


def split_blocks(text: Column, max_records: int) -> Column:
    """Split well-formed CSV text into blocks of at most `max_records` records."""
    return regexp_extract_all(
        text, lit(f"(?:{RECORD_PATTERN}{_LINE_END}){{1,{max_records}}}+"), 0
    )


def split_records(text: Column) -> Column:
    """Split well-formed CSV text into records, without line terminators."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    unquoted = transform(fields, _unquote_field)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _unquote_field(field: Column) -> Column:
    pattern = f'(?s)"({_QUOTED_CONTENT})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def format_record(cells: Column) -> Column:
    """Format cells as a CRLF-terminated CSV record with minimal quoting."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(r'[,"\r\n]'), quoted).otherwise(cell)

    # A single empty field must be quoted, or it would be read back as an empty line.
    is_single_empty = (size(cells) == 1) & (array_join(cells, "") == "")
    line = when(is_single_empty, '""').otherwise(
        array_join(transform(cells, quote_if_needed), ",", "")
    )
    return concat(line, lit("\r\n"))
