"""Read CSV files in chunks, so that no task loads a large file into memory."""

import re
from collections.abc import Iterator

import pyarrow as pa

from snaplake.functions.csv_format import RECORD_PATTERN

FIRST_READ_BYTES = 4096

_RECORD = RECORD_PATTERN.encode()
_OPTIONAL_BOM = rb"(?:\xef\xbb\xbf)?+"
_HEADER = re.compile(_OPTIONAL_BOM + rb"[\r\n]*+" + _RECORD + rb"[\r\n]")
_COMPLETE_RECORDS = re.compile(rb"[\r\n]*+(?:" + _RECORD + rb"[\r\n]++)++")
_BALANCED_QUOTES = rb"[\r\n]*+(?:" + _RECORD + rb"(?:[\r\n]++|\Z))*+"
# Placeholder for the rest of a file that ends inside quotes, since only that error matters.
_OPEN_QUOTE = b'"'


def header_only(file: pa.NativeFile) -> Iterator[bytes]:
    """Yield the file's bytes up to the end of the header record."""
    yield _read_header(file)[0]


def pieces(size: int, file: pa.NativeFile) -> Iterator[bytes]:
    """Yield CSV chunks of about `size` bytes, each with the header and only complete records."""
    header, buffer = _read_header(file)
    # Double the read size while a record is incomplete, so very long records take linear time.
    while data := file.read(max(size, len(buffer))):
        buffer += data
        if match := _COMPLETE_RECORDS.match(buffer):
            yield header + match[0]
            buffer = buffer[match.end() :]
    yield header + (buffer if re.fullmatch(_BALANCED_QUOTES, buffer) else _OPEN_QUOTE)


def _read_header(file: pa.NativeFile) -> tuple[bytes, bytes]:
    buffer = b""
    while data := file.read(max(FIRST_READ_BYTES, len(buffer))):
        buffer += data
        if match := _HEADER.match(buffer):
            return match[0], buffer[match.end() :]
    return (
        buffer
        if re.fullmatch(_OPTIONAL_BOM + _BALANCED_QUOTES, buffer)
        else _OPEN_QUOTE
    ), b""
