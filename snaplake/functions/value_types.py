"""Inferring a column's type from all its texts.

Each text is of one kind, which is a bit. A column's kinds are the OR of its texts' bits, so they
can be gathered in any order and in any number of steps.
"""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when

INTEGER = 1
HUGE_INTEGER = 2
FRACTION = 4
BOOLEAN = 8
TEXT = 16


def infer_value_kind(text: Column) -> Column:
    """The kind of a text, or 0 for null. A cast would be too lax: it takes 'y' and '1d' too."""
    integer = when(text.try_cast("long").isNull(), HUGE_INTEGER).otherwise(INTEGER)
    return (
        when(text.isNull(), 0)
        .when(text.rlike(r"\A *+[+-]?\d++ *+\z"), integer)
        .when(
            text.rlike(r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"),
            FRACTION,
        )
        .when(text.rlike(r"\A(?i:true|false)\z"), BOOLEAN)
        .otherwise(TEXT)
    )


def resolve_common_type(kinds: int) -> str:
    """The type that holds all the kinds. Huge integers, such as barcodes, keep their digits."""
    if kinds == INTEGER:
        return "long"
    if kinds == BOOLEAN:
        return "boolean"
    if kinds & FRACTION and not kinds & (BOOLEAN | TEXT):
        return "double"
    return "string"


def common_type_column(kinds: Column) -> Column:
    """`type_of_kinds` as a column."""
    return get(lit([resolve_common_type(bits) for bits in range(2 * TEXT)]), kinds)
