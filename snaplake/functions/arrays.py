"""Helpers for string array columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    concat,
    lit,
    nullif,
    size,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if nested lambdas reuse it."""
    return transform(array(value), func)[0]


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in order.

    Avoids higher-order functions because they would disable code generation.
    """
    empty_array = array().cast("array<string>")
    arrays = (
        when(condition, lit([name])).otherwise(empty_array)
        for name, condition in conditions.items()
    )
    return concat(empty_array, *arrays)


def pad_array(values: Column, length: Column) -> Column:
    """Right-pad an array with nulls to the given length."""
    return concat(values, array_repeat(lit(None).cast("string"), length - size(values)))


def find_first_index(names: Column, *candidates: str) -> Column:
    """Return the zero-based index of the first name in `candidates`, or null if none matches."""
    position = array_position(
        transform(names, lambda name: name.isin(*candidates)), True
    )
    return (nullif(position, lit(0)) - 1).cast("int")
