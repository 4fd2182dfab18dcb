"""Derive column names from the header rows of a sheet."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    size,
    transform,
    translate,
    when,
)

from snaplake.functions.arrays import bind_once
from snaplake.functions.text import strip_whitespace


def is_title_row(cells: Column) -> Column:
    """Check whether a row has at most one non-null value, as in a title merged across columns."""
    return size(array_compact(cells)) <= 1


def suffix_duplicate_names(names: Column) -> Column:
    """Append '.n' to the n-th duplicate of each name, so k, k, k becomes k, k.1, k.2."""

    def add_suffixes(all_names: Column) -> Column:
        def add_suffix(name: Column, index: Column) -> Column:
            prior_count = index - size(array_remove(F.slice(all_names, 1, index), name))
            return concat_ws(".", name, nullif(prior_count, lit(0)))

        return transform(all_names, add_suffix)

    return bind_once(names, add_suffixes)


def build_header_labels(header: Column) -> Column:
    """Label each header cell, using 'Unnamed: i' for blank cells and suffixing duplicates."""

    def fill_blank(cell: Column, index: Column) -> Column:
        return when(cell != "", cell).otherwise(concat(lit("Unnamed: "), index))

    return suffix_duplicate_names(transform(header, fill_blank))


def normalize_name(name: Column) -> Column:
    """Normalize a label to a column name, e.g. 'S.No' to 's_no', ' Skill Set ' to 'skill_set'."""
    return translate(strip_whitespace(lower(name)), " .", "__")


def column_names(header: Column) -> Column:
    """Return a column name per header cell. Labels such as 'A B' and 'a.b' can still collide."""
    return transform(build_header_labels(header), normalize_name)
