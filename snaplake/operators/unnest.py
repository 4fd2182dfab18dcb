"""Explode array columns that are expensive to compute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer


def unnest(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Explode an array column into one row per element, adding position and element columns.

    For a plain explode, Spark infers a filter on empty arrays and inlines all of the column's
    upstream expressions into it. An outer explode avoids that filter.
    """
    exploded = df.select(
        "*", posexplode_outer(array_col).alias(position_col, element_col)
    )
    return exploded.filter(col(position_col).isNotNull())
