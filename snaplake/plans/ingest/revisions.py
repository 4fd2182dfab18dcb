"""Diff consecutive versions of each workbook, for sheets with any schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lag,
    least,
    size,
    sort_array,
    transform,
    when,
)

from snaplake.functions.headers import build_header_labels
from snaplake.functions.paths import is_workbook
from snaplake.operators.skew import splittable_join
from snaplake.sources.workbooks import (
    data_rows,
    filter_sheets_with_data,
    decode_workbooks,
)
from snaplake.sources.zones import repartition_versions
from snaplake.workspace import materialize

_VERSION_PAIR_KEY = ["path", "later_id", "earlier_id", "sheet"]


def upload_changes(raw_zone: DataFrame) -> DataFrame:
    """Report each sheet's added and removed columns and rows since the previous readable version.

    Rows are matched one-to-one, regardless of order, if they are equal in all columns common to
    both versions. Each version is decoded once, and rows are counted by content rather than joined.
    """
    blocks = decode_workbooks(repartition_versions(raw_zone.filter(is_workbook())))
    blocks = materialize(blocks.filter(col("error").isNull()), "blocks")
    sheets = splittable_join(
        filter_sheets_with_data(blocks),
        _pair_consecutive_versions(blocks),
        ["path", "version_id"],
    )
    is_later = col("version_id") == col("later_id")
    sheets = sheets.withColumns(
        {"names": build_header_labels(col("header")), "is_later": is_later}
    )

    def get_column_names(version_filter: Column) -> Column:
        return coalesce(F.max(when(version_filter, col("names"))), array())

    schemas = sheets.groupBy(*_VERSION_PAIR_KEY).agg(
        get_column_names(is_later), get_column_names(~is_later)
    )
    schemas = materialize(schemas.toDF(*_VERSION_PAIR_KEY, "new", "old"), "layouts")
    added_columns = array_except("new", "old")
    dropped_columns = array_except("old", "new")
    change_count = (
        size(added_columns)
        + size(dropped_columns)
        + col("rows_added")
        + col("rows_removed")
    )
    change_type = (
        when(size("old") == 0, "ADDED")
        .when(size("new") == 0, "REMOVED")
        .when(change_count == 0, "UNCHANGED")
        .otherwise("CHANGED")
    )
    return schemas.join(
        _count_unmatched_rows(sheets, schemas), _VERSION_PAIR_KEY
    ).select(
        "path",
        col("later_id").alias("version_id"),
        col("earlier_id").alias("previous_version_id"),
        "sheet",
        change_type.alias("change"),
        sort_array(added_columns).alias("added_columns"),
        sort_array(dropped_columns).alias("dropped_columns"),
        "rows_added",
        "rows_removed",
    )


def _pair_consecutive_versions(blocks: DataFrame) -> DataFrame:
    """Pair consecutive versions of each path, emitting one row for each side's `version_id`."""
    version_window = Window.partitionBy("path").orderBy("modified_at", "version_id")
    previous_id = lag("version_id").over(version_window)
    versions = blocks.select("path", "version_id", "modified_at").distinct()
    pairs = versions.select("path", "version_id", previous_id).toDF(
        "path", "later_id", "earlier_id"
    )
    return pairs.dropna().withColumn(
        "version_id", explode(array("later_id", "earlier_id"))
    )


def _count_unmatched_rows(sheets: DataFrame, schemas: DataFrame) -> DataFrame:
    common_columns = array_intersect("old", "new")
    column_indices = transform(
        common_columns, lambda name: array_position("names", name).cast("int") - 1
    )
    sheets_with_schemas = splittable_join(sheets, schemas, _VERSION_PAIR_KEY)
    rows = data_rows(
        sheets_with_schemas,
        *_VERSION_PAIR_KEY,
        "is_later",
        column_indices.alias("places")
    )
    content = transform("places", lambda index: get("cells", index)).alias("content")
    counts = rows.groupBy(*_VERSION_PAIR_KEY, content).agg(
        count_if("is_later").alias("later"), count_if(~col("is_later")).alias("earlier")
    )
    matched_count = when(size("content") > 0, least("later", "earlier")).otherwise(0)
    return counts.groupBy(*_VERSION_PAIR_KEY).agg(
        F.sum(col("later") - matched_count).alias("rows_added"),
        F.sum(col("earlier") - matched_count).alias("rows_removed"),
    )
