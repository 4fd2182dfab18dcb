"""Clean, mask and validate rows from sheets with arbitrary schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    get,
    transform,
    trim,
    when,
)

from snaplake.functions.arrays import find_first_index
from snaplake.functions.headers import (
    column_names,
    normalize_name,
    suffix_duplicate_names,
)
from snaplake.functions.masking import mask_value
from snaplake.functions.text import marker_to_null
from snaplake.operators.quality import deduplicate, validate
from snaplake.operators.sheets import SHEET_KEYS
from snaplake.sources.workbooks import (
    data_rows,
    filter_sheets_with_data,
    decode_workbooks,
)

# Candidate row key columns, and PII columns that contain personal names.
KEY_COLUMNS = ("s_no", "service_name")
PII_COLUMNS = ("names", "name", "full_name")


def validate_workbooks(
    uploads: DataFrame,
    salt: str,
    *columns: Column | str,
    pii_columns: Sequence[str] = PII_COLUMNS,
) -> DataFrame:
    """Return the workbooks' data rows, validated and deduplicated within each sheet.

    In addition to `columns`, each row has its sheet's unique `column_names` and its `cells`.
    Cells are trimmed, null markers are converted to null, and PII columns are masked. Masking
    runs before the first shuffle, so plaintext names are never written to disk. Masked values
    are equal exactly when the original names are, so masking does not affect counts.
    """
    rows = data_rows(
        _clean_and_mask(
            filter_sheets_with_data(decode_workbooks(uploads, mark=pii_columns)), salt
        ),
        *SHEET_KEYS,
        *columns,
        suffix_duplicate_names(column_names(col("header"))).alias("column_names"),
        find_first_index(transform("header", normalize_name), *KEY_COLUMNS).alias(
            "key_idx"
        ),
    )
    rules = {
        "row_not_blank": array_max("cells").isNotNull(),
        "key_present": col("key_idx").isNull() | get("cells", "key_idx").isNotNull(),
    }
    return deduplicate(validate(rows, rules).drop("key_idx"), "row_idx")


def _clean_and_mask(sheets: DataFrame, salt: str) -> DataFrame:
    def mask_if_pii(cell: Column, index: Column) -> Column:
        return when(
            array_contains("marked_columns", index), mask_value(cell, salt)
        ).otherwise(cell)

    def clean_row(cells: Column) -> Column:
        return transform(
            transform(cells, lambda cell: marker_to_null(trim(cell))), mask_if_pii
        )

    # In a single-column sheet the column label is mistaken for a title, so the detected header
    # contains a person's name and must be masked too.
    header_is_data = col("labels_idx") < col("header_idx")
    header = when(header_is_data, transform("header", mask_if_pii)).otherwise(
        col("header")
    )
    return sheets.withColumns({"header": header, "rows": transform("rows", clean_row)})
