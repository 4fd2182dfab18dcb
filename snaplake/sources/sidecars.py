"""Read the JSON sidecar files that store run metadata next to each run's CSV output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    md5,
    schema_of_variant,
    try_validate_utf8,
    when,
)

from snaplake.functions.paths import PROCESSED_PREFIX
from snaplake.operators.quality import AUDIT_COUNTER_COLUMNS
from snaplake.sources.zones import with_content

SIDECAR_FILENAME = "schema.json"

_FIELD_TYPES = {
    **dict.fromkeys(("source", "sheet", "processed_at", "partition"), "STRING"),
    **dict.fromkeys(AUDIT_COUNTER_COLUMNS, "BIGINT"),
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def read_sidecars(processed_files_df: DataFrame) -> DataFrame:
    """Return one row per sidecar, with `status` 'loaded' if it contains exactly one JSON object.

    A field with an unexpected JSON type becomes null without affecting the other fields.
    """
    path = col("path")
    sidecars_df = processed_files_df.filter(
        path.startswith(PROCESSED_PREFIX) & path.endswith(f"/{SIDECAR_FILENAME}")
    )
    text = try_validate_utf8(col("content").cast("string"))
    # Spark ignores anything after the first JSON value. To detect it, wrap the text in an array
    # with its own hash as a sentinel, which comes second only if the text is exactly one value.
    envelope = concat(
        lit('{"values":['), text, lit(',{"seal":"'), md5(text), lit('"}]}')
    )
    fields_ddl = ", ".join(f"{name}: variant" for name in (*_FIELD_TYPES, "seal"))
    parsed = from_json(
        envelope,
        f"values array<struct<{fields_ddl}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )
    parsed_df = with_content(sidecars_df).select(
        "path", md5(text).alias("seal"), inline(array(parsed))
    )
    payload = get("values", 0)
    sentinel = get("values", 1)["seal"].cast("string")
    is_valid = payload.isNotNull() & (sentinel == col("seal")) & col("damage").isNull()

    def extract_field(name: str, sql_type: str) -> Column:
        value = payload[name]
        has_expected_type = is_valid & (schema_of_variant(value) == sql_type)
        return when(has_expected_type, value.cast(sql_type)).alias(name)

    status = when(is_valid, "loaded").otherwise("malformed").alias("status")
    return parsed_df.select(
        "path", status, *(extract_field(*field) for field in _FIELD_TYPES.items())
    )
