"""CSV exports to the results zone, where BI tools read reports."""

from pyspark.sql import DataFrame


def export_result(
    df: DataFrame, results_zone: str, name: str, compressed: bool = False
) -> DataFrame:
    """Write `df` as UTF-8 CSV to its own directory, overwriting the previous export.

    Every part file includes the header, and whitespace and line breaks in values are preserved.
    With `compressed`, the parts are '.csv.gz' files. Returns the export read back from storage.
    """
    if not name.isidentifier():
        raise ValueError(f"An export needs a plain name, not {name!r}")
    path = f"{results_zone}/{name}"
    csv_options = {"header": True, "escape": '"', "lineSep": "\n"}
    df.write.mode("overwrite").option(
        "compression", "gzip" if compressed else "none"
    ).csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **csv_options,
    )
    return df.sparkSession.read.csv(
        path, schema=df.schema, multiLine=True, **csv_options
    )
