"""Monitoring reports on the load audit log and snapshot availability."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from snaplake.functions.days import DATE_PARTITION_COLUMNS
from snaplake.operators.quality import AUDIT_COUNTER_COLUMNS, quality_percent
from snaplake.operators.snapshots import check_days_present

AUDIT_VIEW = "schema_change_detection"
AUDIT_VIEW_COLUMNS = (
    "source",
    "sheet",
    "processed_at",
    "partition",
    *AUDIT_COUNTER_COLUMNS,
)

# The name of the snapshot presence check and its three possible results.
STRUCTURE_CHECK = "Column structure check"
NO_PREVIOUS = "No previous data"
NO_CURRENT = "No current data"
BOTH_PRESENT = "Run ETL validation report for column details"


def audit_view(audit_runs: DataFrame, year: int) -> DataFrame:
    """Register the runs logged for a year's partitions as a temp view and return its rows."""
    runs = audit_runs.filter(col("partition").startswith(f"year={year}"))
    runs.select(*AUDIT_VIEW_COLUMNS).createOrReplaceTempView(AUDIT_VIEW)
    return audit_runs.sparkSession.table(AUDIT_VIEW)


def quality_report(audit_runs: DataFrame) -> DataFrame:
    """Sum the audit counters per day and add the percentage of valid rows."""
    counter_columns = (
        "valid_rows",
        "rejected_rows",
        "duplicates_removed",
        "total_rows",
    )
    daily_totals = audit_runs.groupBy(*DATE_PARTITION_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in counter_columns)
    )
    return daily_totals.select("*", quality_percent()).orderBy(*DATE_PARTITION_COLUMNS)


def snapshot_presence(roster: DataFrame, previous: date, current: date) -> DataFrame:
    """Return a single row reporting whether both days have data to compare."""
    result = (
        when(~col("previous"), NO_PREVIOUS)
        .when(~col("current"), NO_CURRENT)
        .otherwise(BOTH_PRESENT)
    )
    presence_df = check_days_present(roster, previous=previous, current=current)
    return presence_df.select(
        lit(STRUCTURE_CHECK).alias("check_type"), result.alias("result")
    )
