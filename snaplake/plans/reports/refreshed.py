"""Read the report input tables from a data lake maintained by `refresh_lake`."""

from pyspark.sql import DataFrame, SparkSession

from snaplake.functions.text import parse_integer_key
from snaplake.plans.loads.jobs import AUDIT_PATH
from snaplake.sinks.daily import DailyTable
from snaplake.sources.tables import SCHEMAS
from snaplake.workspace import create_empty_df


def read_refreshed_tables(
    spark: SparkSession, curated_zone: str, logs_path: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the roster ('Teams' dataset), services ('Services', empty if missing) and audit log."""
    storage_schema = SCHEMAS["roster"].replace("s_no bigint", "s_no string")
    teams_df = DailyTable(spark, f"{curated_zone}/teams").read(storage_schema)
    services_table = DailyTable(spark, f"{curated_zone}/services")
    services_schema = SCHEMAS["services"]
    return (
        teams_df.withColumn("s_no", parse_integer_key("s_no")),
        (
            services_table.read(services_schema)
            if services_table.exists()
            else create_empty_df(spark, services_schema)
        ),
        DailyTable(spark, f"{logs_path}/{AUDIT_PATH}").read(SCHEMAS["audit_runs"]),
    )
