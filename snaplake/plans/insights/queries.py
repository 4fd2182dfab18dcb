"""Entry points that run the estimates, models and fuzzy matching on a data directory's tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snaplake.operators.layout import count_column_values
from snaplake.plans.defaults import EARLIER_DAY, LATER_DAY, MONTH
from snaplake.plans.insights import estimates, models, renames, spelling
from snaplake.plans.members import get_members_on_day
from snaplake.plans.skills.coverage import service_staffing
from snaplake.sinks.daily import DailyTable
from snaplake.sinks.versioned import overwrite_versioned_table
from snaplake.sources.tables import read_table
from snaplake.workspace import collect_bounded, new_scratch_folder

logger = logging.getLogger(__name__)


def approx_distinct_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per day and domain, and estimate each domain's distinct members from them."""
    sketches = estimates.build_member_sketches(read_table(spark, data_dir, "roster"))
    stored = overwrite_versioned_table(
        sketches, output or new_scratch_folder(spark, "member-sketches")
    )
    return estimates.estimate_distinct_members_by_period(stored)


def approx_skill_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent skills over the full history, with approximate counts."""
    return estimates.estimate_frequent_skills(read_table(spark, data_dir, "roster"))


def approx_quality_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate data quality percentiles across each day's runs."""
    return estimates.estimate_quality_quantiles(
        read_table(spark, data_dir, "audit_runs")
    )


def _report_metrics(metrics: DataFrame, output_dir: str) -> None:
    """Write and log a small DataFrame of model evaluation metrics."""
    for row in collect_bounded(
        overwrite_versioned_table(metrics, f"{output_dir}/report"), 1000, "report rows"
    ):
        logger.info("%s: %s", output_dir, row.asDict())


def domain_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None, day: date = LATER_DAY
) -> DataFrame:
    """Predict domains from skill lists, and report the holdout accuracy."""
    output_dir = output or new_scratch_folder(spark, "domain-prediction")
    predictions = models.predict_domains(read_table(spark, data_dir, "roster"), day)
    stored = overwrite_versioned_table(predictions, f"{output_dir}/members")
    _report_metrics(models.compute_holdout_accuracy(stored), output_dir)
    return stored


def offboarding_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_day: date = date(2026, 6, 1),
    day: date = EARLIER_DAY,
    check_day: date = date(2026, 6, 30),
) -> DataFrame:
    """Score how likely each member is to leave, and report the area under the ROC curve."""
    output_dir = output or new_scratch_folder(spark, "offboarding-risk")
    roster = read_table(spark, data_dir, "roster")
    predictions = models.predict_offboarding_risk(roster, train_day, day, check_day)
    stored = overwrite_versioned_table(predictions, f"{output_dir}/members")
    _report_metrics(models.area_under_roc(stored), output_dir)
    return stored


def skill_profile_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, day: date = LATER_DAY
) -> DataFrame:
    """Cluster members by skills, and report each cluster's size and most common skills."""
    output_dir = output or new_scratch_folder(spark, "skill-profiles")
    roster = read_table(spark, data_dir, "roster")
    stored = overwrite_versioned_table(
        models.cluster_members(roster, day), f"{output_dir}/members"
    )
    _report_metrics(models.describe_clusters(roster, day, stored), output_dir)
    return stored


def skill_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a skill, including typos, to a canonical name and count its members."""
    roster, services = (
        read_table(spark, data_dir, name) for name in ("roster", "services")
    )
    return spelling.merge_spellings(roster, services)


def merged_skill_frequency(
    spark: SparkSession, data_dir: str, month: str = MONTH
) -> DataFrame:
    """Return the top 20 skills by member count, after normalizing spellings."""
    roster, services = (
        read_table(spark, data_dir, name) for name in ("roster", "services")
    )
    return spelling.merged_skill_frequency(roster, services, month)


def merged_service_staffing(
    spark: SparkSession, data_dir: str, day: date = LATER_DAY
) -> DataFrame:
    """Count the members who can support each service, including those who misspelled it."""
    roster, services = (
        read_table(spark, data_dir, name) for name in ("roster", "services")
    )
    corrected = spelling.with_merged_skills(get_members_on_day(roster, day), services)
    return service_staffing(corrected, services, day)


def column_rename_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed or respelled columns from their headers and values."""
    return renames.match_renamed_columns(read_table(spark, data_dir, "processed_files"))


def conformed_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dataset: str = "Teams",
) -> DataFrame:
    """Merge a dataset's CSV files under canonical column names, and count each column's values."""
    processed_zone = read_table(spark, data_dir, "processed_files")
    table = DailyTable(spark, output or new_scratch_folder(spark, "conformed"))
    return count_column_values(renames.merge_conformed(processed_zone, dataset, table))
