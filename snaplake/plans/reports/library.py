"""Registry of the standard reports and the job that exports them for BI tools."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from snaplake.plans.reports import capabilities, membership, monitoring, tallies, trends
from snaplake.sinks.exports import export_result
from snaplake.workspace import create_local_df, materialize, run_concurrently

ReportLibrary = Mapping[str, Callable[[], DataFrame]]

# Maximum number of data rows in a spreadsheet, excluding the header.
SPREADSHEET_RECORDS = 1_048_575
# Reports that repeat nearly the same rows for each day and can be far larger than their inputs.
DAILY_LISTINGS = ("roster_month", "keyword_match", "audit_view")


@dataclass(frozen=True)
class ReportDates:
    """Date parameters for one run of the report library.

    Joiners and leavers are computed between `before` and `after`. `day` selects the snapshot for
    the single-day roster report. The snapshot presence check uses `before` and `day`.
    """

    year: int
    month: str
    before: date
    day: date
    after: date


def build_report_library(
    roster: DataFrame, services: DataFrame, audit_runs: DataFrame, dates: ReportDates
) -> ReportLibrary:
    """Map each standard report name to a callable bound to its tables and dates.

    Reports that count the same rows share an aggregate, materialized to scratch on first use.
    """
    get_daily_counts = _lazy_materialize(
        partial(tallies.daily_tally, roster), "daily-tally"
    )
    get_profile_counts = _lazy_materialize(
        partial(tallies.profile_tally, roster, dates.month), "profile-tally"
    )
    return {
        "roster_month": lambda: membership.roster_month(roster, dates.month),
        "roster_on_day": lambda: membership.roster_on_day(roster, dates.day),
        "onboarded": lambda: membership.onboarded(roster, dates.before, dates.after),
        "offboarded": lambda: membership.offboarded(roster, dates.before, dates.after),
        "membership_diff": lambda: membership.membership_diff(
            roster, dates.before, dates.after
        ),
        "attribute_drift": lambda: membership.attribute_drift(roster),
        "headcount_trend": lambda: trends.headcount_trend(get_daily_counts()),
        "headcount_change": lambda: trends.headcount_change(get_daily_counts()),
        "volume_anomalies": lambda: trends.volume_anomalies(get_daily_counts()),
        "domain_distribution": lambda: trends.domain_distribution(get_daily_counts()),
        "services_trend": lambda: trends.services_trend(services),
        "audit_view": lambda: monitoring.audit_view(audit_runs, dates.year),
        "quality_report": lambda: monitoring.quality_report(audit_runs),
        "snapshot_presence": lambda: monitoring.snapshot_presence(
            roster, dates.before, dates.day
        ),
        "services_month": lambda: capabilities.services_month(services, dates.month),
        "keyword_match": lambda: capabilities.keyword_match(
            get_profile_counts(), services, dates.month
        ),
        "skill_frequency": lambda: capabilities.skill_frequency(
            get_profile_counts(), dates.month
        ),
        "coverage_gaps": lambda: capabilities.coverage_gaps(
            get_profile_counts(), services, dates.month
        ),
    }


def _lazy_materialize(
    compute: Callable[[], DataFrame], name: str
) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that materializes the DataFrame once, on first use."""
    lock = Lock()
    materialize_once = cache(lambda: materialize(compute(), name))

    def get_df() -> DataFrame:
        with lock:
            return materialize_once()

    return get_df


def export_reports(
    spark: SparkSession,
    library: ReportLibrary,
    results_zone: str,
    names: Sequence[str] | None = None,
    uncompressed: bool = False,
) -> DataFrame:
    """Export the named reports (default: all) and return their row counts and column names.

    `DAILY_LISTINGS` reports over the spreadsheet row limit are gzipped unless `uncompressed` is set.
    """
    report_names = list(dict.fromkeys(library if names is None else names))
    if unknown := [name for name in report_names if name not in library]:
        raise ValueError(f"Unknown reports: {', '.join(unknown)}")

    def export_report(name: str) -> tuple[str, int, list[str]]:
        report = library[name]()
        if name in DAILY_LISTINGS and not uncompressed:
            row_count = report.count()
            exported_df = export_result(
                report, results_zone, name, row_count > SPREADSHEET_RECORDS
            )
        else:
            exported_df = export_result(report, results_zone, name)
            row_count = exported_df.count()
        return name, row_count, exported_df.columns

    summaries = run_concurrently(
        spark, (partial(export_report, name) for name in report_names)
    )
    schema = "report string, row_count bigint, column_names array<string>"
    return create_local_df(spark, summaries, schema)
