"""Streaming jobs that monitor day-over-day changes.

In-order data updates a key's stored summary incrementally. Late data also affects the comparison
for the following day, so these jobs log each key's daily history in one of `num_buckets` buckets.
A key that receives late data is recomputed from its own bucket.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from snaplake.functions.days import partition_date, date_to_partition_columns
from snaplake.functions.ratios import DEFAULT_VOLUME_THRESHOLDS, VolumeThresholds
from snaplake.operators.changes import with_previous_values
from snaplake.operators.sheets import SHEET_KEYS
from snaplake.plans.history.workbooks import get_last_logged_counts
from snaplake.plans.members import get_daily_domains, get_members_with_date
from snaplake.sinks.batches import BucketLog, KeyedTable
from snaplake.streaming.job import StreamJob

NUM_BUCKETS = 16


class VolumeAlerts(StreamJob):
    """Maintains alerts for sheets whose change in logged row count breaches the thresholds.

    Late-arriving runs can retract alerts. A sheet's summary holds its alerts (at most one per day)
    and its latest two daily counts, so neither a new day nor a rerun of the latest needs the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        thresholds: VolumeThresholds = DEFAULT_VOLUME_THRESHOLDS,
        num_buckets: int = NUM_BUCKETS,
    ):
        super().__init__(spark, root)
        self.band = thresholds
        sheet_fields = "source string, sheet string"
        count_fields = "date date, row_count bigint"
        self.counts = BucketLog(
            spark,
            f"{root}/counts",
            f"{sheet_fields}, {count_fields}",
            SHEET_KEYS,
            num_buckets,
        )
        alert_fields = f"{count_fields}, prev_count bigint, status string"
        summary_schema = f"{sheet_fields}, recent array<struct<{count_fields}>>, alerts array<struct<{alert_fields}>>"
        self.alerts = KeyedTable(spark, f"{root}/alerts", summary_schema, SHEET_KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        counts = get_last_logged_counts(stream)
        return counts.select(
            *SHEET_KEYS, partition_date(), col("logged_rows").alias("row_count")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_counts = self.counts.append(batch, batch_id)
        start_dates = new_counts.groupBy(*SHEET_KEYS).agg(F.min("date").alias("start"))
        existing = self.alerts.read(before=batch_id).join(start_dates, SHEET_KEYS)
        start_date = col("start")
        recent_counts = existing.select(
            *SHEET_KEYS, inline("recent"), lit(-1).alias("batch")
        )
        history = self.counts.history(
            existing.filter(start_date <= get("recent", 1)["date"])
        )
        evaluated = self._judge(
            new_counts.unionByName(recent_counts).unionByName(history)
        )

        unchanged_alerts = F.filter("alerts", lambda alert: alert["date"] < start_date)
        recomputed_alerts = F.filter("found", lambda alert: alert["date"] >= start_date)
        alerts = coalesce(concat(unchanged_alerts, recomputed_alerts), "found")
        summaries = evaluated.join(existing.drop("recent"), SHEET_KEYS, "left")
        self.alerts.upsert(summaries.withColumn("alerts", alerts), batch_id)

    def _judge(self, counts: DataFrame) -> DataFrame:
        """Compute each sheet's `recent` counts and `found` alerts, using each day's latest batch."""
        daily_counts = counts.groupBy(*SHEET_KEYS, "date").agg(
            max_by("row_count", "batch").alias("row_count")
        )
        status = self.band.breach(col("row_count"), col("prev_count"))
        alert = struct("date", "row_count", "prev_count", status.alias("status"))
        newest_first = sort_array(collect_list(struct("date", "row_count")), asc=False)
        by_sheet = with_previous_values(
            daily_counts, SHEET_KEYS, prev_count="row_count"
        ).groupBy(*SHEET_KEYS)
        return by_sheet.agg(
            F.slice(newest_first, 1, 2).alias("recent"),
            collect_list(when(status.isNotNull(), alert)).alias("found"),
        )

    def result(self) -> DataFrame:
        alerts = self.alerts.read().select(*SHEET_KEYS, inline("alerts"))
        return alerts.select(
            *SHEET_KEYS,
            *date_to_partition_columns(),
            "row_count",
            "prev_count",
            "status",
        )


class DomainDrift(StreamJob):
    """Tracks each member's current domain, number of domain changes, and latest change."""

    def __init__(self, spark: SparkSession, root: str, num_buckets: int = NUM_BUCKETS):
        super().__init__(spark, root)
        labels_schema = "s_no bigint, date date, domain string"
        self.labels = BucketLog(
            spark, f"{root}/labels", labels_schema, ["s_no"], num_buckets
        )
        members_schema = (
            "s_no bigint, last_seen date, domain string, changes bigint, changed_on date, "
            "previous_domain string"
        )
        self.members = KeyedTable(spark, f"{root}/members", members_schema, ["s_no"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_members_with_date(stream).select("s_no", "date", "domain")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_domains = self.labels.append(get_daily_domains(batch), batch_id)
        start_dates = new_domains.groupBy("s_no").agg(F.min("date").alias("start"))
        existing = self.members.read(before=batch_id).join(start_dates, "s_no")
        is_in_order = col("start") > col("last_seen")
        summaries = (
            existing.filter(is_in_order)
            .withColumnRenamed("last_seen", "date")
            .drop("start")
        )
        daily_domains = get_daily_domains(
            new_domains.unionByName(self.labels.history(existing.filter(~is_in_order)))
        )
        history = summaries.unionByName(daily_domains, allowMissingColumns=True)
        self.members.upsert(_summarise_domain_history(history), batch_id)

    def result(self) -> DataFrame:
        return self.members.read()


def _summarise_domain_history(history: DataFrame) -> DataFrame:
    """Aggregate daily rows into one summary per member. The first row may be a prior summary."""
    has_changed = col("old_domain") != col("domain")
    changed_on = when(has_changed, col("date")).otherwise(col("changed_on"))
    previous_domain = when(has_changed, col("old_domain")).otherwise(
        col("previous_domain")
    )
    by_member = with_previous_values(history, ["s_no"], old_domain="domain").groupBy(
        "s_no"
    )
    return by_member.agg(
        F.max("date").alias("last_seen"),
        max_by("domain", "date").alias("domain"),
        (count_if(has_changed) + coalesce(F.sum("changes"), lit(0))).alias("changes"),
        F.max(changed_on).alias("changed_on"),
        max_by(previous_domain, changed_on).alias("previous_domain"),
    )
