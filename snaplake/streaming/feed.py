"""Streaming jobs on the roster feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, pmod, struct, to_json, unix_micros

from snaplake.functions.days import DATE_PARTITION_COLUMNS, partition_date
from snaplake.functions.masking import mask_value, require_salt
from snaplake.operators.quality import (
    AUDIT_COUNTER_COLUMNS,
    compute_audit_counters,
    quality_percent,
)
from snaplake.operators.sheets import SHEET_KEYS
from snaplake.operators.snapshots import list_snapshot_dates
from snaplake.plans.loads import feed
from snaplake.plans.loads.jobs import VALIDATION_REPORTS_PATH
from snaplake.sinks.batches import DailyLog, KeyedTable
from snaplake.sinks.daily import DailyTable
from snaplake.sources.tables import DAY_FIELDS, MEMBER_FIELDS, SCHEMAS
from snaplake.streaming.job import StreamJob


class MemberUpsert(StreamJob):
    """Upserts the latest valid row for each member. Late-arriving older rows are ignored."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = (
            f"s_no bigint, {MEMBER_FIELDS}, source string, sheet string, "
            "processed_at timestamp, row_id bigint"
        )
        self.members = KeyedTable(spark, f"{root}/members", schema, ["s_no"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return feed.get_latest_per_member(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.members.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.members.read()


class SnapshotLoad(StreamJob):
    """Maintains daily snapshots containing each sheet's latest delivery of the day.

    Incoming rows are first appended to a log. Each day's sheets are hashed into `num_buckets`
    buckets, and the buckets affected by a batch are rebuilt from the log, which handles both late
    rows and superseded deliveries. The bucket count must not change for an existing output folder.
    """

    def __init__(self, spark: SparkSession, root: str, num_buckets: int = 8):
        super().__init__(spark, root)
        self.buckets = num_buckets
        arrivals_schema = f"{SCHEMAS['roster_feed']}, {DAY_FIELDS}, bucket int"
        self.arrivals = DailyLog(spark, f"{root}/arrivals", arrivals_schema)
        self.snapshots = DailyTable(spark, f"{root}/snapshots")
        deliveries_schema = (
            f"source string, sheet string, {DAY_FIELDS}, processed_at timestamp, "
            "stored_rows bigint, superseded_rows bigint"
        )
        self.deliveries = KeyedTable(
            spark,
            f"{root}/deliveries",
            deliveries_schema,
            [*SHEET_KEYS, *DATE_PARTITION_COLUMNS],
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        bucketed = feed.with_day_columns(batch).withColumn(
            "bucket", pmod(F.hash(*SHEET_KEYS), self.buckets)
        )
        self.arrivals.append(
            bucketed.hint("rebalance", *DATE_PARTITION_COLUMNS, "bucket"),
            batch_id,
            "bucket",
        )
        partition_key = concat_ws("/", *DATE_PARTITION_COLUMNS, "bucket")
        affected_partitions = dict(
            bucketed.select(partition_key, partition_date()).distinct().collect()
        )
        rows = (
            self.arrivals.read(set(affected_partitions.values()))
            .filter(partition_key.isin(*affected_partitions))
            .drop("batch")
        )
        latest_deliveries = self.deliveries.upsert(
            feed.get_latest_deliveries(rows), batch_id
        )
        self.snapshots.replace_parts(
            feed.filter_by_deliveries(rows, latest_deliveries), "bucket"
        )

    def result(self) -> DataFrame:
        return self.deliveries.read()


class QualityReport(StreamJob):
    """Maintains daily counts of valid, rejected and duplicate rows, and logs the rejected rows.

    A duplicate can arrive arbitrarily late, so valid rows are tracked by a salted fingerprint.
    Fingerprints are stored in daily partitions rather than in streaming state: a batch reads only
    the dates it contains, and duplicates within the batch are combined before the shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, salt: str):
        super().__init__(spark, root)
        require_salt(salt)
        self.salt = salt
        rejects_schema = (
            f"row_id bigint, source string, sheet string, {DAY_FIELDS}, s_no string, "
            f"{MEMBER_FIELDS}, reasons array<string>"
        )
        self.rejects = DailyLog(
            spark, f"{root}/{VALIDATION_REPORTS_PATH}", rejects_schema
        )
        seen_schema = f"fingerprint string, is_valid boolean, duplicates_removed bigint, {DAY_FIELDS}"
        self.seen = DailyLog(spark, f"{root}/seen", seen_schema)
        counter_fields = ", ".join(f"{name} bigint" for name in AUDIT_COUNTER_COLUMNS)
        self.figures = KeyedTable(
            spark,
            f"{root}/figures",
            f"{DAY_FIELDS}, {counter_fields}",
            DATE_PARTITION_COLUMNS,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        rejects = feed.select_rejected_rows(feed.validate_feed(batch))
        self.rejects.append(feed.mask_pii(rejects, self.salt), batch_id)

        dedup_key = struct(
            *SHEET_KEYS, unix_micros("processed_at").alias("run"), *feed.TEXT_COLUMNS
        )
        validated = feed.with_day_columns(feed.validate_and_deduplicate_feed(batch))
        validated = validated.withColumn(
            "fingerprint", mask_value(to_json(dedup_key), self.salt)
        )
        self.seen.append(validated, batch_id)

        seen = self.seen.read(list_snapshot_dates(feed.with_day_columns(batch)))
        current_rows = seen.filter(seen.batch == batch_id)
        previous_rows = seen.filter(seen.batch < batch_id)
        duplicates = current_rows.filter("is_valid").join(
            previous_rows.filter("is_valid"), "fingerprint", "semi"
        )
        # Reclassify valid rows already seen in an earlier batch as duplicates.
        corrections = duplicates.select(
            *DATE_PARTITION_COLUMNS,
            lit(-1).alias("valid_rows"),
            lit(1).alias("duplicates_removed"),
        )
        counts = compute_audit_counters(
            current_rows, DATE_PARTITION_COLUMNS
        ).unionByName(corrections, allowMissingColumns=True)
        self.figures.add(counts, batch_id)

    def result(self) -> DataFrame:
        return self.figures.read().select("*", quality_percent())
