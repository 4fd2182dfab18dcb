"""Test the metadata that crawlers record and that registered tables are queryable."""

import pytest
from pyspark.sql.functions import lit

from snaplake.functions.paths import PROCESSED_PREFIX
from snaplake.plans.catalog import queries
from snaplake.plans.catalog.crawlers import crawl_processed, publish_tables
from snaplake.plans.catalog.store import Catalog
from snaplake.sinks.registry import create_database, register_table
from snaplake.sources import csv_files
from snaplake.sources.tables import DAY_FIELDS, read_table
from snaplake.sources.zones import read_zone
from tests.builders import make_df
from tests.compare import assert_rows, get_physical_plan, collect_rows


def test_curated_crawl_is_idempotent_and_keeps_existing_entries(
    spark, awkward_dir, tmp_path
):
    catalog = Catalog(spark, str(tmp_path))
    queries.crawl_curated_zone(spark, awkward_dir, catalog.root)
    columns = collect_rows(catalog.columns())
    partitions = collect_rows(catalog.partitions())

    second_crawl_df = queries.crawl_curated_zone(spark, awkward_dir, catalog.root)
    sync_df = queries.partition_sync(spark, awkward_dir, catalog.root)

    assert second_crawl_df.filter("status = 'added'").isEmpty()
    assert sync_df.filter("action = 'added'").isEmpty()
    assert_rows(catalog.columns(), columns)
    assert_rows(catalog.partitions(), partitions)
    assert set(collect_rows(read_table(spark, awkward_dir, "catalog_columns"))) < set(
        columns
    )
    assert set(
        collect_rows(read_table(spark, awkward_dir, "catalog_partitions"))
    ) < set(partitions)
    assert_rows(
        catalog.deletions(), collect_rows(queries.deletion_log(spark, awkward_dir))
    )


def test_processed_crawl_is_queryable_and_idempotent(spark, awkward_dir, tmp_path):
    def crawl():
        crawl_df = queries.crawl_processed_zone(
            spark, awkward_dir, str(tmp_path), "crawled"
        )
        columns_df = spark.table("crawled.processed_columns")
        assert_rows(
            columns_df.select(columns_df.columns[:2]),
            collect_rows(crawl_df.select(crawl_df.columns[:2])),
        )
        partitions_df = spark.table("crawled.processed_partitions")
        return sorted(collect_rows(columns_df)), sorted(collect_rows(partitions_df))

    assert crawl() == crawl()


@pytest.mark.parametrize("large_bytes", [20, csv_files.LARGE_FILE_BYTES])
def test_crawled_datasets_are_read_in_place_by_header(
    spark, tmp_path, monkeypatch, large_bytes
):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", large_bytes)
    # Synthetic test data: the names are fictional and the unclosed quote is intentional.
    files = {
        "Teams/year=2026/month=06/day=01/a.csv": "S.No,Names\n1,Ann\n",
        "Teams/year=2026/month=06/day=02/a.csv": 'Names,Source,s no\n"Bo,\nJr",hr,2\n',
        "Teams/broken.csv": 'Names\n"Cy\n',
        "Teams2/a.csv": "Desk\n4\n",
    }
    for path, text in files.items():
        (tmp_path / "zone" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "zone" / path).write_text(text)
    zone_df = read_zone(spark, str(tmp_path / "zone"), PROCESSED_PREFIX)

    crawl_processed(zone_df, Catalog(spark, str(tmp_path / "catalog")), "viewed")
    (tmp_path / "zone/Teams2/a.csv").write_text("Desk\n5\n")

    assert_rows(
        spark.sql("SELECT day, s_no, names, `sheet.source` FROM viewed_teams_csv"),
        [("01", "1", "Ann", None), ("02", "2", "Bo,\nJr", "hr")],
    )
    assert_rows(spark.sql("SELECT sheet, desk FROM viewed_teams2_csv"), [("a", "5")])


def test_crawled_view_matches_published_table(spark, sample_dir, tmp_path):
    queries.crawl_processed_zone(spark, sample_dir, str(tmp_path / "catalog"), "twice")
    queries.publish_dataset_tables(spark, sample_dir, str(tmp_path / "lake"), "twice")

    published_df = spark.table("twice.teams_text")
    assert not published_df.isEmpty()
    assert_rows(
        spark.table("twice_teams_csv").to(published_df.schema),
        collect_rows(published_df),
    )


def test_registered_table_ignores_sidecars_and_adds_columns_and_partitions(
    spark, tmp_path
):
    day1_df = make_df(f"n int, {DAY_FIELDS}", [(1, "2026", "06", "01")])
    day2_df = make_df(f"m string, {DAY_FIELDS}", [("x", "2026", "06", "02")])
    zone_dir = tmp_path / "it's a zone"
    publish_tables(spark, {"things": day1_df}, str(zone_dir), "growing")
    (zone_dir / "things/year=2026/month=06/day=01/schema.json").write_text('{"n": 2}')

    for _ in range(2):
        publish_tables(spark, {"things": day2_df}, str(zone_dir), "growing")

    table_df = spark.table("growing.things")
    assert_rows(table_df.select("n", "m", "day"), [(1, None, "01"), (None, "x", "02")])
    assert spark.sql("SHOW PARTITIONS growing.things_files").count() == 2
    assert "InMemoryFileIndex(1 paths)" in get_physical_plan(
        table_df.filter("day = '02'")
    )
    with pytest.raises(ValueError, match="other types for n"):
        incompatible_schema = day1_df.withColumn("n", lit("text")).schema
        register_table(
            spark, "growing", "things", str(zone_dir / "things"), incompatible_schema
        )


def test_register_table_does_not_replace_managed_table(spark, tmp_path):
    df = make_df(f"n int, {DAY_FIELDS}", [(1, "2026", "06", "01")])
    create_database(spark, "owned", str(tmp_path))
    df.write.saveAsTable("owned.things_files")

    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "owned", "things", str(tmp_path / "elsewhere"), df.schema)

    assert spark.table("owned.things_files").count() == 1
