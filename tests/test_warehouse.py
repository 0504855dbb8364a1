"""The loads into a warehouse folder: raw schemas, views that see later appends, the
country refresh, the landing reader and the daily refresh report."""

import os

import pytest
from pyspark.sql import functions as F

from riskfeeds import schemas
from riskfeeds.plans import loads, warehouse
from riskfeeds.sources import landing, tables
from tests.compare import canonical, rows_of


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    root = os.path.join(data_dir, "sf0.001")
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    _, results = loads.build_warehouse(spark, root, warehouse)
    return root, warehouse, results


def test_raw_tables_have_declared_schemas(spark, built):
    _, warehouse, _ = built
    for name, schema in schemas.RAW_TABLES.items():
        found = spark.read.parquet(tables.raw_table_path(warehouse, name)).select(*schema.fieldNames())
        assert [(f.name, f.dataType) for f in found.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
    with pytest.raises(ValueError):
        tables.read_raw(spark, warehouse, "raw_unknown")


def test_summaries_match_written_rows(spark, built):
    _, warehouse, results = built
    for domain, result in results.items():
        written = tables.read_raw(spark, warehouse, loads.DOMAIN_TABLES[domain]).count()
        assert sum(r["records"] for r in result.summary) == written
        assert all(r["records"] > 0 for r in result.summary)


def test_every_row_carries_the_stamp_of_its_load(spark, built):
    root, folder, _ = built
    report = warehouse.stamp_audit_columns(spark, root).withColumn("ingested_at", F.col("ingested_at").cast("string")).collect()
    assert {row.ingested_at for row in report} == {"2025-01-01 00:00:00"}
    expected = {}
    for name in loads.DOMAIN_TABLES.values():
        for row in tables.read_raw(spark, folder, name).select("pipeline_date", "ingested_at").toPandas().itertuples():
            assert str(row.ingested_at) == "2025-01-01 00:00:00"
            expected[name, row.pipeline_date] = expected.get((name, row.pipeline_date), 0) + 1
    assert {(row.table_name, row.pipeline_date): row.rows for row in report} == expected


def test_views_see_rows_appended_later(spark, built, tmp_path):
    root, warehouse, _ = built
    copy = str(tmp_path / "wh")
    for name in schemas.RAW_TABLES:
        spark.read.parquet(tables.raw_table_path(warehouse, name)).write.mode("overwrite").partitionBy(
            *(["pipeline_date"] if name in schemas.PARTITIONED_RAW_TABLES else [])
        ).parquet(tables.raw_table_path(copy, name))
    loads.publish_views(spark, copy)
    before = spark.table("stg_weather_data").count()
    again = loads.load_domain(spark, root, copy, "weather", None, "2025-01-01 00:00:00")
    assert again.records_by_day() == built[2]["weather"].records_by_day()  # the appended rows only
    assert spark.table("stg_weather_data").count() == 2 * before


def test_country_refresh_writes_one_row_per_watchlist_code(spark, built):
    root, warehouse, _ = built
    snapshot = tables.read_raw(spark, warehouse, "raw_country_reference")
    assert snapshot.count() == tables.country_watchlist(spark, root).count()
    assert snapshot.select("pipeline_date").distinct().count() == 1


def test_country_refresh_without_metadata_keeps_the_old_snapshot(spark, built, tmp_path):
    root, warehouse, _ = built
    copy = str(tmp_path / "wh")
    spark.read.parquet(tables.raw_table_path(warehouse, "raw_country_reference")).write.parquet(
        tables.raw_table_path(copy, "raw_country_reference"))
    day = loads.refresh_countries(spark, root, copy, day=__import__("datetime").date(1999, 1, 1))
    assert day is None
    assert spark.read.parquet(tables.raw_table_path(copy, "raw_country_reference")).count() == 36


def test_landing_files_round_trip(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    folder = tmp_path / "landed"
    rows = tables.payloads(spark, root).filter("body IS NOT NULL AND status IS NOT NULL").distinct().collect()
    for r in rows:
        leaf = folder / f"feed={r.feed}" / f"pipeline_date={r.pipeline_date.isoformat()}" / f"status={r.status}"
        leaf.mkdir(parents=True, exist_ok=True)
        (leaf / r.request_key).write_bytes(r.body.encode("utf-8"))
    got = landing.read_response_files(spark, str(folder))
    cols = schemas.PAYLOADS.fieldNames()
    expected = spark.createDataFrame(rows, schemas.PAYLOADS)
    assert canonical(rows_of(got.select(*cols))) == canonical(rows_of(expected.select(*cols)))


def test_refresh_daily_reports_every_domain_and_day(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    report = loads.refresh_daily_run(spark, root, str(tmp_path / "wh"), None, "2025-01-01 00:00:00")
    days = loads.run_days(spark, root)
    assert report.count() == 5 * len(days)
    conflict = report.filter(F.col("domain") == "conflict")
    assert conflict.filter(F.col("status") != "success").count() == 0
    other = report.filter(F.col("domain") != "conflict")
    assert other.filter((F.col("records") > 0) != (F.col("status") == "success")).count() == 0
