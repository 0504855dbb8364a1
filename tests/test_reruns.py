"""Loads that run again over changed sources, and loads that find no rows."""

import datetime as dt

from pyspark.sql import functions as F

from riskfeeds import schemas
from riskfeeds.plans import conflict, loads, sinks
from riskfeeds.sources import tables

DAY, NEXT = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_a_day_that_lost_its_disruptions_ends_empty(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    events, spots = tables.gdelt_events(spark, root), tables.hotspots(tables.country_watchlist(spark, root))
    conflict.load_conflict_days(events, spots, f"{scratch}/raw")
    read = lambda: spark.read.schema(schemas.RAW_GDELT_EVENTS).parquet(f"{scratch}/raw").groupBy("pipeline_date").count()
    before = {row[0]: row[1] for row in read().collect()}
    day = max(before, key=before.get)
    # Other event codes on one day: the day stays, but none of its events is a disruption.
    text = int(day.strftime("%Y%m%d"))
    calm = events.withColumn("EventRootCode", F.when(F.col("SQLDATE") == text, "01").otherwise(F.col("EventRootCode")))
    load = conflict.load_conflict_days(calm, spots, f"{scratch}/raw")
    assert day in load.cleared_days
    assert {row[0]: row[1] for row in read().collect()} == {k: n for k, n in before.items() if k != day}
    assert {row.pipeline_date: row.records for row in load.summary(spark).collect()} == {k: n for k, n in before.items() if k != day}


def test_a_response_that_is_good_now_leaves_no_reject(spark, scratch):
    rows = lambda *own: spark.createDataFrame([("fred", key, day, status, body) for key, day, status, body in own], schemas.PAYLOADS)
    loads.quarantine(rows(("a", DAY, 500, "x"), ("a", NEXT, 500, "x")), scratch, ("fred", "fx"))
    loads.quarantine(rows(("a", DAY, 200, "{}")), scratch, ("fred", "fx"))
    left = spark.read.schema("request_key string, status int, body string, reason string, feed string, pipeline_date date").parquet(f"{scratch}/{loads.REJECTED}")
    assert [(row.pipeline_date, row.reason) for row in left.collect()] == [(NEXT, "http_error")]


def test_tables_without_rows_can_be_read_and_viewed(spark, scratch):
    views = loads.publish_views(spark, scratch)
    assert len(views) == 6 and all(spark.table(view).count() == 0 for view in views)
    for name, schema in schemas.RAW_TABLES.items():
        assert tables.read_raw(spark, scratch, name).schema.fieldNames() == schema.fieldNames()


def test_the_country_refresh_reports_its_rows(spark, data_dir, scratch):
    result = loads.refresh_countries(spark, f"{data_dir}/sf0.001", scratch)
    assert [(row.domain, row.records) for row in result.summary] == [("countries", 36)]


def test_replacing_days_with_nothing_clears_them(spark, scratch):
    batch = spark.createDataFrame([(1, DAY), (2, NEXT)], "n int, pipeline_date date")
    sinks.replace_days(batch, f"{scratch}/t", [DAY, NEXT])
    batch.write.parquet(f"{scratch}/source")
    none = spark.read.parquet(f"{scratch}/source").filter("n > 5")
    assert sinks.replace_days(none, f"{scratch}/t", [DAY]) == ([], [DAY])
    assert [row.n for row in spark.read.schema(batch.schema).parquet(f"{scratch}/t").collect()] == [2]
