"""The daily disruption summary kept as a reporting table, brought up to date from what arrived since."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds import schemas, workspace
from riskfeeds.functions import dates
from riskfeeds.operators import conflict as conflict_ops
from riskfeeds.operators import reports, staging
from riskfeeds.plans import conflict, loads, sinks
from riskfeeds.sources import tables

COUNTS = ("conflict_events", "extreme_conflicts", "red_alerts", "quakes", "heavy_rain_regions")
SCHEMA = schemas.struct(*((name, schemas.LONG) for name in COUNTS), (sinks.PARTITION, schemas.DATE))


def _end_of(day: datetime.date) -> int:
    return int(f"{day:%Y%m%d}235959")


def refresh_mart(spark: SparkSession, root: str, mart: str, since: datetime.date | None = None, until: datetime.date | None = None) -> DataFrame:
    """Takes the events and responses that arrived after day ``since``, up to the end of day ``until``, into
    the table at ``mart`` (None: from the beginning, to the latest). Returns the whole table, each day
    marked 'new', 'changed' or 'same'.

    Only days that something arrived for are counted again, over all their rows, and only
    those whose counts differ are rewritten. Running a refresh twice therefore counts nothing twice.
    """
    events, payloads = tables.gdelt_events(spark, root), tables.payloads(spark, root)
    hotspots = tables.hotspots(tables.country_watchlist(spark, root))
    if until:
        events = events.filter(F.col("DATEADDED") <= _end_of(until))
        payloads = payloads.filter(F.col("pipeline_date") <= F.lit(until))
    run_days = payloads.select("pipeline_date").distinct()
    touched = run_days
    if since:
        late = conflict_ops.select_disruptions(events.filter(F.col("DATEADDED") > _end_of(since)), hotspots)
        late = late.select(dates.yyyymmdd_to_date(F.col("SQLDATE")).alias("pipeline_date"))
        touched = run_days.join(late, "pipeline_date", "left_semi").unionByName(run_days.filter(F.col("pipeline_date") > F.lit(since)))
    days = sorted({row[0] for row in touched.collect()})  # one value for each day
    sinks.ensure_table(spark, mart, SCHEMA)
    changes = None
    if days:
        landed = payloads.filter(F.col("pipeline_date").isin(*days))
        fresh = reports.daily_disruption_summary(
            landed.select("pipeline_date").distinct(),
            staging.stage_conflicts(conflict.conflict_batch(events, hotspots, days=days)),
            staging.stage_disasters(loads.disaster_batch(landed)),
            staging.stage_weather(loads.weather_batch(landed, tables.region_catalogue(spark, root))),
        )
        before = _read(spark, mart).select("day", F.struct(*COUNTS).alias("before"))
        compared = fresh.join(before, "day", "left").filter(~F.struct(*COUNTS).eqNullSafe(F.col("before")))
        change = F.when(F.col("before").isNull(), "new").otherwise("changed").alias("change")
        folder = workspace.new_folder(spark, "mart_changes")
        compared.select("day", *COUNTS, change).write.parquet(folder)
        changes = spark.read.schema(f"day date, {', '.join(f'{name} bigint' for name in COUNTS)}, change string").parquet(folder)
        sinks.replace_days(changes.select(*COUNTS, F.col("day").alias(sinks.PARTITION)), mart)
    table = _read(spark, mart)
    if changes is None:
        return table.withColumn("change", F.lit("same"))
    return table.join(changes.select("day", "change"), "day", "left").withColumn("change", F.coalesce("change", F.lit("same")))


def _read(spark: SparkSession, mart: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(mart).select(F.col(sinks.PARTITION).alias("day"), *COUNTS)


def refresh_disruption_mart(spark: SparkSession, root: str) -> DataFrame:
    """The reporting table as of a week before the latest run day, then brought up to date by one refresh."""
    mart = workspace.new_folder(spark, "disruption_mart")
    days = loads.run_days(spark, root)
    week_ago = days[-1] - datetime.timedelta(days=7) if days else None
    refresh_mart(spark, root, mart, until=week_ago)
    return refresh_mart(spark, root, mart, since=week_ago)
