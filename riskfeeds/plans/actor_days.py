"""Stored daily summaries of who took part in disruptive events, merged for any period without reading events.

A summary is a HyperLogLog sketch of a few kilobytes, however many events the day has.
"""

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds import schemas, workspace
from riskfeeds.functions import dates
from riskfeeds.operators import conflict as conflict_ops
from riskfeeds.operators import staging
from riskfeeds.plans import conflict, loads, sinks
from riskfeeds.sources import tables

SCHEMA = schemas.struct(("actors", schemas.BINARY), (sinks.PARTITION, schemas.DATE))
#: Base-two logarithm of a sketch's registers: a standard error of 1.6 %, and 4 KB at most.
REGISTERS = 12
PERIODS = (7, 30, 90)


def daily_sketches(staged: DataFrame) -> DataFrame:
    """One sketch per event day of the names on either side; days without a name have none."""
    names = staged.select(F.col("event_date").alias(sinks.PARTITION), F.explode(F.array("actor1_name", "actor2_name")).alias("name"))
    return names.filter(F.col("name").isNotNull()).groupBy(sinks.PARTITION).agg(F.hll_sketch_agg("name", REGISTERS).alias("actors"))


def refresh_sketches(
    events: DataFrame, hotspots: DataFrame, store: str, since: datetime.date | None = None, until: datetime.date | None = None
) -> list[datetime.date]:
    """Renews the summaries of the days named by events that arrived after day ``since``, up to the end of day
    ``until`` (None: from the beginning, to the latest), and returns these days. Other days aren't touched.

    A renewed day is summarised from all its events, so a refresh that was stopped can simply run again.
    """
    end_of = lambda day: int(f"{day:%Y%m%d}235959")
    if until:
        events = events.filter(F.col("DATEADDED") <= end_of(until))
    sinks.ensure_table(events.sparkSession, store, SCHEMA)
    days = None
    if since:
        late = conflict_ops.select_disruptions(events.filter(F.col("DATEADDED") > end_of(since)), hotspots)
        days = sorted(row[0] for row in late.select(dates.yyyymmdd_to_date(F.col("SQLDATE"))).distinct().collect())  # one value for each day
        if not days:
            return []
    staged = staging.stage_conflicts(conflict.conflict_batch(events, hotspots, days=days))
    written, _ = sinks.replace_days(daily_sketches(staged), store, days)
    return written


def distinct_actors(spark: SparkSession, store: str, periods: Iterable[int] = PERIODS) -> DataFrame:
    """For each stored day and number of days: about how many actors took part in the days that end on it."""
    stored = spark.read.schema(SCHEMA).parquet(store)
    lengths = F.explode(F.array(*map(F.lit, periods))).alias("period_days")
    ends = stored.select(sinks.PARTITION, "actors", lengths).select(
        "actors", "period_days", F.explode(F.sequence(F.col(sinks.PARTITION), F.date_add(sinks.PARTITION, F.col("period_days") - 1))).alias("event_date")
    )
    asked = stored.select(F.col(sinks.PARTITION).alias("event_date"))
    merged = ends.join(asked, "event_date", "left_semi").groupBy("event_date", "period_days").agg(F.hll_union_agg("actors").alias("actors"))
    return merged.select("event_date", "period_days", F.hll_sketch_estimate("actors").cast("double").alias("distinct_actors_estimate"))


def rolling_distinct_actors(spark: SparkSession, root: str) -> DataFrame:
    """Summaries as of a week before the latest run day, brought up to date by one refresh, then merged."""
    events, hotspots = tables.gdelt_events(spark, root), tables.hotspots(tables.country_watchlist(spark, root))
    store, days = workspace.new_folder(spark, "actor_days"), loads.run_days(spark, root)
    week_ago = days[-1] - datetime.timedelta(days=7) if days else None
    refresh_sketches(events, hotspots, store, until=week_ago)
    if week_ago:
        refresh_sketches(events, hotspots, store, since=week_ago)
    return distinct_actors(spark, store)
