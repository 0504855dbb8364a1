"""Conflict jobs: the daily load that replaces run days, staging, backfill with restart,
and the named queries over a folder of source tables."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds import catalogues, schemas, workspace
from riskfeeds.functions import dates
from riskfeeds.operators import audit, staging
from riskfeeds.operators import conflict as ops
from riskfeeds.plans import sinks
from riskfeeds.sources import tables

RAW_NAME = "raw_gdelt_events"

# The fixed ingestion time the named queries stamp, so reruns give identical rows.
FIXED_INGESTED_AT = "2025-01-01 00:00:00"


def conflict_batch(events: DataFrame, hotspots: DataFrame, ingested_at=None, days=None,
                   root_codes=tuple(catalogues.EVENT_ROOT_TYPES)) -> DataFrame:
    """Rows of the raw conflict table for the given run days (all parseable event days
    when ``days`` is None): hotspot disruptions, projected and labelled, stamped with
    ``pipeline_date`` = event day, conformed to the raw schema."""
    start = min(days) if days else None
    end = max(days) if days else None
    selected = ops.select_disruptions(events, hotspots, start, end, root_codes)
    rows = ops.label_events(ops.conflict_events(selected)).filter(F.col("event_date").isNotNull())
    if days:
        rows = rows.filter(F.col("event_date").isin(*sorted(set(days))))
    stamped = audit.stamp(rows, ingested_at, pipeline_date=F.col("event_date"))
    return audit.conform(stamped, schemas.RAW_GDELT_EVENTS)


@dataclass
class ConflictLoad:
    target: str
    written_days: list
    cleared_days: list

    def summary(self, spark: SparkSession) -> DataFrame:
        """Rows per written day. Replaced days hold exactly this run's rows, so the
        counts are read back from the table, for the written days only."""
        raw = spark.read.schema(schemas.RAW_GDELT_EVENTS).parquet(self.target)
        return sinks.day_counts(raw.filter(F.col("pipeline_date").isin(*self.written_days)), "conflict")


def load_conflict_days(events: DataFrame, hotspots: DataFrame, target: str, days=None,
                       ingested_at=None) -> ConflictLoad:
    """Daily conflict load: replaces the run days in the partitioned raw conflict table.
    Days outside the run keep their rows; a run day without rows is cleared; a rerun
    leaves the same table. With ``days`` None, the run covers every day that events name."""
    days = event_days(events) if days is None else days
    batch = conflict_batch(events, hotspots, ingested_at, days)
    written, cleared = sinks.replace_days(batch, target, days)
    return ConflictLoad(target, written, cleared)


# ---------------------------------------------------------------------------------------
# Named queries over a folder of source tables.


def _sources(spark: SparkSession, root: str):
    events = tables.gdelt_events(spark, root)
    hotspots = tables.hotspots(tables.country_watchlist(spark, root))
    return events, hotspots


def select_disruptions(spark: SparkSession, root: str) -> DataFrame:
    """Hotspot disruptions over every valid event day, source columns unchanged."""
    events, hotspots = _sources(spark, root)
    return ops.select_disruptions(events, hotspots)


def conflict_event_projection(spark: SparkSession, root: str) -> DataFrame:
    return ops.conflict_events(tables.gdelt_events(spark, root))


def label_event_types(spark: SparkSession, root: str) -> DataFrame:
    events = tables.gdelt_events(spark, root)
    return ops.label_events(events.select("GLOBALEVENTID", "EventRootCode"), "EventRootCode")


def load_conflict_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw conflict table after one load of every event day into an empty target. The load's summary
    is written beside it."""
    events, hotspots = _sources(spark, root)
    target = workspace.new_folder(spark, RAW_NAME)
    load = load_conflict_days(events, hotspots, target, ingested_at=FIXED_INGESTED_AT)
    load.summary(spark).write.parquet(f"{target}_summary")
    return spark.read.schema(schemas.RAW_GDELT_EVENTS).parquet(target)


def conflict_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw conflict rows the load writes, without writing them (for staging and reports)."""
    events, hotspots = _sources(spark, root)
    return conflict_batch(events, hotspots, FIXED_INGESTED_AT)


def staged_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_conflicts(conflict_raw_rows(spark, root))


def stage_conflict_events(spark: SparkSession, root: str) -> DataFrame:
    return staged_conflicts(spark, root)


# Backfill with restart -------------------------------------------------------------------

PROGRESS_FOLDER = "_completed_days"


def completed_days(spark: SparkSession, target: str) -> set:
    """Run days a backfill has finished, from the progress log kept beside the table.
    Folders starting with '_' are not read as table data."""
    log = os.path.join(target, PROGRESS_FOLDER)
    try:
        rows = spark.read.schema("day DATE").parquet(log).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return set()
    return {r[0] for r in rows}


def _record_days(spark: SparkSession, target: str, days) -> None:
    log = os.path.join(target, PROGRESS_FOLDER)
    spark.createDataFrame([(d,) for d in days], "day DATE").coalesce(1).write.mode("append").parquet(log)


def backfill_conflict(events: DataFrame, hotspots: DataFrame, target: str, days, ingested_at=None,
                      chunk_days: int = 64, max_chunks: int | None = None) -> list:
    """Replaces the given run days in chunks of consecutive days, recording each finished
    chunk in a progress log. A rerun skips recorded days, so a stopped backfill resumes
    where it ended; a chunk interrupted before it was recorded is simply replaced
    again, which gives the same rows. ``max_chunks`` bounds the work of one run.
    Returns the days written by this run."""
    spark = events.sparkSession
    todo = sorted(set(days) - completed_days(spark, target))
    chunks = [todo[i:i + chunk_days] for i in range(0, len(todo), chunk_days)]
    written = []
    for n, chunk in enumerate(chunks):
        if max_chunks is not None and n >= max_chunks:
            break
        sinks.replace_days(conflict_batch(events, hotspots, ingested_at, chunk), target, chunk)
        _record_days(spark, target, chunk)
        written.extend(chunk)
    return written


def event_days(events: DataFrame) -> list:
    """Every calendar day that some parseable SQLDATE names (a short list, one per day)."""
    days = events.select(dates.yyyymmdd_to_date(F.col("SQLDATE")).alias("d")).filter("d IS NOT NULL").distinct()
    return sorted(r[0] for r in days.collect())


def restart_conflict_backfill(spark: SparkSession, root: str) -> DataFrame:
    """A backfill over every event day that stops after two chunks and is started again
    over all days; the table ends as after one uninterrupted load."""
    events, hotspots = _sources(spark, root)
    target = workspace.new_folder(spark, RAW_NAME)
    days = event_days(events)
    backfill_conflict(events, hotspots, target, days, FIXED_INGESTED_AT, max_chunks=2)
    backfill_conflict(events, hotspots, target, days, FIXED_INGESTED_AT)
    return spark.read.schema(schemas.RAW_GDELT_EVENTS).parquet(target)
