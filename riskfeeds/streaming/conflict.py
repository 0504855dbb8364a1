"""Streaming conflict jobs: continuous staging and late-tolerant daily counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds import schemas, workspace
from riskfeeds.functions import dates, rules
from riskfeeds.operators import audit, staging
from riskfeeds.operators import conflict as ops
from riskfeeds.plans import listed_table
from riskfeeds.plans.conflict import FIXED_INGESTED_AT
from riskfeeds.sources import tables
from riskfeeds.streaming import common


def staged_stream(events: DataFrame, hotspots: DataFrame, ingested_at=None) -> DataFrame:
    """Stateless: hotspot disruptions with a valid day, projected, labelled, stamped
    with their event day and staged. The hotspot list is a static side of stream-static
    joins."""
    rows = ops.label_events(ops.conflict_events(ops.select_disruptions(events, hotspots)))
    rows = rows.filter(F.col("event_date").isNotNull())
    raw = audit.conform(audit.stamp(rows, ingested_at, pipeline_date=F.col("event_date")), schemas.RAW_GDELT_EVENTS)
    return staging.stage_conflicts(raw)


def start_staging(events: DataFrame, hotspots: DataFrame, sink: str, checkpoint: str, ingested_at=None,
                  available_now: bool = True, processing_time: str | None = None):
    """Appends staged events to a Parquet file sink partitioned by ``pipeline_date``. Late
    events land in their event day's partition whenever they arrive."""
    writer = (
        staged_stream(events, hotspots, ingested_at)
        .hint("rebalance", "pipeline_date")
        .writeStream.format("parquet")
        .partitionBy("pipeline_date")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def start_mergeable_staging(events: DataFrame, hotspots: DataFrame, table: str, checkpoint: str, ingested_at=None):
    """Adds staged events, batch by batch, to a table whose small files ``listed_table.compact`` can merge. A
    batch that is replayed after a restart is added once."""
    return (
        staged_stream(events, hotspots, ingested_at)
        .writeStream.foreachBatch(lambda batch, batch_id: listed_table.add_batch(batch, table, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def counted_stream(events: DataFrame, hotspots: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Disruptions that arrived at most ``lateness_days`` after their event day, one row per
    event id.

    The watermark runs on arrival time, which the source delivers in order, so no row is
    ever dropped as late: lateness is the explicit filter. Copies of an event are dropped
    while the first copy is within the watermark delay (lateness plus one day), and the
    state for an id then expires; every counted copy arrives within that span of the
    first unless the event's day lies after its arrival day.
    """
    selected = ops.select_disruptions(events, hotspots)
    rows = selected.select(
        "GLOBALEVENTID",
        dates.yyyymmdd_to_date(F.col("SQLDATE")).alias("event_date"),
        dates.yyyymmddhhmmss_to_date(F.col("DATEADDED")).alias("arrival_date"),
        F.try_to_timestamp(F.col("DATEADDED").cast("string"), F.lit("yyyyMMddHHmmss")).alias("arrival_ts"),
        rules.event_type(F.col("EventRootCode")).alias("event_type"),
    )
    on_time = rows.filter(F.datediff("arrival_date", "event_date") <= lateness_days)
    return (
        on_time.withWatermark("arrival_ts", f"{lateness_days + 1} days")
        .dropDuplicatesWithinWatermark(["GLOBALEVENTID"])
    )


COUNT_SCHEMA = schemas.struct(("event_date", schemas.DATE), ("event_type", schemas.STRING), ("events", schemas.LONG))


def start_daily_counts(events: DataFrame, hotspots: DataFrame, sink: str, checkpoint: str, lateness_days: int = 2):
    """Each micro-batch writes the counts of its newly seen events per day and type into
    its own batch folder; the totals are the sums over batches (``daily_counts``)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("events"))
        common.write_batch_output(counts, sink, batch_id)

    return (
        counted_stream(events, hotspots, lateness_days)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    rows = common.earlier_batches(spark, sink, COUNT_SCHEMA, 1 << 62)
    return rows.groupBy("event_date", "event_type").agg(F.sum("events").cast("long").alias("events"))


def stream_conflict_staging(spark: SparkSession, root: str) -> DataFrame:
    """The staged events after streaming the whole event source once."""
    events = common.read_stream(spark, common.source_glob(root, "gdelt_events"), schemas.GDELT_EVENTS)
    hotspots = tables.hotspots(tables.country_watchlist(spark, root))
    base = workspace.new_folder(spark, "stream_conflict_staging")
    sink, checkpoint = f"{base}/sink", f"{base}/checkpoint"
    stream = staged_stream(events, hotspots, FIXED_INGESTED_AT)
    common.run_to_end(start_staging(events, hotspots, sink, checkpoint, FIXED_INGESTED_AT))
    return spark.read.schema(stream.schema).parquet(sink).select(*stream.columns)


def stream_conflict_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    events = common.read_stream(spark, common.source_glob(root, "gdelt_events"), schemas.GDELT_EVENTS)
    hotspots = tables.hotspots(tables.country_watchlist(spark, root))
    base = workspace.new_folder(spark, "stream_conflict_daily_counts")
    common.run_to_end(start_daily_counts(events, hotspots, f"{base}/sink", f"{base}/checkpoint"))
    return daily_counts(spark, f"{base}/sink")
