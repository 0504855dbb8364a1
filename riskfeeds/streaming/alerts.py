"""Streaming notification of new disaster alerts: each alert once, on its first feed day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds import schemas, workspace
from riskfeeds.operators import audit, disasters, staging
from riskfeeds.streaming import common

NEW_ALERT_SCHEMA = schemas.struct(
    ("event_id", schemas.STRING), ("first_seen", schemas.DATE), ("alert_level", schemas.STRING),
    ("alert_severity_score", schemas.LONG),
)
#: One row per alert seen so far, with the latest day it was seen and the batch that emitted it, if any.
STATE_SCHEMA = schemas.struct(
    *((field.name, field.dataType) for field in NEW_ALERT_SCHEMA), ("last_seen", schemas.DATE), ("sent_in", schemas.LONG)
)


def staged_alerts(payloads: DataFrame) -> DataFrame:
    """Stateless: staged alert rows with a real id, from a stream of landed responses."""
    rows = staging.stage_disasters(audit.stamp(disasters.disaster_alerts(payloads)))
    return rows.filter(F.col("event_id") != "UNKNOWN").select(
        "event_id", "pipeline_date", "alert_level", "alert_severity_score"
    )


def merged_sightings(sightings: DataFrame) -> DataFrame:
    """One row per alert from rows of the state's columns. An emitted row stays as it was; else the
    earliest day counts, and on that day the highest score, then the smallest level text."""
    rank = F.struct(
        F.col("sent_in").isNull().alias("waiting"), "first_seen", (-F.col("alert_severity_score")).alias("neg"), "alert_level"
    )
    best = sightings.groupBy("event_id").agg(
        F.min(rank).alias("m"), F.max("last_seen").alias("last_seen"), F.max("sent_in").alias("sent_in")
    )
    return best.select(
        "event_id", "m.first_seen", "m.alert_level", (-F.col("m.neg")).cast("long").alias("alert_severity_score"),
        "last_seen", "sent_in",
    )


def _finished(spark: SparkSession, folder: str) -> list[int]:
    """Batches whose output in ``folder`` was written to the end, in order."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{common.BATCH_COLUMN}=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(int(mark.getPath().getParent().getName().split("=")[1]) for mark in found)


def _state(spark: SparkSession, base: str, batch_id: int) -> DataFrame:
    """The state that a batch left, with the marks of a flush after it; empty before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], STATE_SCHEMA)
    kind = "flushed" if batch_id in _finished(spark, f"{base}/flushed") else "merged"
    return spark.read.schema(STATE_SCHEMA).parquet(common.batch_folder(f"{base}/{kind}", batch_id))


def _last_batch(spark: SparkSession, base: str) -> int:
    return max(_finished(spark, f"{base}/merged"), default=-1)


def start_new_alerts(payloads: DataFrame, base: str, checkpoint: str):
    """Merges each micro-batch into the state that the batch before it left, and emits the alerts
    whose first day is complete: a later feed day has been seen. The stream arrives in feed-day
    order, so a first day split over several batches is judged on all its rows. A batch
    replayed after a restart rewrites its own state only. Call ``flush_new_alerts`` when a run ends."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = batch.select(
            "event_id", F.col("pipeline_date").alias("first_seen"), "alert_level", "alert_severity_score",
            F.col("pipeline_date").alias("last_seen"), F.lit(None).cast("long").alias("sent_in"),
        )
        merged = merged_sightings(_state(spark, base, batch_id - 1).unionByName(merged_sightings(seen))).persist()
        try:
            last_day = merged.agg(F.max("last_seen")).first()[0]
            complete = F.col("sent_in").isNull() & (F.col("first_seen") < F.lit(last_day))
            state = merged.withColumn("sent_in", F.when(complete, F.lit(batch_id).cast("long")).otherwise(F.col("sent_in")))
            common.write_batch_output(state, f"{base}/merged", batch_id)
        finally:
            merged.unpersist()

    return (
        staged_alerts(payloads)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def flush_new_alerts(spark: SparkSession, base: str) -> None:
    """At the end of a run, emits the alerts still waiting for their first day to close. The marked
    state is written beside the last batch's own, so a stopped flush loses nothing, and a later
    run goes on from it and never repeats an alert."""
    last = _last_batch(spark, base)
    if last < 0 or last in _finished(spark, f"{base}/flushed"):
        return
    state = _state(spark, base, last).withColumn("sent_in", F.coalesce("sent_in", F.lit(last).cast("long")))
    common.write_batch_output(state, f"{base}/flushed", last)


def emitted_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Every alert emitted so far."""
    state = _state(spark, base, _last_batch(spark, base))
    return state.filter(F.col("sent_in").isNotNull()).select(*NEW_ALERT_SCHEMA.fieldNames())


def stream_new_alerts(spark: SparkSession, root: str) -> DataFrame:
    payloads = common.read_stream(spark, common.source_glob(root, "payloads"), schemas.PAYLOADS)
    base = workspace.new_folder(spark, "stream_new_alerts")
    common.run_to_end(start_new_alerts(payloads, f"{base}/state", f"{base}/checkpoint"))
    flush_new_alerts(spark, f"{base}/state")
    return emitted_alerts(spark, f"{base}/state")
