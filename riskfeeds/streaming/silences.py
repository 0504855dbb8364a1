"""Streaming report of disaster alerts that have vanished from their feed, so that they can be closed."""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfeeds import catalogues, schemas, workspace
from riskfeeds.functions import rules
from riskfeeds.functions.text import upper_strip_sql
from riskfeeds.operators import disasters
from riskfeeds.sources import payloads as landed
from riskfeeds.streaming import common

#: One row per response day and alert listed on it, and one with a NULL event_id for the response itself.
LISTED = ("request_key", "pipeline_date", "event_id", "alert_severity_score")
#: reported_on is the second response day after, silent says that neither lists the alert, and a settled row can't change any more.
SCHEMA = schemas.struct(
    ("request_key", schemas.STRING), ("pipeline_date", schemas.DATE), ("event_id", schemas.STRING), ("alert_severity_score", schemas.LONG),
    ("reported_on", schemas.DATE), ("silent", schemas.BOOLEAN), ("settled", schemas.BOOLEAN),
)


def listed_alerts(payloads: DataFrame) -> DataFrame:
    """The good responses of the alert feed, and the alerts with a real id that they list."""
    good, _ = landed.split_payloads(payloads.filter(F.col("feed") == "gdacs"))
    alerts = disasters.disaster_alerts(good, keys=("request_key", "pipeline_date")).filter(F.col("event_id") != catalogues.UNKNOWN)
    score = F.expr(rules.case_sql(upper_strip_sql("alert_level"), rules.ALERT_SEVERITY_SCORE)).cast("long")
    return alerts.select(*LISTED[:3], score.alias("alert_severity_score")).unionByName(
        good.select("request_key", "pipeline_date"), allowMissingColumns=True
    )


def followed(listed: DataFrame) -> DataFrame:
    """Each listing with the two response days after it, and whether the alert is missing from both.

    A silence shows in three response days in a row. Only those of which a later one is still to come
    stay in the state, so it holds a few days of each request, however long the stream runs.
    """
    daily = listed.groupBy(*LISTED[:3]).agg(F.max("alert_severity_score").alias("alert_severity_score"))
    by_day = Window.partitionBy("request_key").orderBy("pipeline_date")
    days = listed.select("request_key", "pipeline_date").distinct().withColumn("reported_on", F.lead("pipeline_date", 2).over(by_day))
    again = F.lead("pipeline_date").over(Window.partitionBy("request_key", "event_id").orderBy("pipeline_date"))
    rows = daily.withColumn("again", again).join(days, ["request_key", "pipeline_date"])
    gone = F.col("event_id").isNotNull() & F.col("reported_on").isNotNull() & (F.col("again").isNull() | (F.col("again") > F.col("reported_on")))
    return rows.select(*LISTED, "reported_on", gone.alias("silent"))


def _batch(spark: SparkSession, base: str, batch_id: int) -> DataFrame:
    if batch_id < 0:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(common.batch_folder(base, batch_id))


def start_silences(payloads: DataFrame, base: str, checkpoint: str):
    """Follows alerts through a stream of landed responses in run-day order.

    Each batch joins the unsettled rows of the batch before it and writes reports and state as one table,
    so a batch replayed after a restart neither loses nor repeats a report. A row is settled once
    a later run day has been seen than the response it waits for, because a day's responses may
    be spread over batches.
    """

    def follow(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        waiting = _batch(spark, base, batch_id - 1).filter("NOT settled").select(*LISTED)
        rows = followed(waiting.unionByName(listed_alerts(batch))).persist()
        try:
            last_day = rows.agg(F.max("pipeline_date")).first()[0]
            settled = F.coalesce(F.col("reported_on") < F.lit(last_day).cast("date"), F.lit(False))
            common.write_batch_output(rows.withColumn("settled", settled), base, batch_id)
        finally:
            rows.unpersist()

    return payloads.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def silences(spark: SparkSession, base: str) -> DataFrame:
    """Every silence so far. Those of the latest run day count as they stand after the last batch."""
    rows = common.earlier_batches(spark, base, SCHEMA, sys.maxsize)
    last = rows.agg(F.max(common.BATCH_COLUMN)).first()[0]
    found = rows.filter(F.col("silent") & (F.col("settled") | (F.col(common.BATCH_COLUMN) == F.lit(last))))
    return found.select("request_key", "event_id", F.col("pipeline_date").alias("last_seen"), "reported_on", "alert_severity_score")


def stream_silent_alerts(spark: SparkSession, root: str) -> DataFrame:
    payloads = common.read_stream(spark, common.source_glob(root, "payloads"), schemas.PAYLOADS)
    base = workspace.new_folder(spark, "stream_silent_alerts")
    common.run_to_end(start_silences(payloads, f"{base}/alerts", f"{base}/checkpoint"))
    return silences(spark, f"{base}/alerts")
