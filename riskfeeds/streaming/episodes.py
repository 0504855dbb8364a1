"""Streaming table of conflict episodes: runs of disruptive events between two countries that end in a quiet week."""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfeeds import schemas, workspace
from riskfeeds.plans.conflict import FIXED_INGESTED_AT
from riskfeeds.sources import tables
from riskfeeds.streaming import common
from riskfeeds.streaming.conflict import staged_stream

PAIR = ("country_a", "country_b")
SCHEMA = schemas.struct(
    ("country_a", schemas.STRING), ("country_b", schemas.STRING), ("start_date", schemas.DATE), ("end_date", schemas.DATE),
    ("events", schemas.LONG), ("worst_goldstein", schemas.DOUBLE),
)
COUNTED = schemas.struct(("event_id", schemas.STRING), ("event_date", schemas.DATE))


def between_countries(staged: DataFrame) -> DataFrame:
    """Events whose two actors belong to different countries, with the pair in binary order, whichever acted."""
    sides = F.col("actor1_country"), F.col("actor2_country")
    return staged.filter(sides[0] != sides[1]).select(
        "event_id", "event_date", "goldstein_scale", F.least(*sides).alias("country_a"), F.greatest(*sides).alias("country_b")
    )


def joined_episodes(parts: DataFrame, quiet_days: int = 7) -> DataFrame:
    """Episodes from parts of them: those of a pair with at most ``quiet_days`` from one to the next become one."""
    before = Window.partitionBy(*PAIR).orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*PAIR).orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, 0)
    begins = F.coalesce(F.date_diff("start_date", F.max("end_date").over(before)) > quiet_days, F.lit(True))
    numbered = parts.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(so_far))
    return numbered.groupBy(*PAIR, "episode").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
        F.sum("events").alias("events"), F.min("worst_goldstein").alias("worst_goldstein"),
    ).drop("episode")


def _episodes(spark: SparkSession, base: str, batch_id: int) -> DataFrame:
    if batch_id < 0:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(common.batch_folder(f"{base}/episodes", batch_id))


def start_episodes(staged: DataFrame, base: str, checkpoint: str):
    """Brings the episodes up to date with each batch of staged events, in whatever order they arrive.

    Each batch writes the ids that it counts, and the episodes after it, to folders of its own, and reads only
    those of earlier batches. Replaying it after a restart therefore counts nothing twice. Copies are
    looked up among the ids of the same event days only, which the files are sorted by.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        value = F.struct("event_date", *PAIR, "goldstein_scale")
        events = between_countries(batch).groupBy("event_id").agg(F.min(value).alias("e")).select("event_id", "e.*").persist()
        try:
            days = [row[0] for row in events.select("event_date").distinct().collect()]  # one value for each day
            counted = common.earlier_batches(spark, f"{base}/counted", COUNTED, batch_id).filter(F.col("event_date").isin(days))
            fresh = events.join(counted.select("event_id", "event_date"), ["event_id", "event_date"], "left_anti")
            daily = fresh.groupBy(*PAIR, F.col("event_date").alias("start_date")).agg(
                F.first("event_date").alias("end_date"), F.count(F.lit(1)).alias("events"), F.min("goldstein_scale").alias("worst_goldstein")
            )
            episodes = joined_episodes(_episodes(spark, base, batch_id - 1).unionByName(daily))
            common.write_batch_output(episodes, f"{base}/episodes", batch_id)
            ids = fresh.select(*COUNTED.fieldNames()).repartitionByRange("event_date").sortWithinPartitions("event_date")
            common.write_batch_output(ids, f"{base}/counted", batch_id)
        finally:
            events.unpersist()

    return staged.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def episodes(spark: SparkSession, base: str) -> DataFrame:
    """The episodes after the latest batch."""
    every = common.earlier_batches(spark, f"{base}/episodes", SCHEMA, sys.maxsize)
    last = every.agg(F.max(common.BATCH_COLUMN)).first()[0]
    return every.filter(F.col(common.BATCH_COLUMN) == F.lit(last)).drop(common.BATCH_COLUMN)


def conflict_episodes(spark: SparkSession, root: str) -> DataFrame:
    events = common.read_stream(spark, common.source_glob(root, "gdelt_events"), schemas.GDELT_EVENTS)
    staged = staged_stream(events, tables.hotspots(tables.country_watchlist(spark, root)), FIXED_INGESTED_AT)
    base = workspace.new_folder(spark, "conflict_episodes")
    common.run_to_end(start_episodes(staged, f"{base}/table", f"{base}/checkpoint"))
    return episodes(spark, f"{base}/table")
