"""Streaming price load: decode price and currency responses as they land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds import schemas, workspace
from riskfeeds.operators import audit, prices
from riskfeeds.plans.conflict import FIXED_INGESTED_AT
from riskfeeds.sources import payloads as landed
from riskfeeds.sources import tables
from riskfeeds.streaming import common

PRICE_FEEDS = ("fred", "fx")


def start_price_load(payloads: DataFrame, catalogue: DataFrame, table: str, rejects: str, checkpoint: str,
                     ingested_at=None) -> list:
    """Two queries over the same landing stream: decoded rows appended to the raw price
    table (partitioned by ``pipeline_date``) and rejected responses appended to the
    quarantine (partitioned by feed and day). Both are Parquet file sinks, whose commit
    logs make restarts neither lose nor repeat a response's rows."""
    feed_rows = payloads.filter(F.col("feed").isin(*PRICE_FEEDS))
    rows = audit.conform(audit.stamp(prices.price_rows(feed_rows, catalogue), ingested_at), schemas.RAW_COMMODITY_PRICES)
    rejected = landed.with_reason(feed_rows).filter(F.col("reason").isNotNull())
    load = (
        rows.writeStream.format("parquet").partitionBy("pipeline_date")
        .option("path", table).option("checkpointLocation", f"{checkpoint}/prices")
        .trigger(availableNow=True).start()
    )
    quarantine = (
        rejected.writeStream.format("parquet").partitionBy("feed", "pipeline_date")
        .option("path", rejects).option("checkpointLocation", f"{checkpoint}/rejects")
        .trigger(availableNow=True).start()
    )
    return [load, quarantine]


def stream_landed_prices(spark: SparkSession, root: str) -> DataFrame:
    payloads = common.read_stream(spark, common.source_glob(root, "payloads"), schemas.PAYLOADS)
    catalogue = tables.series_catalogue(spark, root)
    base = workspace.new_folder(spark, "stream_landed_prices")
    for query in start_price_load(payloads, catalogue, f"{base}/raw_commodity_prices", f"{base}/rejected_payloads",
                                  f"{base}/checkpoint", FIXED_INGESTED_AT):
        common.run_to_end(query)
    return spark.read.schema(schemas.RAW_COMMODITY_PRICES).parquet(f"{base}/raw_commodity_prices")
