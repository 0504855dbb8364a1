"""Regional weather observations decoded from landed forecast responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds import schemas
from riskfeeds.functions import dates, numbers
from riskfeeds.sources import payloads as landed

# Body array -> observation column.
METRICS = (
    ("temperature_2m_max", "temp_max_c"),
    ("temperature_2m_min", "temp_min_c"),
    ("temperature_2m_mean", "temp_mean_c"),
    ("precipitation_sum", "precipitation_mm"),
    ("windspeed_10m_max", "wind_max_kmh"),
)

OBSERVATION_COLUMNS = ("region_id", "observation_date", *(c for _, c in METRICS), "pipeline_date")
RAW_COLUMNS = (
    "region_id", "region_name", "commodities_affected", "latitude", "longitude",
    "observation_date", *(c for _, c in METRICS), "pipeline_date",
)


def weather_observations(payloads: DataFrame, feed: str = "weather") -> DataFrame:
    """One row per position of ``daily.time``; each metric is the element at the same
    position, NULL when its array is missing, shorter, or null there."""
    parsed = landed.good_json(payloads, feed).select(
        "request_key", "pipeline_date", F.from_json("body", schemas.WEATHER_BODY)["daily"].alias("d")
    )
    days = parsed.select("request_key", "pipeline_date", "d", F.posexplode("d.time").alias("pos", "t"))
    return days.select(
        F.col("request_key").alias("region_id"),
        dates.iso_to_date(F.col("t")).alias("observation_date"),
        *[numbers.finite_double(F.get(F.col("d")[src], F.col("pos"))).alias(dst) for src, dst in METRICS],
        "pipeline_date",
    )


def attach_regions(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Catalogued regions only; name, commodities and coordinates come from the catalogue,
    never from the response."""
    catalogue = regions.select("region_id", "region_name", "commodities_affected", "latitude", "longitude")
    return df.join(catalogue, "region_id", "inner").select(*RAW_COLUMNS)


def weather_rows(payloads: DataFrame, regions: DataFrame) -> DataFrame:
    obs = weather_observations(payloads)
    return attach_regions(obs.filter(F.col("observation_date") == F.col("pipeline_date")), regions)
