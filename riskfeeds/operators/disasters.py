"""Disaster alerts (RSS) and earthquakes (GeoJSON) decoded from landed responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds import catalogues, schemas
from riskfeeds.functions import dates, numbers, text
from riskfeeds.sources import payloads as landed

RAW_COLUMNS = (
    "event_id", "event_type", "alert_level", "severity_value", "event_name", "description",
    "pub_date", "latitude", "longitude", "country", "source", "pipeline_date",
)


def disaster_alerts(payloads: DataFrame, feed: str = "gdacs", keys: tuple[str, ...] = ("pipeline_date",)) -> DataFrame:
    """One alert row per RSS ``item``. Each field is the trimmed text of the item's first
    direct child of that name; a missing, empty or blank child is missing and takes its
    default. A body that would be rejected as malformed yields no rows. ``keys`` are the
    columns of the response that its alerts keep."""
    parsed = landed.answered(payloads, feed).filter(landed.one_xml_element(F.col("body"))).select(
        *keys, landed.xml_parse(F.col("body")).alias("x")
    ).filter(F.col(f"x.{schemas.CORRUPT_RECORD}").isNull())
    items = parsed.select(*keys, F.explode("x.channel.item").alias("i"))

    def child(name):
        return text.blank_to_null(F.get(F.col("i")[name], 0))

    return items.select(
        F.coalesce(child("gdacs:eventid"), F.lit(catalogues.UNKNOWN)).alias("event_id"),
        F.coalesce(child("gdacs:eventtype"), F.lit(catalogues.UNKNOWN)).alias("event_type"),
        F.coalesce(child("gdacs:alertlevel"), F.lit(catalogues.DEFAULT_ALERT_LEVEL)).alias("alert_level"),
        child("gdacs:severity").alias("severity_value"),
        F.coalesce(child("title"), F.lit(catalogues.UNKNOWN_TITLE)).alias("event_name"),
        child("description").alias("description"),
        child("pubDate").alias("pub_date"),
        numbers.finite_double(child("geo:lat")).alias("latitude"),
        numbers.finite_double(child("geo:long")).alias("longitude"),
        F.coalesce(child("gdacs:country"), F.lit(catalogues.UNKNOWN)).alias("country"),
        F.lit(catalogues.SOURCE_GDACS).alias("source"),
        *keys,
    )


def earthquakes(payloads: DataFrame, feed: str = "usgs") -> DataFrame:
    """One disaster row per GeoJSON feature, with the numeric ``magnitude`` and
    ``event_time_ms`` carried alongside for the significance filter. JSON null counts
    as missing."""
    # A bare magnitude is quoted first, so that its text comes through as it was written.
    body = F.regexp_replace("body", r'"mag"\s*:\s*(-?[0-9][0-9.eE+-]*)', '"mag":"$1"')
    parsed = landed.good_json(payloads, feed).select("pipeline_date", F.from_json(body, schemas.USGS_BODY).alias("b"))
    feats = parsed.select("pipeline_date", F.explode("b.features").alias("f"))
    p = F.col("f.properties")
    coords = F.col("f.geometry.coordinates")
    time_ms = numbers.whole_long(p["time"])
    return feats.select(
        F.coalesce(F.concat(F.lit("USGS_"), p["code"]), F.lit("USGS_UNKNOWN")).alias("event_id"),
        F.lit("EARTHQUAKE").alias("event_type"),
        F.coalesce(F.upper(p["alert"]), F.lit(catalogues.DEFAULT_ALERT_LEVEL)).alias("alert_level"),
        F.coalesce(p["mag"], F.lit("0")).alias("severity_value"),
        F.concat(F.lit("Magnitude "), F.coalesce(p["mag"], F.lit("?")), F.lit(" earthquake")).alias("description"),
        F.coalesce(p["title"], F.lit(catalogues.UNKNOWN_QUAKE_TITLE)).alias("event_name"),
        F.when(time_ms != 0, dates.epoch_ms_to_iso(time_ms)).alias("pub_date"),
        numbers.finite_double(F.get(coords, 1)).alias("latitude"),
        numbers.finite_double(F.get(coords, 0)).alias("longitude"),
        F.coalesce(p["place"], F.lit(catalogues.UNKNOWN)).alias("country"),
        F.lit(catalogues.SOURCE_USGS).alias("source"),
        "pipeline_date",
        numbers.finite_double(p["mag"]).alias("magnitude"),
        time_ms.alias("event_time_ms"),
    ).select(*RAW_COLUMNS, "magnitude", "event_time_ms")


def significant_quakes(quakes: DataFrame, min_magnitude: float = catalogues.MIN_QUAKE_MAGNITUDE) -> DataFrame:
    """Quakes of at least ``min_magnitude`` whose time falls in the run day (UTC)."""
    start = dates.day_start_ms(F.col("pipeline_date"))
    return quakes.filter(
        (F.col("magnitude") >= min_magnitude)
        & (F.col("event_time_ms") >= start)
        & (F.col("event_time_ms") < start + 86_400_000)
    ).select(*RAW_COLUMNS)


def union_disasters(alerts: DataFrame, quakes: DataFrame) -> DataFrame:
    return alerts.select(*RAW_COLUMNS).unionByName(quakes.select(*RAW_COLUMNS))


def disaster_rows(payloads: DataFrame) -> DataFrame:
    return union_disasters(disaster_alerts(payloads), significant_quakes(earthquakes(payloads)))
