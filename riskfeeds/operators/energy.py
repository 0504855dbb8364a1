"""Energy statistics: current and legacy API responses, fallback, newest period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfeeds import catalogues, schemas
from riskfeeds.functions import dates, numbers
from riskfeeds.sources import payloads as landed

CURRENT_FEED = "eia_v2"
LEGACY_FEED = "eia_v1"
OBSERVATION_COLUMNS = ("series_id", "period", "value", "pipeline_date")


def energy_current(payloads: DataFrame, feed: str = CURRENT_FEED) -> DataFrame:
    """One (period, value) row per ``response.data`` element, with its 0-based
    ``position``; a missing period becomes ''. NULL values are kept."""
    parsed = landed.good_json(payloads, feed).select(
        "request_key", "pipeline_date", F.from_json("body", schemas.EIA_V2_BODY).alias("b")
    )
    rows = parsed.select("request_key", "pipeline_date", F.posexplode("b.response.data").alias("position", "e"))
    return rows.select(
        F.col("request_key").alias("series_id"),
        F.coalesce(F.col("e.period"), F.lit("")).alias("period"),
        numbers.finite_double(F.col("e.value")).alias("value"),
        "pipeline_date",
        "position",
    )


def energy_legacy(payloads: DataFrame, feed: str = LEGACY_FEED) -> DataFrame:
    """One row per [period, value] pair of the first series, with its ``position``."""
    parsed = landed.good_json(payloads, feed).select(
        "request_key", "pipeline_date", F.from_json("body", schemas.EIA_V1_BODY).alias("b")
    )
    first = F.get(F.col("b.series"), 0)["data"]
    rows = parsed.select("request_key", "pipeline_date", F.posexplode(first).alias("position", "pair"))
    return rows.select(
        F.col("request_key").alias("series_id"),
        F.get(F.col("pair"), 0).alias("period"),
        numbers.finite_double(F.get(F.col("pair"), 1)).alias("value"),
        "pipeline_date",
        "position",
    )


def failed_current_keys(payloads: DataFrame, feed: str = CURRENT_FEED) -> DataFrame:
    """(series_id, pipeline_date) whose current-version answer had an error status."""
    return payloads.filter(
        (F.col("feed") == feed) & F.col("status").isNotNull() & (F.col("status") != 200)
    ).select(F.col("request_key").alias("series_id"), "pipeline_date")


def with_fallback(payloads: DataFrame, current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Current rows, plus legacy rows of the series and days whose current answer failed.
    An empty or malformed 200 answer, or no answer at all, does not fall back."""
    fallback = legacy.join(failed_current_keys(payloads), ["series_id", "pipeline_date"], "left_semi")
    cols = [*OBSERVATION_COLUMNS, "position"]
    return current.select(*cols, F.lit("v2").alias("api_version")).unionByName(
        fallback.select(*cols, F.lit("v1").alias("api_version"))
    )


def latest_observation(df: DataFrame) -> DataFrame:
    """Newest period per (series_id, pipeline_date), periods compared as text with dashes
    removed. Current-version periods count only from the run day on. Equal periods keep
    the first in response order. A NULL newest value gives no row.

    A max over a struct (period key, then earliest position) is a hash aggregate with
    map-side partial aggregation, so a hot series never gathers all its rows in one task.
    """
    key = F.regexp_replace(F.col("period"), "-", "")
    counted = df.filter(
        (F.col("api_version") == "v1")
        | ((F.col("api_version") == "v2") & (key >= dates.compact_date(F.col("pipeline_date"))))
    )
    best = counted.groupBy("series_id", "pipeline_date").agg(
        F.max(F.struct(key.alias("k"), (-F.col("position")).alias("p"), "period", "value", "api_version")).alias("m")
    )
    return best.select("series_id", "m.period", "m.value", "pipeline_date", "m.api_version").filter(
        F.col("value").isNotNull()
    )


def attach_energy_series(df: DataFrame, catalogue: DataFrame, feed: str = catalogues.ENERGY_FEED) -> DataFrame:
    series = catalogue.filter(F.col("feed") == feed).select("series_id", "series_name", "frequency")
    return df.join(series, "series_id", "inner").select(
        "series_id", "series_name", "frequency", "period", "value", "pipeline_date"
    )


def energy_rows(payloads: DataFrame, catalogue: DataFrame) -> DataFrame:
    merged = with_fallback(payloads, energy_current(payloads), energy_legacy(payloads))
    return attach_energy_series(latest_observation(merged), catalogue)


def energy_revisions(merged: DataFrame, catalogue: DataFrame, feed: str = catalogues.ENERGY_FEED) -> DataFrame:
    """How each series' figure for a period changed after its first report, from ``with_fallback`` rows.

    Periods written with and without dashes are the same; others than dates are left out. Of several
    values on one run day the largest counts, so repeated responses change nothing. A series
    listed more than once takes its smallest name.
    """
    period = F.coalesce(dates.iso_to_date(F.col("period")), dates.yyyymmdd_to_date(F.col("period")))
    series = catalogue.filter(F.col("feed") == feed).groupBy("series_id").agg(F.min("series_name").alias("series_name"))
    figures = merged.withColumn("period", period).filter(F.col("period").isNotNull() & F.col("value").isNotNull())
    daily = figures.join(series, "series_id").groupBy("series_id", "series_name", "period", "pipeline_date").agg(F.max("value").alias("value"))
    in_order = Window.partitionBy("series_id", "series_name", "period").orderBy("pipeline_date")
    report = F.struct("pipeline_date", "value")
    figure = daily.withColumn("before", F.lag("value").over(in_order)).groupBy("series_id", "series_name", "period").agg(
        F.min(report).alias("first"), F.max(report).alias("last"), F.count_if(F.col("value") != F.col("before")).alias("revisions")
    )
    change = F.try_divide(100 * (F.col("last.value") - F.col("first.value")), F.col("first.value"))
    return figure.select(
        "series_id", "series_name", "period", F.col("first.pipeline_date").alias("first_reported"), F.col("last.pipeline_date").alias("last_reported"),
        F.col("first.value").alias("first_value"), F.col("last.value").alias("last_value"), "revisions", change.alias("revision_pct"),
    )
