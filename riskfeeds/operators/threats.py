"""What lies behind risks: threats near watched regions, and events around unusual price moves."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfeeds.operators.reports import HEAVY_RAIN_MM, distinct_events

EARTH_RADIUS_KM = 6371.0
UNNAMED = ("UNKNOWN", "USGS_UNKNOWN")


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two places in degrees (haversine formula)."""
    lat1, lon1, lat2, lon2 = map(F.radians, (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _axes(lat: Column, lon: Column, edge_km: float) -> list[Column]:
    lat, lon = F.radians(lat), F.radians(lon)
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * (EARTH_RADIUS_KM / edge_km)) for axis in place]


def cube(lat: Column, lon: Column, edge_km: float) -> Column:
    """The cube of space, of the given edge, that holds a place. Two places within that distance are
    in the same cube or in neighbouring ones, at the poles and the 180th meridian too."""
    return F.array(*_axes(lat, lon, edge_km))


def cubes_around(lat: Column, lon: Column, edge_km: float, reach: int = 1) -> Column:
    """The cube of a place and those up to ``reach`` cubes away."""
    x, y, z = (F.sequence(axis - reach, axis + reach) for axis in _axes(lat, lon, edge_km))
    return F.flatten(F.flatten(F.transform(x, lambda a: F.transform(y, lambda b: F.transform(z, lambda c: F.array(a, b, c))))))


def region_threats(regions: DataFrame, conflicts: DataFrame, disasters: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """Per region and day with any: distinct disruptive events and disasters within ``radius_km``, and the
    distance of the nearest. Rows without coordinates or a real id don't count.

    Regions are entered in the 27 cubes around them, so that the join is on equal cubes; only
    those pairs are measured.
    """
    kinds = [
        rows.select("event_id", F.col(day).alias("day"), "latitude", "longitude", F.lit(kind).alias("kind"))
        for kind, rows, day in (("conflict", conflicts, "event_date"), ("disaster", disasters, "pipeline_date"))
    ]
    threats = kinds[0].unionByName(kinds[1]).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.col("event_id").isin(*UNNAMED)
    ).distinct()
    threats = threats.withColumn("cube", cube(F.col("latitude"), F.col("longitude"), radius_km))
    near = regions.select("region_id", "region_name", "commodities_affected", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    cubes = cubes_around(F.col("_lat"), F.col("_lon"), radius_km)
    pairs = threats.join(near.withColumn("cube", F.explode(cubes)), "cube").withColumn(
        "km", distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    ).filter(F.col("km") <= radius_km)
    own = ["region_id", "region_name", "commodities_affected", "day"]
    each = pairs.groupBy(*own, "kind", "event_id").agg(F.min("km").alias("km"))
    return each.groupBy(*own).agg(
        F.count_if(F.col("kind") == "conflict").alias("conflict_events"),
        F.count_if(F.col("kind") == "disaster").alias("disasters"),
        F.min("km").alias("nearest_km"),
    )


def _in_week_after(day: str, first: int = 0) -> Column:
    """The seven price days whose week before them, ``first`` days back, holds ``day``."""
    return F.explode(F.sequence(F.date_add(day, first), F.date_add(day, first + 6))).alias("price_date")


def unusual_price_moves(
    changes: DataFrame, conflicts: DataFrame, disasters: DataFrame, weather: DataFrame, times: float = 2.0, least: int = 10
) -> DataFrame:
    """Price changes above ``times`` the series' usual move (the standard deviation over the 30 days
    before, of at least ``least`` changes), with what happened in the week up to the day: disruptive
    events, those of the week before it, red alerts, and regions with heavy rain.

    ``changes`` are rows of ``price_daily_change``. Signals are counted by price day, apart from
    the moves, and joined to them once.
    """
    month = Window.partitionBy("series_id").orderBy(F.unix_date("price_date")).rangeBetween(-30, -1)
    moves = changes.filter(F.col("pct_change").isNotNull()).select(
        "series_id", "series_name", "price_category", "price_date", "pct_change",
        F.stddev_pop("pct_change").over(month).alias("usual_move"), F.count("pct_change").over(month).alias("_earlier"),
    ).filter((F.col("_earlier") >= least) & (F.abs("pct_change") > times * F.col("usual_move"))).drop("_earlier")
    # Copies of an event share its day, so a week's events are the sum over its days.
    daily = distinct_events(conflicts, "event_date").groupBy("event_date").agg(F.count(F.lit(1)).alias("n"))
    fights = daily.select(_in_week_after("event_date"), "n", F.lit(0).alias("prior")).unionByName(
        daily.select(_in_week_after("event_date", 7), F.lit(0).alias("n"), F.col("n").alias("prior"))
    ).groupBy("price_date").agg(F.sum("n").alias("conflict_events"), F.sum("prior").alias("prior_conflict_events"))
    red = disasters.filter((F.col("source") == "GDACS") & (F.col("alert_severity_score") == 3) & (F.col("event_id") != "UNKNOWN"))
    red = red.select("event_id", "pipeline_date").distinct().select("event_id", _in_week_after("pipeline_date"))
    rain = weather.filter(F.col("precipitation_mm") >= HEAVY_RAIN_MM).select("region_id", "observation_date").distinct()
    rain = rain.select("region_id", _in_week_after("observation_date"))
    signals = (
        fights,
        red.groupBy("price_date").agg(F.count_distinct("event_id").alias("red_alerts")),
        rain.groupBy("price_date").agg(F.count_distinct("region_id").alias("heavy_rain_regions")),
    )
    for signal in signals:
        moves = moves.join(signal, "price_date", "left")
    counts = ("conflict_events", "prior_conflict_events", "red_alerts", "heavy_rain_regions")
    return moves.select(
        "series_id", "series_name", "price_category", "price_date", "pct_change", "usual_move",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts],
    )
