"""One list of earthquakes from two feeds that may report the same quake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds import catalogues
from riskfeeds.operators.graph import written_round
from riskfeeds.operators.threats import UNNAMED, cube, cubes_around, distance_km


def reports(staged: DataFrame) -> DataFrame:
    """One row per source and event_id of staged disaster rows: first_day, and the place (latitude, longitude) of the
    earliest row that has one. Alerts of other kinds than earthquakes, and rows without a real id, are left out."""
    quake = (F.col("source") == catalogues.SOURCE_USGS) | ((F.col("source") == catalogues.SOURCE_GDACS) & (F.col("event_type") == "EQ"))
    place = F.struct("pipeline_date", "latitude", "longitude")
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (
        staged.filter(quake & ~F.col("event_id").isin(*UNNAMED))
        .groupBy("source", "event_id")
        .agg(F.min("pipeline_date").alias("first_day"), F.min(F.when(placed, place)).alias("place"))
        .select("source", "event_id", "first_day", "place.latitude", "place.longitude")
    )


def possible_matches(alerts: DataFrame, quakes: DataFrame, radius_km: float, days: int) -> DataFrame:
    """(alert_id, quake_id, km) of reports near each other in place and time. Alerts are entered in the cubes
    around them and the days near theirs, so that the join is on equal cubes and days."""
    place = lambda df, name: df.filter(F.col("latitude").isNotNull()).select(
        F.col("event_id").alias(f"{name}_id"), F.col("first_day").alias("day"), F.col("latitude").alias(f"{name}_lat"), F.col("longitude").alias(f"{name}_lon")
    )
    near = F.explode(F.sequence(F.date_sub("day", days), F.date_add("day", days)))
    wide = place(alerts, "alert").withColumn("day", near)
    wide = wide.withColumn("cube", F.explode(cubes_around(F.col("alert_lat"), F.col("alert_lon"), radius_km)))
    found = place(quakes, "quake").withColumn("cube", cube(F.col("quake_lat"), F.col("quake_lon"), radius_km)).join(wide, ["day", "cube"])
    km = distance_km(F.col("alert_lat"), F.col("alert_lon"), F.col("quake_lat"), F.col("quake_lon"))
    return found.select("alert_id", "quake_id", km.alias("km")).filter(F.col("km") <= radius_km)


def nearest_first(pairs: DataFrame) -> DataFrame:
    """The pairs that remain when they are taken from nearest to farthest (then by alert_id and quake_id) and
    each report is used once.

    A pair that comes first for both its reports is taken whatever happens elsewhere, so each round takes
    all such pairs at once and drops the others of their reports. Every round takes at least the
    nearest pair of all.
    """
    order = F.struct("km", "alert_id", "quake_id")
    left, size = written_round(pairs, F.lit(True))
    taken = None
    while size:
        best = lambda key: left.groupBy(key).agg(F.min(order).alias("best")).select("best.*")
        now, _ = written_round(best("alert_id").join(best("quake_id"), ["km", "alert_id", "quake_id"]), F.lit(True))
        taken = now if taken is None else taken.unionByName(now)
        left = left.join(now.select("alert_id"), "alert_id", "left_anti").join(now.select("quake_id"), "quake_id", "left_anti")
        left, size = written_round(left, F.lit(True))
    return pairs.limit(0) if taken is None else taken.select(*pairs.columns)


def match_reported_quakes(staged: DataFrame, radius_km: float = 100.0, days: int = 1) -> DataFrame:
    """event_id, source (BOTH, GDACS or USGS), alert_id, first_day and distance_km of every quake that either feed
    reported, once each. An alert and a quake are one if at most ``radius_km`` and ``days`` apart; where several
    could be, the nearest pairs count. Reports without a place stay alone."""
    found, _ = written_round(reports(staged), F.lit(True))
    alerts, quakes = (found.filter(F.col("source") == source) for source in (catalogues.SOURCE_GDACS, catalogues.SOURCE_USGS))
    matches = nearest_first(possible_matches(alerts, quakes, radius_km, days))
    alone = alerts.join(matches.select(F.col("alert_id").alias("event_id")), "event_id", "left_anti")
    alerted = alerts.select(F.col("event_id").alias("alert_id"), F.col("first_day").alias("alerted"))
    paired = matches.join(alerted, "alert_id").withColumnRenamed("quake_id", "event_id")
    merged = quakes.join(paired, "event_id", "left").select(
        "event_id", F.when(F.col("alert_id").isNull(), F.col("source")).otherwise("BOTH").alias("source"), "alert_id",
        F.least("first_day", "alerted").alias("first_day"), F.col("km").alias("distance_km"),
    )
    return merged.unionByName(alone.select("event_id", "source", F.col("event_id").alias("alert_id"), "first_day", F.lit(None).cast("double").alias("distance_km")))
