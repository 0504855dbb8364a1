"""Places where events crowd together, wherever borders and grid lines run: density clustering by month.

Comparing all events near each other would grow with the square of a busy city's events. Events are
therefore counted in cells of a quarter of the radius. Whole cells are then surely near each other,
surely apart, or neither, and only events of the last kind are compared one by one.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds.operators.graph import connected_components, written_round
from riskfeeds.operators.threats import EARTH_RADIUS_KM, cube, distance_km

#: Cells divide the radius, and finer cells the coarser ones, by this number.
PARTS = 4
#: How often cells are divided before the events of two groups are compared one by one.
DIVISIONS = 3


def _span(a: str, b: str, more: int) -> Column:
    """Squared distance of two cells, in edges: the largest between their places (``more`` = 1), or the smallest (-1)."""
    sides = [F.greatest(F.abs(F.get(F.col(a), F.lit(k)) - F.get(F.col(b), F.lit(k))) + more, F.lit(0)) for k in range(3)]
    return sides[0] * sides[0] + sides[1] * sides[1] + sides[2] * sides[2]


def _classified(pairs: DataFrame, a: str, b: str, edge_km: float, radius_km: float) -> DataFrame:
    """Pairs of cells that may hold near places, with ``sure``: whether all their places are near."""
    straight = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM)) / edge_km
    possible = pairs.filter(_span(a, b, -1) <= straight**2 * (1 + 1e-9))
    return possible.withColumn("sure", _span(a, b, 1) <= straight**2 * (1 - 1e-9))


def _near_cells(cells: DataFrame, radius_km: float) -> DataFrame:
    """(month, cell, other, n, sure) of cells that may hold near events, each with itself too; n counts the other's."""
    block = F.transform("cell", lambda axis: F.floor(axis / PARTS))
    around = F.array(*(F.array(*(F.lit(v) for v in (x, y, z))) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)))
    wide = cells.select("month", "cell", block.alias("own"), F.explode(around).alias("step"))
    wide = wide.select("month", "cell", F.zip_with("own", "step", lambda a, b: a + b).alias("block"))
    others = cells.select("month", F.col("cell").alias("other"), "n", block.alias("block"))
    return _classified(wide.join(others, ["month", "block"]).drop("block"), "cell", "other", radius_km / PARTS, radius_km)


def _near_events(some: DataFrame, near: DataFrame, events: DataFrame, radius_km: float) -> DataFrame:
    """(event_id, other_id, other, km) of ``some`` events and all ``events`` near them."""
    others = events.select("month", F.col("cell").alias("other"), F.col("event_id").alias("other_id"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    pairs = some.join(near.select("month", "cell", "other"), ["month", "cell"]).join(others, ["month", "other"])
    km = distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    return pairs.select("event_id", "month", "other_id", "other", km.alias("km")).filter(F.col("km") <= radius_km)


def _links_between(unsure: DataFrame, dense: DataFrame, radius_km: float) -> DataFrame:
    """(src, dst) of those ``unsure`` pairs of groups (month, cell, other, src, dst) that hold dense events near
    each other. Cells are divided again and again; a pair is settled by the first parts that are surely near."""
    links, edge = None, radius_km / PARTS
    keys = ["month", "cell", "other"]
    place = lambda size: cube(F.col("latitude"), F.col("longitude"), size)
    for _ in range(DIVISIONS):
        parts = dense.select("month", place(edge).alias("cell"), place(edge / PARTS).alias("part")).distinct()
        others = parts.select("month", F.col("cell").alias("other"), F.col("part").alias("other_part"))
        edge /= PARTS
        pairs = written_round(_classified(unsure.join(parts, keys[:2]).join(others, ["month", "other"]), "part", "other_part", edge, radius_km))
        found = pairs.filter("sure").select("src", "dst").distinct()
        links = found if links is None else links.unionByName(found)
        unsure = pairs.join(found, ["src", "dst"], "left_anti").select("month", F.col("part").alias("cell"), F.col("other_part").alias("other"), "src", "dst")
    places = dense.select("month", place(edge).alias("cell"), "latitude", "longitude").distinct()
    others = places.select("month", F.col("cell").alias("other"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    km = distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    last = unsure.join(places, keys[:2]).join(others, ["month", "other"]).filter(km <= radius_km)
    return links.unionByName(last.select("src", "dst").distinct())


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def hot_zones(staged: DataFrame, radius_km: float = 100.0, least: int = 4) -> DataFrame:
    """One row per month and zone: its events, the dense ones among them, and its most frequent location name.

    An event is dense if at least ``least`` events of its month, itself included, are within ``radius_km``.
    Dense events near each other share a zone, which is named for the smallest of their ids. Any other event
    belongs to its nearest dense event, if that is near. Copies count once; events without a place don't count.
    """
    row = F.struct(F.trunc("event_date", "month").alias("month"), "latitude", "longitude", "location_name")
    placed = staged.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    events = placed.groupBy(F.col("event_id").cast("long").alias("event_id")).agg(F.min(row).alias("e")).select("event_id", "e.*")
    events = written_round(events.withColumn("cell", cube(F.col("latitude"), F.col("longitude"), radius_km / PARTS)))
    own = ["month", "cell"]
    near = written_round(_near_cells(events.groupBy(*own).agg(F.count(F.lit(1)).alias("n")), radius_km))

    # Events of busy cells are dense without a comparison; the other cells hold fewer than ``least`` events each.
    busy = near.filter("sure").groupBy(*own).agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select(*own)
    thin = written_round(events.join(busy, own, "left_anti"))
    counted = _near_events(thin, near, events, radius_km).groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
    found = counted.filter(F.col("n") >= least).select("event_id")
    dense = written_round(events.join(busy, own, "left_semi").unionByName(thin.join(found, "event_id", "left_semi")))

    # The dense events of a cell are near each other: a group, named for its smallest id.
    groups = written_round(dense.groupBy(*own).agg(F.min("event_id").alias("node")))
    ends = near.join(groups.withColumnRenamed("node", "src"), own).join(
        groups.select("month", F.col("cell").alias("other"), F.col("node").alias("dst")), ["month", "other"]
    ).filter(F.col("src") < F.col("dst"))
    zones = connected_components(groups.select("node"), _both_ways(ends.filter("sure").select("src", "dst")))
    zones = written_round(zones.select("node", F.col("component_id").alias("zone")))
    zone_of = lambda name, zone: zones.select(F.col("node").alias(name), F.col("zone").alias(zone))
    apart = ends.filter("NOT sure").join(zone_of("src", "a"), "src").join(zone_of("dst", "b"), "dst").filter(F.col("a") != F.col("b"))
    unsure = apart.select("month", "cell", "other", F.col("a").alias("src"), F.col("b").alias("dst"))
    links, more = written_round(_links_between(unsure, dense, radius_km), F.lit(True))
    if more:
        merged = connected_components(zones.select(F.col("zone").alias("node")).distinct(), _both_ways(links))
        zones = zones.join(merged.select(F.col("node").alias("zone"), "component_id"), "zone").select("node", F.col("component_id").alias("zone"))
    zone_of_cell = written_round(groups.join(zones, "node").select(*own, "zone"))

    rest = thin.join(dense.select("event_id"), "event_id", "left_anti")
    nearest = _near_events(rest, near, dense, radius_km).groupBy("event_id", "month").agg(F.min(F.struct("km", "other_id", "other")).alias("to"))
    joined = nearest.select("event_id", "month", F.col("to.other").alias("cell")).join(zone_of_cell, own)
    members = dense.join(zone_of_cell, own).select("month", "zone", "location_name", F.lit(1).alias("dense")).unionByName(
        rest.select("event_id", "location_name").join(joined, "event_id").select("month", "zone", "location_name", F.lit(0).alias("dense"))
    )
    named = members.groupBy("month", "zone", "location_name").agg(F.count(F.lit(1)).alias("n"), F.sum("dense").alias("dense"))
    most = F.min(F.when(F.col("location_name").isNotNull(), F.struct((-F.col("n")).alias("least"), "location_name")))
    return named.groupBy("month", F.col("zone").cast("string").alias("zone_id")).agg(
        F.sum("n").alias("events"), F.sum("dense").alias("dense_events"), most["location_name"].alias("main_location")
    )
