"""Conflict events: selecting disruptions, projecting the source, labelling and staging."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds import catalogues
from riskfeeds.functions import dates, rules

# Source columns that may name a hotspot: both actors and the action location.
HOTSPOT_COLUMNS = ("Actor1CountryCode", "Actor2CountryCode", "ActionGeo_CountryCode")

# Source column -> raw table column, in raw table order (event_type is added by labelling).
PROJECTION = (
    ("GLOBALEVENTID", "global_event_id"),
    ("Actor1CountryCode", "actor1_country"),
    ("Actor1Name", "actor1_name"),
    ("Actor2CountryCode", "actor2_country"),
    ("Actor2Name", "actor2_name"),
    ("EventCode", "event_code"),
    ("EventRootCode", "event_root_code"),
    ("GoldsteinScale", "goldstein_scale"),
    ("NumMentions", "num_mentions"),
    ("NumSources", "num_sources"),
    ("NumArticles", "num_articles"),
    ("AvgTone", "avg_tone"),
    ("ActionGeo_Lat", "action_lat"),
    ("ActionGeo_Long", "action_lon"),
    ("ActionGeo_CountryCode", "action_country"),
    ("ActionGeo_FullName", "action_location_name"),
    ("SOURCEURL", "source_url"),
)


def _yyyymmdd(day) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def with_hotspot_flag(events: DataFrame, hotspots: DataFrame, columns=HOTSPOT_COLUMNS) -> DataFrame:
    """Adds boolean ``_hotspot``: some listed column equals a hotspot code exactly.

    One left equi-join per column against the hotspot codes (unique), so each source
    row stays exactly once and copies stay copies. The code list is a small dimension
    and is broadcast by the planner from its file size.
    """
    flagged = events
    hits = []
    for i, column in enumerate(columns):
        key = f"_hotspot_{i}"
        codes = hotspots.select(F.col("country_code").alias(key))
        flagged = flagged.join(codes, flagged[column] == codes[key], "left")
        hits.append(F.col(key).isNotNull())
    any_hit = hits[0]
    for hit in hits[1:]:
        any_hit = any_hit | hit
    return flagged.withColumn("_hotspot", any_hit).drop(*[f"_hotspot_{i}" for i in range(len(columns))])


def select_disruptions(
    events: DataFrame,
    hotspots: DataFrame,
    start=None,
    end=None,
    root_codes: Iterable[str] = tuple(catalogues.EVENT_ROOT_TYPES),
) -> DataFrame:
    """Source rows of the disruptive root codes, dated by a real calendar day within
    [start, end] (either bound optional), that name a hotspot as actor 1, actor 2 or
    action location. Matching is on raw text; a row matching several columns appears
    once; rows keep the source columns unchanged.

    The root-code and day-range predicates are plain comparisons on source columns,
    so they reach the Parquet scan as pushed filters.
    """
    keep = F.col("EventRootCode").isin(*root_codes)
    if start is not None:
        keep = keep & (F.col("SQLDATE") >= _yyyymmdd(start))
    if end is not None:
        keep = keep & (F.col("SQLDATE") <= _yyyymmdd(end))
    candidates = events.filter(keep).filter(dates.yyyymmdd_to_date(F.col("SQLDATE")).isNotNull())
    return with_hotspot_flag(candidates, hotspots).filter("_hotspot").drop("_hotspot")


def conflict_events(events: DataFrame) -> DataFrame:
    """The source's used columns under snake-case names, with ``event_date`` parsed from
    the integer yyyymmdd day (NULL when not a real date). Values are copied unchanged."""
    cols = [F.col(src).alias(dst) for src, dst in PROJECTION]
    cols.insert(1, dates.yyyymmdd_to_date(F.col("SQLDATE")).alias("event_date"))
    return events.select(*cols)


def label_events(df: DataFrame, root_column: str = "event_root_code") -> DataFrame:
    """Adds ``event_type`` from the exact root code text."""
    return df.withColumn("event_type", rules.event_type(F.col(root_column)))
