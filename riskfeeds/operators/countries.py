"""Country metadata and development indicators, and the tracked-country profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfeeds import catalogues, schemas
from riskfeeds.functions import numbers
from riskfeeds.sources import payloads as landed

METADATA_FEED = "countries"
INDICATOR_FEED = "worldbank"

METADATA_COLUMNS = (
    "country_code", "country_name", "population", "region", "subregion", "borders",
    "latitude", "longitude",
)
INDICATOR_COLUMNS = tuple(catalogues.INDICATORS.values())
PROFILE_COLUMNS = (*METADATA_COLUMNS, *INDICATOR_COLUMNS, "pipeline_date")

_STARTS_ARRAY = r"^\s*\["


def country_metadata(payloads: DataFrame, feed: str = METADATA_FEED) -> DataFrame:
    """One row per element of the country array, with its 0-based ``position``. Missing
    names and regions are 'Unknown', a missing population 0, missing borders ''."""
    good = landed.good_json(payloads, feed).filter(F.col("body").rlike(_STARTS_ARRAY))
    parsed = good.select("pipeline_date", F.from_json("body", schemas.COUNTRIES_BODY).alias("a"))
    rows = parsed.select("pipeline_date", F.posexplode("a").alias("position", "c"))
    c = F.col("c")
    unknown = F.lit(catalogues.UNKNOWN_NAME)
    return rows.select(
        c["cca3"].alias("country_code"),
        F.coalesce(c["name"]["common"], unknown).alias("country_name"),
        F.when(c["population"].isNull(), F.lit(0).cast("long"))
        .otherwise(numbers.whole_long(c["population"]))
        .alias("population"),
        F.coalesce(c["region"], unknown).alias("region"),
        F.coalesce(c["subregion"], unknown).alias("subregion"),
        F.coalesce(F.array_join(c["borders"], ","), F.lit("")).alias("borders"),
        numbers.finite_double(F.get(c["latlng"], 0)).alias("latitude"),
        numbers.finite_double(F.get(c["latlng"], 1)).alias("longitude"),
        F.col("position").cast("int").alias("position"),
        "pipeline_date",
    )


def country_indicators(payloads: DataFrame, feed: str = INDICATOR_FEED) -> DataFrame:
    """One (indicator, country, year, value) row per usable entry of the row list, the
    second element of the [metadata, rows] envelope. Entries with an empty code
    (aggregates) or a NULL value are dropped."""
    good = landed.good_json(payloads, feed)
    listed = good.select("request_key", "pipeline_date", F.get_json_object("body", "$[1]").alias("r"))
    listed = listed.filter(F.col("r").rlike(_STARTS_ARRAY))
    rows = listed.select(
        "request_key", "pipeline_date",
        F.posexplode(F.from_json("r", schemas.WORLDBANK_ROWS)).alias("position", "e"),
    )
    value = numbers.finite_double(F.col("e.value"))
    return rows.filter(
        F.col("e.countryiso3code").isNotNull() & (F.col("e.countryiso3code") != "") & value.isNotNull()
    ).select(
        F.col("request_key").alias("indicator"),
        F.col("e.countryiso3code").alias("country_code"),
        numbers.whole_int(F.col("e.date")).alias("year"),
        value.alias("value"),
        F.col("position").cast("int").alias("position"),
        "pipeline_date",
    )


def keep_tracked(df: DataFrame, codes: DataFrame, on: str = "country_code") -> DataFrame:
    """Rows whose code equals a tracked code exactly; a small code list is broadcast."""
    return df.join(codes.select(F.col("country_code").alias(on)), on, "left_semi")


def last_per_key(df: DataFrame, keys=("country_code", "pipeline_date"), order: str = "position") -> DataFrame:
    """For each key, the whole row with the greatest ``order`` value (never a mix of
    rows), by a partial-aggregating max over (order, row)."""
    rest = [c for c in df.columns if c not in keys and c != order]
    best = df.groupBy(*keys).agg(F.max(F.struct(F.col(order).alias("_o"), *rest)).alias("_m"))
    return best.select(*keys, *[F.col("_m")[c].alias(c) for c in rest])


def last_country_record(tracked: DataFrame) -> DataFrame:
    rows = last_per_key(tracked)
    return rows.select(*METADATA_COLUMNS, "pipeline_date")


def most_recent_indicator(indicators: DataFrame, years=catalogues.INDICATOR_YEARS) -> DataFrame:
    """Per (pipeline_date, indicator, country_code): the row of the greatest year within
    the inclusive range, and among those the greatest position."""
    low, high = years
    in_range = indicators.filter(F.col("year").between(low, high))
    best = in_range.groupBy("pipeline_date", "indicator", "country_code").agg(
        F.max(F.struct("year", "position", "value")).alias("m")
    )
    return best.select("pipeline_date", "indicator", "country_code", "m.year", "m.value")


def pivot_indicators(latest: DataFrame, indicators: dict[str, str] = catalogues.INDICATORS) -> DataFrame:
    """One row per (pipeline_date, country_code), one column per indicator. Written as
    conditional aggregates over a fixed indicator list, so no extra job discovers the
    pivot values."""
    return latest.groupBy("pipeline_date", "country_code").agg(
        *[F.max(F.when(F.col("indicator") == code, F.col("value"))).alias(name) for code, name in indicators.items()]
    )


def profile_days(payloads: DataFrame) -> DataFrame:
    """Run days that have any metadata or indicator response."""
    return payloads.filter(F.col("feed").isin(METADATA_FEED, INDICATOR_FEED)).select("pipeline_date").distinct()


def country_profiles(watchlist: DataFrame, days: DataFrame, records: DataFrame, pivoted: DataFrame) -> DataFrame:
    """Exactly one row per watchlist code and run day, with placeholders where metadata
    are missing and NULL indicators where none were landed.

    Each watchlist row expands over the run days (one value for each landed day), and the
    metadata and indicator rows join that grid on their keys.
    """
    run_days = sorted(row[0] for row in days.distinct().collect() if row[0] is not None)
    every_day = F.array(*map(F.lit, run_days)).cast("array<date>")
    grid = watchlist.select("country_code", F.explode(every_day).alias("pipeline_date"))
    joined = grid.join(records, ["country_code", "pipeline_date"], "left").join(
        pivoted, ["country_code", "pipeline_date"], "left"
    )
    unknown = F.lit(catalogues.UNKNOWN_NAME)
    return joined.select(
        "country_code",
        F.coalesce("country_name", unknown).alias("country_name"),
        F.coalesce("population", F.lit(0).cast("long")).alias("population"),
        F.coalesce("region", unknown).alias("region"),
        F.coalesce("subregion", unknown).alias("subregion"),
        F.coalesce("borders", F.lit("")).alias("borders"),
        "latitude", "longitude", *INDICATOR_COLUMNS, "pipeline_date",
    )


def country_versions(profiles: DataFrame, records: DataFrame) -> DataFrame:
    """Every state of each country, with the days between which it held (``valid_to`` excluded, NULL
    for the last).

    Only days with a metadata record count, so placeholders start no version. A missing
    indicator keeps its last known value. A value that changes and changes back gives
    three versions.
    """
    key = ["country_code", "pipeline_date"]
    by_day = Window.partitionBy("country_code").orderBy("pipeline_date")
    known = profiles.join(records.select(*key), key, "left_semi").distinct()
    for name in INDICATOR_COLUMNS:
        known = known.withColumn(name, F.last(name, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    values = [name for name in PROFILE_COLUMNS if name not in key]
    known = known.withColumn("_state", F.struct(*values))
    changed = known.withColumn("_before", F.lag("_state").over(by_day)).filter(~F.col("_state").eqNullSafe(F.col("_before")))
    return changed.select(
        "country_code", *values, F.col("pipeline_date").alias("valid_from"), F.lead("pipeline_date").over(by_day).alias("valid_to")
    )


def conflict_country_context(staged: DataFrame, versions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each disruptive event beside each tracked country that takes part in it, as that country was known on
    the event's day: the row of ``country_versions`` that held then, or NULLs before the first.

    Copies of an event count once, before the join. Versions are few (a country's changes), and at
    most one of a country holds on a day, so the join adds no rows.
    """
    event = F.struct("event_date", "event_type", "severity_level")
    sides = staged.select("event_id", event.alias("e"), F.explode(F.array("actor1_country", "actor2_country")).alias("country_code"))
    involved = keep_tracked(sides, watchlist).groupBy("event_id", "country_code").agg(F.min("e").alias("e")).select("event_id", "country_code", "e.*")
    known = versions.select(
        F.col("country_code").alias("_code"), "country_name", "population", "gdp_usd", "trade_pct_of_gdp", "valid_from", "valid_to"
    )
    held = (F.col("valid_from") <= F.col("event_date")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("event_date")))
    return involved.join(known, (F.col("country_code") == F.col("_code")) & held, "left").drop("_code", "valid_to")
