"""Reports over the staged tables: conflict dashboards, price and energy changes,
disaster and weather summaries, and cross-domain day summaries.

Conflict reports count distinct events: source copies of an event are identical, so
the staged rows, cut to the columns a report uses, are reduced to one per event with
``distinct`` (a hash aggregate with map-side de-duplication, no sort), and every report
then aggregates once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HIGH_WIND = ("HIGH", "EXTREME")
HEAVY_RAIN_MM = 20


def distinct_events(staged: DataFrame, *columns: str) -> DataFrame:
    """One row per event id with the given staged columns. Copies of an event are
    identical, so distinct rows are distinct events."""
    return staged.select("event_id", *columns).distinct()


def _hotspot_members(events: DataFrame, hotspots: DataFrame) -> DataFrame:
    """(event row, hotspot_code) for each hotspot among the event's two actor countries,
    once per hotspot even when both actors name it."""
    codes = F.array_distinct(F.array("actor1_country", "actor2_country"))
    member = events.withColumn("hotspot_code", F.explode(codes))
    spots = hotspots.select(F.col("country_code").alias("hotspot_code"))
    return member.join(spots, "hotspot_code", "left_semi")


def conflict_actor_pairs(staged: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Daily distinct events per directed pair of actor countries, one side a hotspot."""
    events = distinct_events(staged, "event_date", "actor1_country", "actor2_country", "goldstein_scale").filter(
        F.col("actor1_country").isNotNull() & F.col("actor2_country").isNotNull()
    )
    spots = hotspots.select("country_code")
    h1 = spots.select(F.col("country_code").alias("_h1"))
    h2 = spots.select(F.col("country_code").alias("_h2"))
    flagged = events.join(h1, events["actor1_country"] == h1["_h1"], "left").join(
        h2, events["actor2_country"] == h2["_h2"], "left"
    )
    pairs = flagged.filter(F.col("_h1").isNotNull() | F.col("_h2").isNotNull())
    return pairs.groupBy("event_date", "actor1_country", "actor2_country").agg(
        F.count(F.lit(1)).alias("events"), F.avg("goldstein_scale").alias("avg_goldstein")
    )


def hotspot_daily_conflict(staged: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Distinct events, mentions and mean impact per day, hotspot actor and event type."""
    events = distinct_events(
        staged, "event_date", "event_type", "actor1_country", "actor2_country", "num_mentions", "goldstein_scale"
    )
    members = _hotspot_members(events, hotspots)
    return members.groupBy("event_date", "hotspot_code", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("num_mentions").alias("mentions"),
        F.avg("goldstein_scale").alias("avg_goldstein"),
    )


def hotspot_rolling_7d(staged: DataFrame, hotspots: DataFrame, first_day, last_day) -> DataFrame:
    """Daily and trailing seven-day distinct events per hotspot for every day in
    [first_day, last_day], zeros included. The calendar is generated per hotspot with
    ``sequence``; the seven-day sum is a range window over each hotspot's days."""
    events = distinct_events(staged, "event_date", "actor1_country", "actor2_country")
    daily = _hotspot_members(events, hotspots).groupBy("hotspot_code", "event_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    calendar = hotspots.select(
        F.col("country_code").alias("hotspot_code"),
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"),
    )
    joined = calendar.join(
        daily.withColumnRenamed("event_date", "day"), ["hotspot_code", "day"], "left"
    ).withColumn("events_1d", F.coalesce("n", F.lit(0)).cast("long"))
    week = Window.partitionBy("hotspot_code").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return joined.select("hotspot_code", "day", "events_1d", F.sum("events_1d").over(week).alias("events_7d"))


def conflict_geo_grid(staged: DataFrame) -> DataFrame:
    """Monthly distinct events per one-degree cell, with mean tone and peak mentions."""
    located = distinct_events(
        staged.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()),
        "event_date", "latitude", "longitude", "avg_tone", "num_mentions",
    )
    return located.groupBy(
        F.trunc("event_date", "month").alias("month"),
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("avg_tone").alias("avg_tone"),
        F.max("num_mentions").alias("max_mentions"),
    )


def conflict_severity_trend(staged: DataFrame) -> DataFrame:
    """Distinct events per day and severity level, and each level's share of the day."""
    counts = distinct_events(staged, "event_date", "severity_level").groupBy("event_date", "severity_level").agg(
        F.count(F.lit(1)).alias("events")
    )
    day = Window.partitionBy("event_date")
    return counts.withColumn("share", F.col("events") / F.sum("events").over(day))


def top_conflict_locations(staged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations with the most distinct events per month; ties by name in
    code point order. The rank filter plans as a per-partition group limit."""
    located = distinct_events(staged.filter(F.col("location_name").isNotNull()), "event_date", "location_name")
    counts = located.groupBy(F.trunc("event_date", "month").alias("month"), "location_name").agg(
        F.count(F.lit(1)).alias("events")
    )
    order = Window.partitionBy("month").orderBy(F.desc("events"), F.asc("location_name"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "location_name", "events")


def country_conflict_exposure(countries: DataFrame, staged: DataFrame) -> DataFrame:
    """Distinct events naming each snapshot country as an actor, and the extreme ones."""
    events = distinct_events(staged, "actor1_country", "actor2_country", "severity_level")
    members = events.withColumn(
        "country_code", F.explode(F.array_distinct(F.array("actor1_country", "actor2_country")))
    ).filter(F.col("country_code").isNotNull())
    counts = members.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("severity_level") == "EXTREME").alias("extreme_events"),
    )
    joined = countries.join(counts, "country_code", "left")
    return joined.select(
        "country_code", "country_name", "gdp_billions_usd", "trade_vulnerability",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("extreme_events", F.lit(0)).cast("long").alias("extreme_events"),
    )


def _one_per_series_day(prices: DataFrame) -> DataFrame:
    return prices.groupBy("series_id", "price_date").agg(
        F.max("price_value").alias("price_value"),
        F.max("series_name").alias("series_name"),
        F.max("price_category").alias("price_category"),
    )


def price_daily_change(prices: DataFrame) -> DataFrame:
    """Change of each series from its previous observation, absolute and in percent."""
    reduced = _one_per_series_day(prices)
    w = Window.partitionBy("series_id").orderBy("price_date")
    prev = reduced.withColumn("prev_date", F.lag("price_date").over(w)).withColumn(
        "prev_value", F.lag("price_value").over(w)
    )
    change = F.col("price_value") - F.col("prev_value")
    return prev.select(
        "series_id", "series_name", "price_category", "price_date", "price_value", "prev_date", "prev_value",
        change.alias("change"),
        F.when(F.col("prev_value") != 0, 100 * change / F.col("prev_value")).alias("pct_change"),
    )


def price_rolling_average(prices: DataFrame) -> DataFrame:
    """Observations and mean value over the trailing seven calendar days."""
    reduced = _one_per_series_day(prices)
    week = Window.partitionBy("series_id").orderBy(F.unix_date("price_date")).rangeBetween(-6, 0)
    return reduced.select(
        "series_id", "price_date", "price_value",
        F.count("price_value").over(week).alias("obs_7d"),
        F.avg("price_value").over(week).alias("avg_7d"),
    )


def energy_weekly_change(energy: DataFrame) -> DataFrame:
    """Change of each energy series from its previous reported period. A period reported
    on several run days takes the latest run day's value, then the largest."""
    keyed = energy.withColumn("period_key", F.regexp_replace("period", "-", ""))
    reduced = keyed.groupBy("series_id", "period_key").agg(
        F.max(F.struct("pipeline_date", "metric_value")).alias("m")
    ).select("series_id", "period_key", F.col("m.metric_value").alias("metric_value"))
    w = Window.partitionBy("series_id").orderBy("period_key")
    prev = reduced.withColumn("prev_period_key", F.lag("period_key").over(w)).withColumn(
        "prev_value", F.lag("metric_value").over(w)
    )
    return prev.withColumn("change", F.col("metric_value") - F.col("prev_value"))


def latest_series_values(prices: DataFrame, energy: DataFrame) -> DataFrame:
    """The most recent observation of every price, currency and energy series."""
    price_rows = prices.select(
        "series_id", "series_name", F.lit("price").alias("kind"), F.col("price_category").alias("category"),
        F.date_format("price_date", "yyyyMMdd").alias("as_of_key"), F.col("price_value").alias("value"),
    )
    energy_rows = energy.select(
        "series_id", "series_name", F.lit("energy").alias("kind"), F.col("metric_category").alias("category"),
        F.regexp_replace("period", "-", "").alias("as_of_key"), F.col("metric_value").alias("value"),
    )
    rows = price_rows.unionByName(energy_rows)
    best = rows.groupBy("series_id").agg(
        F.max(F.struct("as_of_key", "value", "series_name", "kind", "category")).alias("m")
    )
    return best.select("series_id", "m.series_name", "m.kind", "m.category", "m.as_of_key", "m.value")


def disaster_alert_lifecycle(disasters: DataFrame) -> DataFrame:
    """First and last feed day, days seen and peak score of each alert."""
    alerts = disasters.filter((F.col("source") == "GDACS") & (F.col("event_id") != "UNKNOWN"))
    return alerts.groupBy("event_id").agg(
        F.min("pipeline_date").alias("first_seen"),
        F.max("pipeline_date").alias("last_seen"),
        F.count_distinct("pipeline_date").alias("days_seen"),
        F.max("alert_severity_score").alias("max_score"),
    )


def disaster_daily_summary(disasters: DataFrame) -> DataFrame:
    return disasters.groupBy("pipeline_date", "source", "alert_level").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("event_id").alias("alerts")
    )


def weather_extremes_monthly(weather: DataFrame) -> DataFrame:
    """Observed days, high-wind days, heavy-rain days and peak wind per region and month.
    Days are first reduced per region and date, so each count is a plain sum."""
    per_day = weather.groupBy("region_id", "observation_date").agg(
        F.max(F.col("wind_severity").isin(*HIGH_WIND).cast("int")).alias("high_wind"),
        F.max((F.col("precipitation_mm") >= HEAVY_RAIN_MM).cast("int")).alias("heavy_rain"),
        F.max("wind_max_kmh").alias("wind"),
    )
    return per_day.groupBy("region_id", F.trunc("observation_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("high_wind"), F.lit(0)).cast("long").alias("high_wind_days"),
        F.coalesce(F.sum("heavy_rain"), F.lit(0)).cast("long").alias("heavy_rain_days"),
        F.max("wind").alias("max_wind_kmh"),
    )


def daily_disruption_summary(days: DataFrame, conflicts: DataFrame, disasters: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per given day: distinct conflict events and extreme ones by event day,
    distinct red GDACS alerts and USGS rows by feed day, and regions with heavy rain
    by observation day."""
    events = distinct_events(conflicts, "event_date", "severity_level")
    conflict_counts = events.groupBy(F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("conflict_events"),
        F.count_if(F.col("severity_level") == "EXTREME").alias("extreme_conflicts"),
    )
    red = disasters.filter((F.col("source") == "GDACS") & (F.col("alert_severity_score") == 3)).groupBy(
        F.col("pipeline_date").alias("day")
    ).agg(F.count_distinct("event_id").alias("red_alerts"))
    quakes = disasters.filter(F.col("source") == "USGS").groupBy(F.col("pipeline_date").alias("day")).agg(
        F.count(F.lit(1)).alias("quakes")
    )
    rain = weather.filter(F.col("precipitation_mm") >= HEAVY_RAIN_MM).groupBy(
        F.col("observation_date").alias("day")
    ).agg(F.count_distinct("region_id").alias("heavy_rain_regions"))
    out = days.select(F.col("pipeline_date").alias("day"))
    for part in (conflict_counts, red, quakes, rain):
        out = out.join(part, "day", "left")
    metrics = ("conflict_events", "extreme_conflicts", "red_alerts", "quakes", "heavy_rain_regions")
    return out.select("day", *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in metrics])


def alert_escalations(disasters: DataFrame) -> DataFrame:
    """Feed days on which a GDACS alert's score rose above its previous feed day's, with
    the level before and after. Each alert's days are reduced to the day's highest score
    (and, among equal scores, the smallest level text) before comparing."""
    alerts = disasters.filter((F.col("source") == "GDACS") & (F.col("event_id") != "UNKNOWN"))
    daily = alerts.groupBy("event_id", "pipeline_date").agg(
        F.min(F.struct((-F.col("alert_severity_score")).alias("neg"), "alert_level")).alias("m")
    ).select("event_id", "pipeline_date", (-F.col("m.neg")).alias("score"), F.col("m.alert_level").alias("level"))
    w = Window.partitionBy("event_id").orderBy("pipeline_date")
    paired = daily.select(
        "event_id", "pipeline_date", "score", "level",
        F.lag("pipeline_date").over(w).alias("prev_date"),
        F.lag("score").over(w).alias("prev_score"),
        F.lag("level").over(w).alias("prev_level"),
    )
    return paired.filter(F.col("score") > F.col("prev_score")).select(
        "event_id", "pipeline_date", "prev_date", "prev_level", F.col("level").alias("alert_level"),
        F.col("prev_score").cast("long").alias("prev_score"), F.col("score").cast("long").alias("alert_severity_score"),
    )


def commodity_weather_exposure(weather: DataFrame) -> DataFrame:
    """Per commodity named in the region catalogue and month: watched regions observed,
    and region-days with high wind or heavy rain (at least 20 mm) in regions that list
    the commodity."""
    listed = weather.filter(F.col("commodities_affected").isNotNull()).withColumn(
        "commodity", F.explode(F.array_distinct(F.split("commodities_affected", ",")))
    ).withColumn("commodity", F.trim("commodity")).filter(F.col("commodity") != "")
    extreme = F.col("wind_severity").isin(*HIGH_WIND) | (F.col("precipitation_mm") >= HEAVY_RAIN_MM)
    days = listed.groupBy("commodity", "region_id", "observation_date").agg(F.max(extreme.cast("int")).alias("x"))
    return days.groupBy("commodity", F.trunc("observation_date", "month").alias("month")).agg(
        F.count_distinct("region_id").alias("regions"),
        F.count(F.lit(1)).alias("region_days"),
        F.coalesce(F.sum("x"), F.lit(0)).cast("long").alias("extreme_region_days"),
    )


def fx_volatility_30d(prices: DataFrame) -> DataFrame:
    """Per currency series and day: the day-over-day log return from its previous
    observation, and the population standard deviation and count of those returns over
    the trailing 30 calendar days."""
    fx = _one_per_series_day(prices.filter(F.col("price_category") == "CURRENCY"))
    w = Window.partitionBy("series_id").orderBy("price_date")
    ret = fx.withColumn("prev", F.lag("price_value").over(w)).withColumn(
        "log_return", F.when((F.col("prev") > 0) & (F.col("price_value") > 0), F.log(F.col("price_value") / F.col("prev")))
    )
    month = Window.partitionBy("series_id").orderBy(F.unix_date("price_date")).rangeBetween(-29, 0)
    return ret.select(
        "series_id", "price_date", "price_value", "log_return",
        F.count("log_return").over(month).alias("returns_30d"),
        F.stddev_pop("log_return").over(month).alias("volatility_30d"),
    )
