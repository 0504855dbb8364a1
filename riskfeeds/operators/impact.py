"""How hotspot conflict intensity moves oil, gas and currency series in the following days.

Daily intensity is the number of distinct disruptive events with a hotspot actor.
For each series and horizon of h calendar days, the forward return is the relative change from
the day's value to the last value within the h days after it. Only days between the first and
last event day count; those without events have intensity zero. Per series
and horizon the job reports the correlation of intensity with forward return, the
regression slope (return per extra event), and the mean forward return on high-intensity
days (intensity at least one standard deviation above its mean) against other days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfeeds.operators.reports import _hotspot_members, distinct_events

CATEGORIES = ("OIL", "GAS", "CURRENCY")
HORIZONS = (1, 2, 3, 5)


def daily_intensity(staged_conflicts: DataFrame, hotspots: DataFrame) -> DataFrame:
    """(day, events): distinct disruptive events per day naming a hotspot as an actor."""
    events = distinct_events(staged_conflicts, "event_date", "actor1_country", "actor2_country")
    members = _hotspot_members(events, hotspots).select("event_id", "event_date").distinct()
    return members.groupBy(F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("events")
    )


def forward_returns(prices: DataFrame, horizons=HORIZONS, categories=CATEGORIES) -> DataFrame:
    """(series_id, series_name, price_category, day, horizon_days, fwd_return)."""
    kept = prices.filter(F.col("price_category").isin(*categories))
    reduced = kept.groupBy("series_id", "price_date").agg(
        F.max("price_value").alias("v"), F.max("series_name").alias("series_name"),
        F.max("price_category").alias("price_category"),
    )
    day_number = F.datediff("price_date", F.lit("1970-01-01"))
    w = Window.partitionBy("series_id").orderBy(day_number)
    ahead = reduced.select(
        "series_id", "series_name", "price_category", "price_date", "v",
        *[F.last("v").over(w.rangeBetween(1, h)).alias(f"later_{h}") for h in horizons],
    )
    leads = [F.struct(F.lit(h).alias("h"), F.col(f"later_{h}").alias("later")) for h in horizons]
    stacked = ahead.select(
        "series_id", "series_name", "price_category", F.col("price_date").alias("day"), "v",
        F.explode(F.array(*leads)).alias("x"),
    )
    return stacked.filter(F.col("x.later").isNotNull() & (F.col("v") != 0)).select(
        "series_id", "series_name", "price_category", "day",
        F.col("x.h").alias("horizon_days"),
        (F.col("x.later") / F.col("v") - 1).alias("fwd_return"),
    )


def conflict_price_impact(staged_conflicts: DataFrame, hotspots: DataFrame, prices: DataFrame) -> DataFrame:
    intensity = daily_intensity(staged_conflicts, hotspots)
    returns = forward_returns(prices)
    covered = staged_conflicts.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    calendar = covered.filter("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    intensity = calendar.join(intensity, "day", "left").select("day", F.coalesce("events", F.lit(0)).alias("events"))
    joined = returns.join(intensity, "day")
    # The threshold is two scalars over the daily intensity series.
    mu, sd = intensity.agg(F.avg("events"), F.stddev_pop("events")).first()
    high = F.col("events") >= F.lit((mu or 0.0) + (sd or 0.0))
    return joined.groupBy("series_id", "series_name", "price_category", "horizon_days").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.corr("events", "fwd_return").alias("corr_intensity"),
        F.regr_slope("fwd_return", "events").alias("beta_per_event"),
        F.avg(F.when(high, F.col("fwd_return"))).alias("mean_return_high_days"),
        F.avg(F.when(~high, F.col("fwd_return"))).alias("mean_return_other_days"),
        F.count_if(high).alias("high_days"),
    ).select(
        "series_id", "series_name", "price_category", F.col("horizon_days").cast("int").alias("horizon_days"),
        "n_obs", "corr_intensity", "beta_per_event", "mean_return_high_days", "mean_return_other_days", "high_days",
    )
