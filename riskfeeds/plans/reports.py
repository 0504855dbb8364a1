"""Named report queries over a folder of source tables. Each takes (spark, root),
stages what it needs from the load batches, and returns a DataFrame."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.operators import asof, countries, energy, graph, hot_zones, impact, quakes, quality, reports, sketches, threats
from riskfeeds.operators import conflict as conflict_ops
from riskfeeds.plans import conflict, warehouse
from riskfeeds.plans.feeds import country_history, energy_with_fallback, latest_metadata_day
from riskfeeds.sources import tables


def _hotspots(spark: SparkSession, root: str) -> DataFrame:
    return tables.hotspots(tables.country_watchlist(spark, root))


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return conflict.staged_conflicts(spark, root)


# Conflict dashboards -------------------------------------------------------------------


def conflict_actor_pairs(spark: SparkSession, root: str) -> DataFrame:
    return reports.conflict_actor_pairs(_staged(spark, root), _hotspots(spark, root))


def hotspot_daily_conflict(spark: SparkSession, root: str) -> DataFrame:
    return reports.hotspot_daily_conflict(_staged(spark, root), _hotspots(spark, root))


def hotspot_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    staged = _staged(spark, root)
    first_day, last_day = staged.agg(F.min("event_date"), F.max("event_date")).first()
    if first_day is None:
        # No events: the calendar is empty, so every hotspot has no days.
        hotspots = _hotspots(spark, root).filter(F.lit(False))
        first_day = last_day = datetime.date(1970, 1, 1)
        return reports.hotspot_rolling_7d(staged, hotspots, first_day, last_day)
    return reports.hotspot_rolling_7d(staged, _hotspots(spark, root), first_day, last_day)


def conflict_geo_grid(spark: SparkSession, root: str) -> DataFrame:
    return reports.conflict_geo_grid(_staged(spark, root))


def conflict_severity_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.conflict_severity_trend(_staged(spark, root))


def top_conflict_locations(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_conflict_locations(_staged(spark, root))


def country_conflict_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_conflict_exposure(warehouse.stage_country_reference(spark, root), _staged(spark, root))


def approx_distinct_actors(spark: SparkSession, root: str) -> DataFrame:
    return sketches.distinct_actors_per_day(_staged(spark, root))


def approx_goldstein_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.goldstein_quantiles(_staged(spark, root))


def approx_top_source_hosts(spark: SparkSession, root: str) -> DataFrame:
    return sketches.top_hosts(tables.gdelt_events(spark, root))


def conflict_price_impact(spark: SparkSession, root: str) -> DataFrame:
    return impact.conflict_price_impact(
        _staged(spark, root), _hotspots(spark, root), warehouse.stage_commodity_prices(spark, root)
    )


# Prices, energy, disasters, weather ----------------------------------------------------


def price_daily_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_daily_change(warehouse.stage_commodity_prices(spark, root))


def price_rolling_average(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_rolling_average(warehouse.stage_commodity_prices(spark, root))


def energy_weekly_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.energy_weekly_change(warehouse.stage_energy_data(spark, root))


def latest_series_values(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_series_values(
        warehouse.stage_commodity_prices(spark, root), warehouse.stage_energy_data(spark, root)
    )


def disaster_alert_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return reports.disaster_alert_lifecycle(warehouse.stage_disaster_events(spark, root))


def disaster_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.disaster_daily_summary(warehouse.stage_disaster_events(spark, root))


def weather_extremes_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.weather_extremes_monthly(warehouse.stage_weather_data(spark, root))


def daily_disruption_summary(spark: SparkSession, root: str) -> DataFrame:
    days = tables.payloads(spark, root).select("pipeline_date").distinct()
    return reports.daily_disruption_summary(
        days, _staged(spark, root), warehouse.stage_disaster_events(spark, root),
        warehouse.stage_weather_data(spark, root),
    )


# Quality -------------------------------------------------------------------------------


def conflict_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_events(tables.gdelt_events(spark, root))


def feed_health_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.feed_health(tables.payloads(spark, root))


def conflict_days_to_rerun(spark: SparkSession, root: str) -> DataFrame:
    disruptions = conflict_ops.select_disruptions(tables.gdelt_events(spark, root), _hotspots(spark, root))
    return quality.late_event_days(disruptions)


def responses_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    return quality.response_gaps(
        tables.payloads(spark, root), tables.series_catalogue(spark, root), tables.region_catalogue(spark, root)
    )


# Border graph --------------------------------------------------------------------------


def _border_graph(spark: SparkSession, root: str):
    payloads = tables.payloads(spark, root).filter(F.col("feed") == "countries")
    watchlist = tables.country_watchlist(spark, root)
    day = latest_metadata_day(payloads, watchlist)
    metadata = countries.country_metadata(payloads.filter(F.col("pipeline_date") == F.lit(day)))
    records = countries.last_per_key(metadata.filter(F.col("country_code").isNotNull()))
    return graph.border_edges(records)


def border_components(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _border_graph(spark, root)
    return graph.connected_components(nodes, edges).withColumnRenamed("node", "country_code")


def hotspot_border_distance(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _border_graph(spark, root)
    return graph.hops_to_hotspots(nodes, edges, _hotspots(spark, root))


# Added reports -------------------------------------------------------------------------


def alert_escalations(spark: SparkSession, root: str) -> DataFrame:
    return reports.alert_escalations(warehouse.stage_disaster_events(spark, root))


def commodity_weather_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.commodity_weather_exposure(warehouse.stage_weather_data(spark, root))


def fx_volatility_30d(spark: SparkSession, root: str) -> DataFrame:
    return reports.fx_volatility_30d(warehouse.stage_commodity_prices(spark, root))


def region_threats(spark: SparkSession, root: str) -> DataFrame:
    return threats.region_threats(
        tables.region_catalogue(spark, root), _staged(spark, root), warehouse.stage_disaster_events(spark, root)
    )


def unusual_price_moves(spark: SparkSession, root: str) -> DataFrame:
    return threats.unusual_price_moves(
        price_daily_change(spark, root), _staged(spark, root), warehouse.stage_disaster_events(spark, root),
        warehouse.stage_weather_data(spark, root),
    )


def match_reported_quakes(spark: SparkSession, root: str) -> DataFrame:
    return quakes.match_reported_quakes(warehouse.stage_disaster_events(spark, root))


def supply_threat_prices(spark: SparkSession, root: str) -> DataFrame:
    return asof.supply_threat_prices(region_threats(spark, root), price_daily_change(spark, root))


def conflict_hot_zones(spark: SparkSession, root: str) -> DataFrame:
    return hot_zones.hot_zones(_staged(spark, root))


def energy_revisions(spark: SparkSession, root: str) -> DataFrame:
    return energy.energy_revisions(energy_with_fallback(spark, root), tables.series_catalogue(spark, root))


def conflict_country_context(spark: SparkSession, root: str) -> DataFrame:
    return countries.conflict_country_context(
        _staged(spark, root), country_history(spark, root), tables.country_watchlist(spark, root)
    )
