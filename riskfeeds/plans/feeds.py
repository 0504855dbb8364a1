"""Named queries that decode, filter and join the landed feed responses under a folder
of source tables. Each takes (spark, root) and returns a DataFrame without writing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds import workspace
from riskfeeds.operators import countries, disasters, energy, prices, weather
from riskfeeds.sources import payloads as landed
from riskfeeds.sources import tables


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return tables.payloads(spark, root)


# Rejects -------------------------------------------------------------------------------


def split_rejected_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses that are missing, failed or malformed, with the reason, written as a table."""
    _, rejected = landed.split_payloads(_payloads(spark, root))
    folder = workspace.new_folder(spark, "rejected_payloads")
    rejected.write.parquet(folder)
    return spark.read.schema(rejected.schema).parquet(folder)


# Prices --------------------------------------------------------------------------------


def commodity_observations(spark: SparkSession, root: str) -> DataFrame:
    return prices.commodity_observations(_payloads(spark, root))


def fx_rates(spark: SparkSession, root: str) -> DataFrame:
    return prices.fx_rates(_payloads(spark, root))


def run_day_prices(spark: SparkSession, root: str) -> DataFrame:
    return prices.on_run_day(prices.commodity_observations(_payloads(spark, root)), "price_date")


def attach_series_catalogue(spark: SparkSession, root: str) -> DataFrame:
    observed = prices.on_run_day(prices.commodity_observations(_payloads(spark, root)), "price_date")
    return prices.attach_series(observed, tables.series_catalogue(spark, root))


def keep_tracked_currencies(spark: SparkSession, root: str) -> DataFrame:
    return prices.keep_tracked_currencies(prices.fx_rates(_payloads(spark, root)), tables.series_catalogue(spark, root))


def union_prices(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_rows(_payloads(spark, root), tables.series_catalogue(spark, root))


# Disasters -----------------------------------------------------------------------------


def disaster_alerts(spark: SparkSession, root: str) -> DataFrame:
    return disasters.disaster_alerts(_payloads(spark, root))


def earthquakes(spark: SparkSession, root: str) -> DataFrame:
    return disasters.earthquakes(_payloads(spark, root))


def significant_quakes(spark: SparkSession, root: str) -> DataFrame:
    return disasters.significant_quakes(disasters.earthquakes(_payloads(spark, root)))


def union_disasters(spark: SparkSession, root: str) -> DataFrame:
    return disasters.disaster_rows(_payloads(spark, root))


# Weather -------------------------------------------------------------------------------


def weather_observations(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_observations(_payloads(spark, root))


def run_day_weather(spark: SparkSession, root: str) -> DataFrame:
    return prices.on_run_day(weather.weather_observations(_payloads(spark, root)), "observation_date")


def attach_region_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_rows(_payloads(spark, root), tables.region_catalogue(spark, root))


# Energy --------------------------------------------------------------------------------


def energy_current(spark: SparkSession, root: str) -> DataFrame:
    return energy.energy_current(_payloads(spark, root)).select(*energy.OBSERVATION_COLUMNS)


def energy_legacy(spark: SparkSession, root: str) -> DataFrame:
    return energy.energy_legacy(_payloads(spark, root)).select(*energy.OBSERVATION_COLUMNS)


def _energy_merged(spark: SparkSession, root: str) -> DataFrame:
    p = _payloads(spark, root)
    return energy.with_fallback(p, energy.energy_current(p), energy.energy_legacy(p))


def energy_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    return _energy_merged(spark, root).drop("position")


def latest_energy_observation(spark: SparkSession, root: str) -> DataFrame:
    return energy.latest_observation(_energy_merged(spark, root))


# Countries -----------------------------------------------------------------------------


def country_metadata(spark: SparkSession, root: str) -> DataFrame:
    return countries.country_metadata(_payloads(spark, root))


def country_indicators(spark: SparkSession, root: str) -> DataFrame:
    return countries.country_indicators(_payloads(spark, root))


def _tracked_metadata(spark: SparkSession, root: str) -> DataFrame:
    return countries.keep_tracked(
        countries.country_metadata(_payloads(spark, root)), tables.country_watchlist(spark, root)
    )


def keep_tracked_countries(spark: SparkSession, root: str) -> DataFrame:
    return _tracked_metadata(spark, root)


def last_country_record(spark: SparkSession, root: str) -> DataFrame:
    return countries.last_country_record(_tracked_metadata(spark, root))


def most_recent_indicator(spark: SparkSession, root: str) -> DataFrame:
    return countries.most_recent_indicator(countries.country_indicators(_payloads(spark, root)))


def pivot_indicators(spark: SparkSession, root: str) -> DataFrame:
    return countries.pivot_indicators(most_recent_indicator(spark, root))


def country_profile_rows(payloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Profiles of every watchlist code for every run day with a metadata or indicator response."""
    records = countries.last_country_record(countries.keep_tracked(countries.country_metadata(payloads), watchlist))
    pivoted = countries.pivot_indicators(countries.most_recent_indicator(countries.country_indicators(payloads)))
    return countries.country_profiles(watchlist, countries.profile_days(payloads), records, pivoted).select(
        *countries.PROFILE_COLUMNS
    )


def country_profiles(spark: SparkSession, root: str) -> DataFrame:
    return country_profile_rows(_payloads(spark, root), tables.country_watchlist(spark, root))


def country_history(spark: SparkSession, root: str) -> DataFrame:
    """Every past state of each tracked country, written as a table."""
    history = countries.country_versions(country_profiles(spark, root), last_country_record(spark, root))
    folder = workspace.new_folder(spark, "country_history")
    history.write.parquet(folder)
    return spark.read.schema(history.schema).parquet(folder)


def latest_metadata_day(payloads: DataFrame, watchlist: DataFrame):
    """The latest run day whose metadata response yields at least one tracked code, or None."""
    tracked = countries.keep_tracked(countries.country_metadata(payloads), watchlist)
    return tracked.agg(F.max("pipeline_date")).first()[0]
