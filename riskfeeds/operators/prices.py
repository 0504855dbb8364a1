"""Commodity prices and exchange rates decoded from landed responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds import catalogues, schemas
from riskfeeds.functions import dates, numbers
from riskfeeds.sources import payloads as landed

RAW_COLUMNS = ("price_date", "series_id", "series_name", "price_value", "source", "pipeline_date")


def commodity_observations(payloads: DataFrame, feed: str = catalogues.COMMODITY_FEED) -> DataFrame:
    """One price row per ``observations`` element of good commodity responses, skipping
    the provider's missing-value marker. Observations on any date are kept."""
    parsed = landed.good_json(payloads, feed).select(
        "request_key", "pipeline_date", F.from_json("body", schemas.FRED_BODY).alias("b")
    )
    obs = parsed.select("request_key", "pipeline_date", F.explode("b.observations").alias("o"))
    return obs.filter(~F.col("o.value").eqNullSafe(catalogues.MISSING_PRICE_MARK)).select(
        "pipeline_date",
        F.col("request_key").alias("series_id"),
        dates.iso_to_date(F.col("o.date")).alias("price_date"),
        numbers.finite_double(F.col("o.value")).alias("price_value"),
        F.lit(catalogues.SOURCE_FRED).alias("source"),
    )


def fx_rates(payloads: DataFrame, feed: str = catalogues.CURRENCY_FEED) -> DataFrame:
    """One currency series row per entry of the ``rates`` object, dated with the run day
    whatever date the body states."""
    parsed = landed.good_json(payloads, feed).select(
        "pipeline_date", F.from_json("body", schemas.FX_BODY).alias("b")
    )
    rates = parsed.select("pipeline_date", F.explode("b.rates").alias("ccy", "rate"))
    return rates.select(
        F.col("pipeline_date").alias("price_date"),
        F.concat(F.lit("FX_USD_"), "ccy").alias("series_id"),
        F.concat(F.lit("usd_to_"), F.lower("ccy")).alias("series_name"),
        numbers.finite_double(F.col("rate")).alias("price_value"),
        F.lit(catalogues.SOURCE_FX).alias("source"),
        "pipeline_date",
    )


def on_run_day(df: DataFrame, date_column: str) -> DataFrame:
    """Observations dated on their response's run day; a NULL date never matches."""
    return df.filter(F.col(date_column) == F.col("pipeline_date"))


def catalogue_rows(catalogue: DataFrame, feed: str) -> DataFrame:
    return catalogue.filter(F.col("feed") == feed)


def attach_series(df: DataFrame, catalogue: DataFrame, feed: str = catalogues.COMMODITY_FEED) -> DataFrame:
    """Catalogued series only, with the catalogue's ``series_name``. The catalogue is a
    small dimension; the planner broadcasts it from its size."""
    names = catalogue_rows(catalogue, feed).select("series_id", "series_name")
    return df.join(names, "series_id", "inner").select(
        "pipeline_date", "series_id", "series_name", "price_date", "price_value", "source"
    )


def keep_tracked_currencies(fx: DataFrame, catalogue: DataFrame, feed: str = catalogues.CURRENCY_FEED) -> DataFrame:
    tracked = catalogue_rows(catalogue, feed).select("series_id")
    return fx.join(tracked, "series_id", "left_semi").select(*RAW_COLUMNS)


def union_prices(commodities: DataFrame, fx: DataFrame) -> DataFrame:
    return commodities.select(*RAW_COLUMNS).unionByName(fx.select(*RAW_COLUMNS))


def price_rows(payloads: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Run-day catalogued commodity prices stacked with tracked exchange rates."""
    commodities = attach_series(on_run_day(commodity_observations(payloads), "price_date"), catalogue)
    currencies = keep_tracked_currencies(fx_rates(payloads), catalogue)
    return union_prices(commodities, currencies)
