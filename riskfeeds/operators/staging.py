"""The six staging transforms: each is one filter and one select list over a raw table.

They are written once, as SQL expressions, so that the same definition serves as a
DataFrame function and as the text of a SQL view. A SQL view over a table folder is
resolved when it is queried, so rows appended after publishing are visible.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds.functions import rules
from riskfeeds.functions.text import title_case_sql, upper_strip_sql


@dataclass(frozen=True)
class Stage:
    raw_table: str
    where: str
    select: tuple[str, ...]

    def apply(self, raw: DataFrame) -> DataFrame:
        return raw.filter(F.expr(self.where)).selectExpr(*self.select)

    def sql(self, source: str) -> str:
        return f"SELECT {', '.join(self.select)} FROM {source} WHERE {self.where}"


STAGES = {
    "stg_conflict_events": Stage(
        "raw_gdelt_events",
        "event_date IS NOT NULL AND event_type IS NOT NULL",
        (
            "CAST(global_event_id AS STRING) AS event_id",
            "event_date", "event_code", "event_root_code", "event_type",
            f"{upper_strip_sql('actor1_country')} AS actor1_country",
            f"{title_case_sql('actor1_name')} AS actor1_name",
            f"{upper_strip_sql('actor2_country')} AS actor2_country",
            f"{title_case_sql('actor2_name')} AS actor2_name",
            "goldstein_scale",
            "abs(goldstein_scale) AS severity_abs",
            f"{rules.case_sql('goldstein_scale', rules.SEVERITY_LEVEL)} AS severity_level",
            "num_mentions", "num_sources", "num_articles", "avg_tone",
            "action_lat AS latitude", "action_lon AS longitude",
            f"{upper_strip_sql('action_country')} AS country_code",
            "action_location_name AS location_name",
            "source_url", "ingested_at", "pipeline_date",
        ),
    ),
    "stg_commodity_prices": Stage(
        "raw_commodity_prices",
        "price_value IS NOT NULL AND price_date IS NOT NULL",
        (
            "price_date", "series_id", "series_name", "price_value", "source AS data_source",
            f"{rules.case_sql('series_name', rules.PRICE_CATEGORY)} AS price_category",
            f"{rules.case_sql('source', rules.PRICE_TYPE)} AS price_type",
            "ingested_at", "pipeline_date",
        ),
    ),
    "stg_disaster_events": Stage(
        "raw_disaster_events",
        "event_id IS NOT NULL",
        (
            "event_id",
            f"{upper_strip_sql('event_type')} AS event_type",
            f"{upper_strip_sql('alert_level')} AS alert_level",
            f"CAST({rules.case_sql(upper_strip_sql('alert_level'), rules.ALERT_SEVERITY_SCORE)} AS BIGINT)"
            " AS alert_severity_score",
            "severity_value", "event_name", "description", "pub_date", "latitude", "longitude",
            "country", "source", "ingested_at", "pipeline_date",
        ),
    ),
    "stg_weather_data": Stage(
        "raw_weather_data",
        "observation_date IS NOT NULL",
        (
            "region_id", "region_name", "commodities_affected", "latitude", "longitude",
            "observation_date", "temp_max_c", "temp_min_c", "temp_mean_c",
            "temp_max_c - temp_min_c AS temp_range_c",
            "precipitation_mm",
            f"{rules.case_sql('precipitation_mm', rules.PRECIPITATION_LEVEL)} AS precipitation_level",
            "wind_max_kmh",
            f"{rules.case_sql('wind_max_kmh', rules.WIND_SEVERITY)} AS wind_severity",
            "ingested_at", "pipeline_date",
        ),
    ),
    "stg_energy_data": Stage(
        "raw_energy_data",
        "value IS NOT NULL",
        (
            "series_id", "series_name", "frequency", "period", "value AS metric_value",
            f"{rules.case_sql('series_name', rules.METRIC_CATEGORY)} AS metric_category",
            "ingested_at", "pipeline_date",
        ),
    ),
    "stg_country_reference": Stage(
        "raw_country_reference",
        "country_code IS NOT NULL",
        (
            "country_code", "country_name", "population", "region", "subregion", "borders",
            "latitude", "longitude", "gdp_usd",
            "round(gdp_usd / 1e9, 2) AS gdp_billions_usd",
            "trade_pct_of_gdp", "imports_pct_of_gdp",
            f"{rules.case_sql('trade_pct_of_gdp', rules.TRADE_VULNERABILITY)} AS trade_vulnerability",
            "ingested_at", "pipeline_date",
        ),
    ),
}


def stage(raw: DataFrame, view: str) -> DataFrame:
    return STAGES[view].apply(raw)


def stage_conflicts(raw: DataFrame) -> DataFrame:
    """Rows with a date and a type; codes upper-cased after trimming; actor names
    title-cased by runs; severity graded from the impact score."""
    return stage(raw, "stg_conflict_events")


def stage_prices(raw: DataFrame) -> DataFrame:
    """Rows with a value and a date, classified by series name and by source."""
    return stage(raw, "stg_commodity_prices")


def stage_disasters(raw: DataFrame) -> DataFrame:
    """Rows with an id; type and level trimmed and upper-cased; level scored."""
    return stage(raw, "stg_disaster_events")


def stage_weather(raw: DataFrame) -> DataFrame:
    """Rows with a date, with the temperature range and rainfall and wind grades."""
    return stage(raw, "stg_weather_data")


def stage_energy(raw: DataFrame) -> DataFrame:
    """Rows with a value, classified by series name."""
    return stage(raw, "stg_energy_data")


def stage_countries(raw: DataFrame) -> DataFrame:
    """Rows with a code; GDP in billions (two decimals, halves away from zero) and the
    trade vulnerability grade."""
    return stage(raw, "stg_country_reference")
