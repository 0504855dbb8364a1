"""Declared schemas: source tables, raw tables and the parse schemas of each feed body.

Nothing is inferred. Numbers inside response bodies are parsed as strings and cast
afterwards, because providers send them bare, quoted or as null.
"""

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
INT = T.IntegerType()
TIMESTAMP = T.TimestampType()
BOOLEAN = T.BooleanType()
BINARY = T.BinaryType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Conflict event source, as the public event database exports it.
GDELT_EVENTS = struct(
    ("GLOBALEVENTID", LONG),
    ("SQLDATE", LONG),
    ("DATEADDED", LONG),
    ("Actor1CountryCode", STRING),
    ("Actor1Name", STRING),
    ("Actor2CountryCode", STRING),
    ("Actor2Name", STRING),
    ("EventCode", STRING),
    ("EventRootCode", STRING),
    ("GoldsteinScale", DOUBLE),
    ("NumMentions", LONG),
    ("NumSources", LONG),
    ("NumArticles", LONG),
    ("AvgTone", DOUBLE),
    ("ActionGeo_Lat", DOUBLE),
    ("ActionGeo_Long", DOUBLE),
    ("ActionGeo_CountryCode", STRING),
    ("ActionGeo_FullName", STRING),
    ("SOURCEURL", STRING),
)

# One row per landed HTTP response.
PAYLOADS = struct(
    ("feed", STRING),
    ("request_key", STRING),
    ("pipeline_date", DATE),
    ("status", INT),
    ("body", STRING),
)

SERIES_CATALOGUE = struct(
    ("series_id", STRING),
    ("series_name", STRING),
    ("feed", STRING),
    ("frequency", STRING),
    ("unit", STRING),
)

REGION_CATALOGUE = struct(
    ("region_id", STRING),
    ("region_name", STRING),
    ("latitude", DOUBLE),
    ("longitude", DOUBLE),
    ("commodities_affected", STRING),
)

COUNTRY_WATCHLIST = struct(
    ("country_code", STRING),
    ("is_hotspot", BOOLEAN),
)

SOURCE_TABLES = {
    "gdelt_events": GDELT_EVENTS,
    "payloads": PAYLOADS,
    "series_catalogue": SERIES_CATALOGUE,
    "region_catalogue": REGION_CATALOGUE,
    "country_watchlist": COUNTRY_WATCHLIST,
}

AUDIT = (("ingested_at", TIMESTAMP), ("pipeline_date", DATE))

RAW_GDELT_EVENTS = struct(
    ("global_event_id", LONG),
    ("event_date", DATE),
    ("actor1_country", STRING),
    ("actor1_name", STRING),
    ("actor2_country", STRING),
    ("actor2_name", STRING),
    ("event_code", STRING),
    ("event_root_code", STRING),
    ("event_type", STRING),
    ("goldstein_scale", DOUBLE),
    ("num_mentions", LONG),
    ("num_sources", LONG),
    ("num_articles", LONG),
    ("avg_tone", DOUBLE),
    ("action_lat", DOUBLE),
    ("action_lon", DOUBLE),
    ("action_country", STRING),
    ("action_location_name", STRING),
    ("source_url", STRING),
    *AUDIT,
)

RAW_COMMODITY_PRICES = struct(
    ("price_date", DATE),
    ("series_id", STRING),
    ("series_name", STRING),
    ("price_value", DOUBLE),
    ("source", STRING),
    *AUDIT,
)

RAW_DISASTER_EVENTS = struct(
    ("event_id", STRING),
    ("event_type", STRING),
    ("alert_level", STRING),
    ("severity_value", STRING),
    ("event_name", STRING),
    ("description", STRING),
    ("pub_date", STRING),
    ("latitude", DOUBLE),
    ("longitude", DOUBLE),
    ("country", STRING),
    ("source", STRING),
    *AUDIT,
)

RAW_WEATHER_DATA = struct(
    ("region_id", STRING),
    ("region_name", STRING),
    ("commodities_affected", STRING),
    ("latitude", DOUBLE),
    ("longitude", DOUBLE),
    ("observation_date", DATE),
    ("temp_max_c", DOUBLE),
    ("temp_min_c", DOUBLE),
    ("temp_mean_c", DOUBLE),
    ("precipitation_mm", DOUBLE),
    ("wind_max_kmh", DOUBLE),
    *AUDIT,
)

RAW_ENERGY_DATA = struct(
    ("series_id", STRING),
    ("series_name", STRING),
    ("frequency", STRING),
    ("period", STRING),
    ("value", DOUBLE),
    *AUDIT,
)

RAW_COUNTRY_REFERENCE = struct(
    ("country_code", STRING),
    ("country_name", STRING),
    ("population", LONG),
    ("region", STRING),
    ("subregion", STRING),
    ("borders", STRING),
    ("latitude", DOUBLE),
    ("longitude", DOUBLE),
    ("gdp_usd", DOUBLE),
    ("trade_pct_of_gdp", DOUBLE),
    ("imports_pct_of_gdp", DOUBLE),
    *AUDIT,
)

# The six raw tables, in the order the staging views are published.
RAW_TABLES = {
    "raw_gdelt_events": RAW_GDELT_EVENTS,
    "raw_commodity_prices": RAW_COMMODITY_PRICES,
    "raw_disaster_events": RAW_DISASTER_EVENTS,
    "raw_weather_data": RAW_WEATHER_DATA,
    "raw_energy_data": RAW_ENERGY_DATA,
    "raw_country_reference": RAW_COUNTRY_REFERENCE,
}

# Tables appended or replaced per run day; the country snapshot is not partitioned.
PARTITIONED_RAW_TABLES = (
    "raw_gdelt_events",
    "raw_commodity_prices",
    "raw_disaster_events",
    "raw_weather_data",
    "raw_energy_data",
)

# Parse schemas of the response bodies. Every number is read as text.
FRED_BODY = "observations ARRAY<STRUCT<date: STRING, value: STRING>>"
FX_BODY = "rates MAP<STRING, STRING>"
USGS_BODY = (
    "features ARRAY<STRUCT<"
    "properties: STRUCT<code: STRING, alert: STRING, mag: STRING, title: STRING, time: STRING, place: STRING>, "
    "geometry: STRUCT<coordinates: ARRAY<STRING>>>>"
)
WEATHER_BODY = (
    "daily STRUCT<time: ARRAY<STRING>, temperature_2m_max: ARRAY<STRING>, temperature_2m_min: ARRAY<STRING>, "
    "temperature_2m_mean: ARRAY<STRING>, precipitation_sum: ARRAY<STRING>, windspeed_10m_max: ARRAY<STRING>>"
)
EIA_V2_BODY = "response STRUCT<data: ARRAY<STRUCT<period: STRING, value: STRING>>>"
EIA_V1_BODY = "series ARRAY<STRUCT<data: ARRAY<ARRAY<STRING>>>>"
COUNTRIES_BODY = (
    "ARRAY<STRUCT<cca3: STRING, name: STRUCT<common: STRING>, population: STRING, region: STRING, "
    "subregion: STRING, borders: ARRAY<STRING>, latlng: ARRAY<STRING>>>"
)
# Applied to element 1 of the indicator response, the row list.
WORLDBANK_ROWS = "ARRAY<STRUCT<countryiso3code: STRING, date: STRING, value: STRING>>"

# RSS item children read from an alert feed. Every child is an array so that the first
# occurrence can be chosen when a child repeats.
GDACS_ITEM_CHILDREN = (
    "title",
    "description",
    "pubDate",
    "gdacs:eventid",
    "gdacs:eventtype",
    "gdacs:alertlevel",
    "gdacs:severity",
    "gdacs:country",
    "geo:lat",
    "geo:long",
)
CORRUPT_RECORD = "_corrupt_record"


def gdacs_body(children=GDACS_ITEM_CHILDREN) -> T.StructType:
    item = T.StructType([T.StructField(c, T.ArrayType(STRING), True) for c in children])
    channel = T.StructType([T.StructField("item", T.ArrayType(item), True)])
    return T.StructType(
        [T.StructField("channel", channel, True), T.StructField(CORRUPT_RECORD, STRING, True)]
    )


def ddl_type(dtype: T.DataType) -> str:
    """Lower-case Spark SQL type name, such as bigint or timestamp."""
    return dtype.simpleString().lower()
