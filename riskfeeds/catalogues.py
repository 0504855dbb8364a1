"""Default watch lists and labels.

Watched countries, series and regions normally come from catalogue tables; the
values here are the defaults used by the classification rules and by callers
without such tables.
"""

# Disruptive event root codes and the event type each one is labelled with.
EVENT_ROOT_TYPES = {
    "14": "PROTEST",
    "17": "COERCE",
    "18": "ASSAULT",
    "19": "FIGHT",
    "20": "MASS_VIOLENCE",
}
OTHER_EVENT_TYPE = "OTHER"

# Development indicators read from the indicator feed and their column names.
INDICATORS = {
    "NY.GDP.MKTP.CD": "gdp_usd",
    "NE.TRD.GNFS.ZS": "trade_pct_of_gdp",
    "NE.IMP.GNFS.ZS": "imports_pct_of_gdp",
}

# Year range within which the newest indicator value is taken.
INDICATOR_YEARS = (2022, 2023)

# Series catalogue feed names for each price and energy source.
COMMODITY_FEED = "fred"
CURRENCY_FEED = "fx"
ENERGY_FEED = "eia"

# Source labels written into the raw price and disaster tables.
SOURCE_FRED = "FRED"
SOURCE_FX = "FRANKFURTER"
SOURCE_GDACS = "GDACS"
SOURCE_USGS = "USGS"

# Minimum earthquake magnitude kept by the disaster load.
MIN_QUAKE_MAGNITUDE = 5.0

# Provider marker for a missing price observation.
MISSING_PRICE_MARK = "."

# Placeholders for missing values, per field.
UNKNOWN = "UNKNOWN"
UNKNOWN_TITLE = "Unknown Event"
UNKNOWN_QUAKE_TITLE = "Unknown Earthquake"
DEFAULT_ALERT_LEVEL = "GREEN"
UNKNOWN_NAME = "Unknown"
