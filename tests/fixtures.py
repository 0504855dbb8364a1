"""Small landed responses built by the tests. All values are made up for the tests,
including the malformed bodies."""

import datetime

from riskfeeds import schemas

RUN_DAY = datetime.date(2025, 1, 6)

FRED = '{"observations":[{"date":"2025-01-06","value":"76.5"},{"date":"2025-01-07","value":"."}]}'
FX = '{"date":"2025-01-03","rates":{"EUR":0.96,"JPY":157}}'
GDACS = (
    '<rss xmlns:gdacs="http://www.gdacs.org" xmlns:geo="http://www.w3.org/2003/01/geo/wgs84_pos#"><channel>'
    "<item><title> Flood A </title><description>River flood</description>"
    "<pubDate>Mon, 06 Jan 2025 10:00:00 GMT</pubDate><gdacs:eventid>007</gdacs:eventid>"
    "<gdacs:eventtype>FL</gdacs:eventtype><gdacs:alertlevel>Orange</gdacs:alertlevel>"
    '<gdacs:severity value="2">Level 2</gdacs:severity><gdacs:country>Sudan</gdacs:country>'
    "<geo:lat>15.5</geo:lat><geo:long>32.5</geo:long></item>"
    "<item><title/><geo:lat>n/a</geo:lat></item></channel></rss>"
)
USGS = (
    '{"features":[{"properties":{"code":"a1","alert":"yellow","mag":5.6,"title":"M 5.6 offshore",'
    '"time":1736121600123,"place":"offshore"},"geometry":{"coordinates":[142.3,38.1,10]}},'
    '{"properties":{},"geometry":{"coordinates":[]}}]}'
)
WEATHER = (
    '{"daily":{"time":["2025-01-06"],"temperature_2m_max":[4.5],"temperature_2m_min":[-3],'
    '"precipitation_sum":[null],"windspeed_10m_max":[60]}}'
)
EIA_V2 = '{"response":{"data":[{"period":"2025-01-17","value":"411.5"},{"period":"2025-01-10","value":412}]}}'
EIA_V1 = '{"series":[{"data":[["20250103",414],["20241227",null]]}]}'
COUNTRIES = (
    '[{"cca3":"UKR","name":{"common":"Ukraine"},"population":40000000,"region":"Europe",'
    '"subregion":"Eastern Europe","borders":["POL","ROU"],"latlng":[49,32]},{"cca3":"SGP"},{"cca3":"ZZZ"}]'
)
WORLDBANK = (
    '[{"page":1},[{"countryiso3code":"UKR","date":"2023","value":null},'
    '{"countryiso3code":"UKR","date":"2022","value":1.6e11},{"countryiso3code":"","date":"2023","value":1}]]'
)
TRUNCATED = '{"observations":[{"date":"2025-01-06","val'


def landed(spark, rows):
    """rows: (feed, request_key, pipeline_date, status, body)."""
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def with_failures(feed, key, good_body, day=RUN_DAY):
    """A good response plus a truncated one, an error status and a missing answer."""
    return [
        (feed, key, day, 200, good_body),
        (feed, key + "_t", day, 200, TRUNCATED if feed != "gdacs" else "<rss><channel><item><title>x</ti"),
        (feed, key + "_e", day, 500, '{"error":"server"}'),
        (feed, key + "_n", day, None, None),
    ]
