"""Which bodies and numbers of landed responses count as good. All bodies here are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskfeeds import schemas
from riskfeeds.functions import numbers
from riskfeeds.operators import disasters
from riskfeeds.sources import payloads as landed

DAY = dt.date(2024, 1, 1)
JSON = {
    '{"a":1}': True, "[1,2]": True, '"x"': True, ' {"a":1,"a":2} ': True,
    "{'a':1}": False, "1,2]": False, '{"a":1},{"b":2}]xyz': False, '{"a":1': False, '{"a":NaN}': False, '{"a":1}]': False, "": False,
}
XML = {
    '<?xml version="1.0"?>\n<rss><a>1</a><a>2</a></rss>\n': True, "<!DOCTYPE rss>\n<rss><a>1</a></rss>\n<!-- x -->": True, "<html/>": True,
    "<rss><a>1</a></rss>text": False, "<rss/><rss/>": False, "<rss><a>1</a></rss><b/>": False, "<rss></rss></rss>": False, "<rss><a></rss>": False, "": False,
}


def test_bodies_must_parse_as_a_whole(spark):
    rows = [("fred", "k", DAY, 200, body) for body in JSON] + [("gdacs", "k", DAY, 200, body) for body in XML]
    tagged = landed.with_reason(spark.createDataFrame(rows, schemas.PAYLOADS)).collect()
    got = {(row.feed, row.body): row.reason is None for row in tagged}
    assert got == {("fred", body): good for body, good in JSON.items()} | {("gdacs", body): good for body, good in XML.items()}


@pytest.mark.parametrize("text, value", [("12d", None), ("12f", None), ("0x1p3", None), ("NaN", None), ("Infinity", None), ("1e999", None),
                                         (" 7.50 ", 7.5), ("-.5", -0.5), ("1e2", 100.0), ("", None), (None, None)])
def test_only_finite_decimal_text_is_a_number(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(numbers.finite_double(F.col("t"))).first()[0] == value


def test_magnitudes_keep_their_text(spark):
    body = '{"features":[{"properties":{"mag": 5.60}},{"properties":{"mag":1e2}},{"properties":{"mag":"4.0"}},{"properties":{"mag":null}}]}'
    got = disasters.earthquakes(spark.createDataFrame([("usgs", "k", DAY, 200, body)], schemas.PAYLOADS)).collect()
    assert [(row.severity_value, row.magnitude) for row in got] == [("5.60", 5.6), ("1e2", 100.0), ("4.0", 4.0), ("0", None)]


def test_rejected_alert_bodies_yield_no_rows(spark):
    item = "<rss><channel><item><title>made up</title></item></channel></rss>"
    bodies = {item: 1, f"<!-- x -->{item}\n": 1, f"{item}text": 0, f"{item}{item}": 0, f"<a>{item}": 0, item[:-6]: 0}
    rows = [("gdacs", str(k), DAY, 200, body) for k, body in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, schemas.PAYLOADS)
    assert disasters.disaster_alerts(payloads).count() == sum(bodies.values())
    good, rejected = landed.split_payloads(payloads)
    assert {r.body for r in good.collect()} == {body for body, n in bodies.items() if n}
    assert disasters.disaster_alerts(rejected.drop("reason")).count() == 0
