"""Reports beyond the load chain, on hand-written feeds (made up for the tests)."""

import datetime

from riskfeeds.operators import audit, disasters, reports, staging
from tests import fixtures as fx


def _alert_feed(items):
    return "<rss><channel>" + "".join(
        f"<item><gdacs:eventid>{e}</gdacs:eventid><gdacs:alertlevel>{lvl}</gdacs:alertlevel></item>" for e, lvl in items
    ) + "</channel></rss>"


def test_alert_escalations_compare_each_day_with_the_previous_feed_day(spark):
    d = [datetime.date(2024, 1, i) for i in (1, 2, 3, 5)]
    rows = [
        ("gdacs", "k", d[0], 200, _alert_feed([("A", "Green"), ("B", "Orange")])),
        ("gdacs", "k", d[1], 200, _alert_feed([("A", "Orange"), ("A", "Green"), ("B", "Orange")])),
        ("gdacs", "k", d[2], 200, _alert_feed([("A", "Green"), ("B", "Red")])),
        ("gdacs", "k", d[3], 200, _alert_feed([("A", "Red"), ("UNKNOWN", "Red")])),
    ]
    staged = staging.stage_disasters(audit.stamp(disasters.disaster_alerts(fx.landed(spark, rows))))
    got = sorted(tuple(r) for r in reports.alert_escalations(staged).collect())
    assert got == [
        ("A", d[1], d[0], "GREEN", "ORANGE", 1, 2),
        ("A", d[3], d[2], "GREEN", "RED", 1, 3),
        ("B", d[2], d[1], "ORANGE", "RED", 2, 3),
    ]


def test_rolling_counts_fill_gaps_with_zeros(spark):
    from pyspark.sql import functions as F

    cols = ["event_id", "event_date", "actor1_country", "actor2_country"]
    d = datetime.date
    staged = spark.createDataFrame(
        [("1", d(2024, 1, 1), "RUS", None), ("1", d(2024, 1, 1), "RUS", None), ("2", d(2024, 1, 4), "UKR", "RUS"),
         ("3", d(2024, 1, 9), "USA", None)],
        "event_id STRING, event_date DATE, actor1_country STRING, actor2_country STRING",
    ).select(*cols)
    hotspots = spark.createDataFrame([("RUS",), ("UKR",)], "country_code STRING")
    out = reports.hotspot_rolling_7d(staged, hotspots, d(2024, 1, 1), d(2024, 1, 9))
    rus = {r.day: (r.events_1d, r.events_7d) for r in out.filter(F.col("hotspot_code") == "RUS").collect()}
    assert len(rus) == 9 and rus[d(2024, 1, 1)] == (1, 1) and rus[d(2024, 1, 4)] == (1, 2)
    assert rus[d(2024, 1, 7)] == (0, 2) and rus[d(2024, 1, 8)] == (0, 1) and rus[d(2024, 1, 9)] == (0, 1)
    empty = reports.hotspot_rolling_7d(staged.limit(0), hotspots.filter(F.lit(False)), d(1970, 1, 1), d(1970, 1, 1))
    assert empty.count() == 0


def test_disaster_reports_count_repeats_and_distinct_alerts(spark):
    d = [datetime.date(2024, 1, i) for i in (1, 2, 4)]
    rows = [
        ("gdacs", "k", d[0], 200, _alert_feed([("A", "green"), ("A", "green"), ("B", " Red "), ("UNKNOWN", "Red")])),
        ("gdacs", "k", d[1], 200, _alert_feed([("A", "Orange")])),
        ("gdacs", "k", d[2], 200, _alert_feed([("A", "Green")])),
        ("usgs", "k", fx.RUN_DAY, 200, fx.USGS),
    ]
    staged = staging.stage_disasters(audit.stamp(disasters.disaster_rows(fx.landed(spark, rows))))
    assert sorted(tuple(r) for r in reports.disaster_alert_lifecycle(staged).collect()) == [
        ("A", d[0], d[2], 3, 2), ("B", d[0], d[0], 1, 3),
    ]
    assert sorted(tuple(r) for r in reports.disaster_daily_summary(staged).collect()) == [
        (d[0], "GDACS", "GREEN", 2, 1), (d[0], "GDACS", "RED", 2, 2), (d[1], "GDACS", "ORANGE", 1, 1),
        (d[2], "GDACS", "GREEN", 1, 1), (fx.RUN_DAY, "USGS", "YELLOW", 1, 1),
    ]
