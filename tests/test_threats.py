"""Threats near regions, unusual price moves, country replays and the disruption table. Rows are made up."""

import datetime
import math
import os
import random
import statistics

from pyspark.sql import functions as F

from riskfeeds import schemas
from riskfeeds.operators import threats
from riskfeeds.plans import loads, mart, reports
from tests import fixtures as fx

DAY = datetime.date(2024, 3, 1)


def day(k):
    return DAY + datetime.timedelta(days=k)


def angle_km(a, b):
    """Distance by the angle between two unit vectors."""
    one, two = ([math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)] for la, lo in (map(math.radians, p) for p in (a, b)))
    return 6371 * 2 * math.asin(min(1, math.dist(one, two) / 2))


def test_threats_equal_measuring_every_pair(spark):
    rng = random.Random(1)
    places = [(0.0, 179.9), (89.5, 10.0), (-60.0, -179.0), (45.0, 30.0), (46.0, 31.0)]
    regions = [(f"r{k}", f"R{k}", None if k == 3 else "corn", *place) for k, place in enumerate(places)]
    spot = lambda: (lambda p: (max(-90.0, min(90.0, p[0] + rng.uniform(-7, 7))), (p[1] + rng.uniform(-9, 9) + 180) % 360 - 180))(rng.choice(places))
    conflicts = [(str(k), day(k % 3), *spot()) for k in range(300)]
    disasters = [(f"d{k % 40}", day(k % 3), *spot()) for k in range(150)]
    odd = [("UNKNOWN", DAY, 45.0, 30.0), ("USGS_UNKNOWN", DAY, 45.0, 30.0), ("x", DAY, None, 30.0)]
    columns = "event_id string, {} date, latitude double, longitude double"
    got = threats.region_threats(
        spark.createDataFrame(regions, "region_id string, region_name string, commodities_affected string, latitude double, longitude double"),
        spark.createDataFrame(conflicts + conflicts[:50], columns.format("event_date")),
        spark.createDataFrame(disasters + odd, columns.format("pipeline_date")),
    ).collect()
    expected = {}
    for region, *_, lat, lon in regions:
        for kind, rows in enumerate((conflicts, disasters)):
            for event, when, *place in rows:
                km = angle_km((lat, lon), place)
                if km <= 500:
                    own = expected.setdefault((region, when), (set(), set(), []))
                    own[kind].add(event)
                    own[2].append(km)
    assert {(r.region_id, r.day): (r.conflict_events, r.disasters) for r in got} == {k: (len(a), len(b)) for k, (a, b, _) in expected.items()}
    assert all(abs(r.nearest_km - min(expected[r.region_id, r.day][2])) < 1e-4 for r in got)
    assert {r.commodities_affected for r in got if r.region_id == "r3"} == {None}


def test_unusual_moves_and_the_week_before(spark):
    rng = random.Random(2)
    series = {("a", day(k)): rng.choice([-1.0, 1.0, 0.5]) * (9 if k in (15, 40) else 1) for k in range(60) if k % 7 != 3}
    series |= {("b", day(k)): 5.0 * k for k in range(10)} | {("c", day(k)): None for k in range(20)}
    changes = [(s, s.upper(), "OIL", d, v) for (s, d), v in series.items()]
    conflicts = [(str(k), day(rng.randrange(60))) for k in range(400)]
    alerts = [(f"g{rng.randrange(30)}", day(rng.randrange(60)), "GDACS", rng.choice([2, 3])) for _ in range(200)] + [("UNKNOWN", day(15), "GDACS", 3), ("u", day(15), "USGS", 3)]
    rain = [(f"r{rng.randrange(9)}", day(rng.randrange(60)), rng.choice([None, 19.9, 20.0])) for _ in range(100)]
    got = threats.unusual_price_moves(
        spark.createDataFrame(changes, "series_id string, series_name string, price_category string, price_date date, pct_change double"),
        spark.createDataFrame(conflicts + conflicts[:99], "event_id string, event_date date"),
        spark.createDataFrame(alerts, "event_id string, pipeline_date date, source string, alert_severity_score long"),
        spark.createDataFrame(rain, "region_id string, observation_date date, precipitation_mm double"),
    )
    expected = []
    for (name, when), value in series.items():
        earlier = [v for (s, d), v in series.items() if s == name and v is not None and 1 <= (when - d).days <= 30]
        if value is None or len(earlier) < 10 or abs(value) <= 2 * statistics.pstdev(earlier):
            continue
        week = lambda d, first=0: first <= (when - d).days < first + 7
        expected.append((
            name, when, len({e for e, d in conflicts if week(d)}), len({e for e, d in conflicts if week(d, 7)}),
            len({e for e, d, s, n in alerts if week(d) and s == "GDACS" and n == 3 and e != "UNKNOWN"}),
            len({r for r, d, mm in rain if week(d) and (mm or 0) >= 20}),
        ))
    rows = got.select("series_id", "price_date", "conflict_events", "prior_conflict_events", "red_alerts", "heavy_rain_regions").collect()
    assert len(expected) >= 2 and sorted(map(tuple, rows)) == sorted(expected)


def test_replayed_refreshes_keep_the_last_good_snapshot(spark, scratch):
    weeks = [day(7 * k) for k in range(4)]
    rows = [("worldbank", "NY.GDP.MKTP.CD", weeks[0], 200, fx.WORLDBANK), ("countries", "all", weeks[1], 200, fx.COUNTRIES),
            ("countries", "all", weeks[2], 500, None), ("countries", "all", weeks[3], 200, fx.COUNTRIES), ("fx", "USD", day(1), 200, fx.FX)]
    fx.landed(spark, rows).write.parquet(f"{scratch}/payloads.parquet")
    watchlist = spark.createDataFrame([("UKR", "Ukraine", True), ("SGP", "Singapore", False)], "country_code string, country_name string, is_hotspot boolean")
    watchlist.select(*[c for c in schemas.SOURCE_TABLES["country_watchlist"].fieldNames() if c in watchlist.columns]).write.parquet(f"{scratch}/country_watchlist.parquet")
    report = loads.replay_country_refreshes(spark, scratch, f"{scratch}/warehouse").collect()
    assert [tuple(r) for r in report] == [
        (weeks[0], "no_data", 0, None), (weeks[1], "success", 2, weeks[1]), (weeks[2], "no_data", 0, weeks[1]), (weeks[3], "success", 2, weeks[3]),
    ]


def test_disruption_table_follows_arrivals(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    whole = {tuple(r) for r in reports.daily_disruption_summary(spark, root).collect()}
    days = loads.run_days(spark, root)
    cut = days[len(days) // 2]
    first = {r.day: tuple(r)[1:-1] for r in mart.refresh_mart(spark, root, f"{scratch}/mart", until=cut).collect()}
    assert max(first) == cut
    second = mart.refresh_mart(spark, root, f"{scratch}/mart", since=cut).collect()
    assert {tuple(r)[:-1] for r in second} == whole and len(second) == len(whole)
    for row in second:
        same = first.get(row.day) == tuple(row)[1:-1]
        assert row.change == ("new" if row.day not in first else "same" if same else "changed")
    for since in (cut, days[-1]):
        again = mart.refresh_mart(spark, root, f"{scratch}/mart", since=since)
        assert {tuple(r)[:-1] for r in again.collect()} == whole and again.filter(F.col("change") != "same").count() == 0
