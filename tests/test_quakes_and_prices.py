"""One list of quakes, and prices around threats, against plain searches. Rows are made up."""

import datetime
import random

from riskfeeds.operators import asof, quakes
from tests.test_threats import angle_km, day


def test_quakes_are_matched_nearest_first(spark):
    rng = random.Random(3)
    towns = [(0.0, 179.9), (60.0, 10.0), (-89.7, 0.0)]
    rows = []
    for k in range(160):
        lat, lon = rng.choice(towns)
        source, kind = rng.choice([("GDACS", "EQ"), ("USGS", "EARTHQUAKE")])
        place = (max(-90.0, round(lat + rng.uniform(-0.8, 0.8), 2)), round((lon + rng.uniform(-0.8, 0.8) + 180) % 360 - 180, 2))
        first = rng.randrange(12)
        for repeat in range(rng.randint(1, 3)):
            rows.append((f"{source[0]}{k}", source, kind, day(first + repeat), *(place if rng.random() < 0.9 else (place[0], None))))
    rows += rows[:20] + [("UNKNOWN", "GDACS", "EQ", day(1), 0.0, 179.9), ("USGS_UNKNOWN", "USGS", "EARTHQUAKE", day(1), 0.0, 179.9), ("F1", "GDACS", "FL", day(1), 0.0, 179.9)]
    rng.shuffle(rows)
    staged = spark.createDataFrame(rows, "event_id string, source string, event_type string, pipeline_date date, latitude double, longitude double")
    got = {tuple(r)[:4]: r.distance_km for r in quakes.match_reported_quakes(staged).collect()}

    first, place = {}, {}
    for event, source, kind, when, lat, lon in rows:
        if event.endswith("UNKNOWN") or event == "F1":
            continue
        first[event] = min(when, first.get(event, when))
        if lon is not None:
            place[event] = min((when, lat, lon), place.get(event, (when, lat, lon)))
    pairs = sorted(
        (angle_km(place[a][1:], place[q][1:]), a, q) for a in place for q in place
        if a[0] == "G" and q[0] == "U" and abs((first[a] - first[q]).days) <= 1 and angle_km(place[a][1:], place[q][1:]) <= 100
    )
    used, expected = set(), {}
    for km, a, q in pairs:
        if not {a, q} & used:
            used |= {a, q}
            expected[q, "BOTH", a, min(first[a], first[q])] = km
    assert len(expected) > 15 and len(pairs) > 2 * len(expected)
    for event in set(first) - used:
        expected[event, *(("GDACS", event) if event[0] == "G" else ("USGS", None)), first[event]] = None
    assert set(got) == set(expected)
    assert all(got[k] == km or abs(got[k] - km) < 1e-4 for k, km in expected.items())
    assert quakes.match_reported_quakes(staged.limit(0)).count() == 0


def test_last_prices_around_days(spark):
    rng = random.Random(4)
    prices = {(series, day(k)): float(rng.randrange(90)) for series in "ab" for k in range(100) if rng.random() < (0.05 if series == "a" else 0.6)}
    asked = [(series, day(k)) for series in "abc" for k in range(-3, 120)]
    got = asof.prices_around(
        spark.createDataFrame(asked, "series_id string, day date"),
        spark.createDataFrame([(*k, v) for k, v in prices.items()], "series_id string, price_date date, price_value double"),
    )
    expected = []
    for series, when in asked:
        own = sorted((d, v) for (s, d), v in prices.items() if s == series)
        before = [p for p in own if p[0] < when] or [(None, None)]
        after = [p for p in own if when <= p[0] <= when + datetime.timedelta(days=7)] or [(None, None)]
        expected.append((series, when, *before[-1], after[-1][1]))
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected, key=key)


def test_threats_are_followed_to_the_prices_of_supplies(spark):
    threats = [("r1", day(5), " Crude Oil ,oil,wheat", 2, 1), ("r2", day(5), None, 1, 0), ("r3", day(5), ",gas", 1, 0), ("r4", day(0), "wheat", 1, 0)]
    changes = [(s, name, day(k), v) for s, name, v in [
        ("c", "north_crude_oil_usd", 10.0), ("w", "wheat_and_crude_usd", 4.0), ("b", "buckwheat_usd", 1.0), ("g", "natural_gas_usd", 0.0), ("x", "gasoline_usd", 1.0),
    ] for k in (1, 6)]
    changes = [(s, name, when, v * (1.5 if when == day(6) else 1)) for s, name, when, v in changes]
    got = asof.supply_threat_prices(
        spark.createDataFrame(threats, "region_id string, day date, commodities_affected string, conflict_events long, disasters long"),
        spark.createDataFrame(changes, "series_id string, series_name string, price_date date, price_value double"),
    ).collect()
    assert sorted((r.region_id, r.series_id, r.conflict_events, r.before_date, r.price_before, r.price_after, r.pct_move) for r in got) == [
        ("r1", "c", 2, day(1), 10.0, 15.0, 50.0), ("r1", "w", 2, day(1), 4.0, 6.0, 50.0), ("r3", "g", 1, day(1), 0.0, 0.0, None),
    ]
