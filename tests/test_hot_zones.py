"""Hot zones against plain density clustering. Events are made up."""

import collections
import datetime
import random

from riskfeeds.operators import hot_zones
from tests.test_threats import angle_km

SCHEMA = "event_id string, event_date date, latitude double, longitude double, location_name string"


def plain_zones(events, radius, least):
    zones = []
    for month in {e[1].replace(day=1) for e in events}:
        own = {int(e[0]): e for e in events if e[1].replace(day=1) == month and e[2] is not None and e[3] is not None}
        near = {a: {b: angle_km(own[a][2:4], own[b][2:4]) for b in own} for a in own}
        near = {a: {b: km for b, km in to.items() if km <= radius or a == b} for a, to in near.items()}
        dense = {a for a in own if len(near[a]) >= least}
        zone = {}
        for first in sorted(dense):
            todo = [first] if first not in zone else []
            while todo:
                a = todo.pop()
                if a not in zone:
                    zone[a] = first
                    todo += [b for b in near[a] if b in dense]
        for a in set(own) - dense:
            best = min(((km, b) for b, km in near[a].items() if b in dense), default=None)
            if best:
                zone[a] = zone[best[1]]
        for name in set(zone.values()):
            members = [a for a in zone if zone[a] == name]
            places = collections.Counter(own[a][4] for a in members if own[a][4] is not None)
            main = min(((-n, text) for text, n in places.items()), default=(0, None))[1]
            zones.append((month, str(name), len(members), len(dense & set(members)), main))
    return sorted(zones, key=str)


def test_zones_equal_plain_density_clustering(spark):
    rng = random.Random(8)
    events = []

    def add(lat, lon, month=1):
        lon = (lon + 180) % 360 - 180
        events.append((str(len(events) * 7 % 2000 + 5), datetime.date(2024, month, rng.randint(1, 28)), lat, lon, rng.choice(["Port, X", "Hill, X", None])))

    for lat, lon in [(0.0, 179.9), (55.0, 20.0), (89.8, 0.0), (-33.0, -70.0)]:
        for _ in range(60):
            add(min(90.0, lat + rng.gauss(0, 2.2)), lon + rng.gauss(0, 3.5), rng.choice([1, 2]))
    for _ in range(60):  # two busy towns whose nearest events are just under, or just over, the radius apart
        add(10.0 + rng.uniform(-0.03, 0.03), 40.0 + rng.uniform(0, 0.05))
        add(10.0 + rng.uniform(-0.03, 0.03), 40.94 + rng.uniform(0, 0.05))
        add(-10.0 + rng.uniform(-0.03, 0.03), 40.0 + rng.uniform(-0.05, 0))
        add(-10.0 + rng.uniform(-0.03, 0.03), 40.92 + rng.uniform(0, 0.05))
    events += [("3000", datetime.date(2024, 1, 5), None, 20.0, "Port, X"), ("3001", datetime.date(2024, 1, 5), 55.0, None, "Port, X")]
    expected = plain_zones(events, 100.0, 4)
    assert len(expected) > 15 and any(row[2] > row[3] for row in expected)
    rows = events + events[:50]
    rng.shuffle(rows)
    got = hot_zones.hot_zones(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, got.collect()), key=str) == expected
    assert hot_zones.hot_zones(spark.createDataFrame([], SCHEMA)).count() == 0
