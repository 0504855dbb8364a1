"""Figures, countries, actors and alerts followed over time, against plain searches. Rows are made up."""

import datetime
import os
import random

from pyspark.sql import functions as F

from riskfeeds import schemas
from riskfeeds.operators import countries, energy
from riskfeeds.plans import actor_days, conflict
from riskfeeds.sources import tables
from riskfeeds.streaming import common, episodes, silences
from tests.test_streaming import write_one_file
from tests.test_threats import day


def test_energy_revisions(spark):
    reports = [
        ("s", "2024-01-05", 10.0, day(0)), ("s", "20240105", 8.0, day(0)), ("s", "2024-01-05", None, day(1)), ("s", "20240105", 12.0, day(2)),
        ("s", "2024-01-05", 10.0, day(3)), ("s", "2024-01-05", 10.0, day(3)), ("s", "2024-01-05", 10.0, day(4)),
        ("s", "2024-01-12", 0.0, day(1)), ("s", "2024-01-12", 5.0, day(2)), ("s", "2024-02-31", 5.0, day(2)), ("s", "", 5.0, day(2)),
        ("t", "2024-01-05", 1.0, day(2)), ("other", "2024-01-05", 1.0, day(2)),
    ]
    merged = spark.createDataFrame(reports, "series_id string, period string, value double, pipeline_date date")
    listed = spark.createDataFrame([("s", "Stocks", "eia"), ("s", "Stocks", "eia"), ("t", None, "eia"), ("other", "O", "fred")], "series_id string, series_name string, feed string")
    got = sorted(map(tuple, energy.energy_revisions(merged, listed).collect()), key=str)
    jan = lambda d: datetime.date(2024, 1, d)
    assert got == [
        ("s", "Stocks", jan(12), day(1), day(2), 0.0, 5.0, 1, None),
        ("s", "Stocks", jan(5), day(0), day(4), 10.0, 10.0, 2, 0.0),
        ("t", None, jan(5), day(2), day(2), 1.0, 1.0, 0, 0.0),
    ]


def test_events_beside_what_was_known_of_their_countries(spark):
    rng = random.Random(5)
    events = [(str(k), day(rng.randrange(30)), "FIGHT", "HIGH", rng.choice(["AAA", "BBB", "XXX", None]), rng.choice(["AAA", "BBB", None])) for k in range(200)]
    starts = {"AAA": [5, 9, 20], "BBB": [0]}
    versions = [
        (code, f"{code}{a}", a, 1.0 * a, None, day(a), None if b is None else day(b))
        for code, own in starts.items() for a, b in zip(own, [*own[1:], None])
    ]
    got = countries.conflict_country_context(
        spark.createDataFrame(events + events[:40], "event_id string, event_date date, event_type string, severity_level string, actor1_country string, actor2_country string"),
        spark.createDataFrame(versions, "country_code string, country_name string, population long, gdp_usd double, trade_pct_of_gdp double, valid_from date, valid_to date"),
        spark.createDataFrame([("AAA",), ("AAA",), ("BBB",), ("CCC",)], "country_code string"),
    )
    expected = []
    for event, when, kind, level, *sides in events:
        for code in set(sides) & set(starts):
            at = max((a for a in starts[code] if day(a) <= when), default=None)
            known = (None,) * 5 if at is None else (f"{code}{at}", at, 1.0 * at, None, day(at))
            expected.append((event, code, when, kind, level, *known))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_actors_of_any_period_from_daily_summaries(spark, data_dir, scratch):
    root, store = os.path.join(data_dir, "sf0.01"), f"{scratch}/actors"
    events, hotspots = tables.gdelt_events(spark, root), tables.hotspots(tables.country_watchlist(spark, root))
    middle = datetime.date(2024, 2, 10)
    before = actor_days.refresh_sketches(events, hotspots, store, until=middle)
    renewed = actor_days.refresh_sketches(events, hotspots, store, since=middle)
    assert renewed and set(before) - set(renewed)
    staged = conflict.staged_conflicts(spark, root).select("event_date", F.explode(F.array("actor1_name", "actor2_name")).alias("name"))
    names = {}
    for when, name in staged.filter("name IS NOT NULL").distinct().collect():
        names.setdefault(when, set()).add(name)
    got = {tuple(r)[:2]: r[2] for r in actor_days.distinct_actors(spark, store).collect()}
    assert set(got) == {(when, n) for when in names for n in actor_days.PERIODS}
    for (when, n), estimate in got.items():
        exact = len(set().union(*(names.get(when - datetime.timedelta(days=k), set()) for k in range(n))))
        assert abs(estimate - exact) <= 0.1 * exact


def plain_silences(rows):
    """(request, alert, last seen, reported on, score) from (request, day, {alert: score}) of good responses."""
    found = []
    for key in {r[0] for r in rows}:
        days = {}
        for _, when, alerts in (r for r in rows if r[0] == key):
            for alert, score in alerts.items():
                days.setdefault(when, {})[alert] = max(score, days.get(when, {}).get(alert, 0))
            days.setdefault(when, {})
        order = sorted(days)
        for a, b, c in zip(order, order[1:], order[2:]):
            found += [(key, alert, a, c, score) for alert, score in days[a].items() if alert not in days[b] and alert not in days[c]]
    return sorted(found)


def test_silent_alerts_survive_restarts(spark, scratch):
    rng, levels = random.Random(6), ["Green", "Orange", "Red"]
    good, landed = [], []
    for k in range(24):
        for key in ("north", "south"):
            for _ in range(rng.choice([1, 1, 2])):
                alerts = {name: rng.randrange(3) for name in "ABCDE" if rng.random() < 0.45}
                items = "".join(f"<item><gdacs:eventid>{a}</gdacs:eventid><gdacs:alertlevel>{levels[s]}</gdacs:alertlevel></item>" for a, s in alerts.items())
                body = f"<rss><channel>{items}<item><title>no id</title></item></channel></rss>"
                fate = rng.random()
                if fate < 0.7:
                    good.append((key, day(k), {a: s + 1 for a, s in alerts.items()}))
                landed.append(("gdacs", key, day(k), 200 if fate < 0.85 else 503, body if fate < 0.7 or fate >= 0.85 else body[:-9]))
    landed += [("fx", "USD", day(2), 200, "{}"), ("gdacs", "north", day(3), None, None)]
    landed.sort(key=lambda r: r[2])
    folder, base = f"{scratch}/in", f"{scratch}/alerts"
    os.makedirs(folder)
    size = -(-len(landed) // 5)
    for i in range(5):  # files end within a day, and the stream stops after the third
        write_one_file(spark, spark.createDataFrame(landed[i * size : (i + 1) * size], schemas.PAYLOADS), f"{folder}/f{i}.parquet", i)
        if i in (2, 4):
            stream = common.read_stream(spark, folder, schemas.PAYLOADS, max_files_per_trigger=1)
            common.run_to_end(silences.start_silences(stream, base, f"{scratch}/checkpoint"))
    expected = plain_silences(good)
    assert len(expected) > 10
    assert sorted(map(tuple, silences.silences(spark, base).collect())) == expected


def test_episodes_in_any_order_of_arrival(spark, scratch):
    rng, codes = random.Random(7), ["AAA", "BBB", "CCC", None]
    events = [(str(k), day(rng.randrange(200)), rng.choice([None, -10.0, -2.5]), rng.choice(codes), rng.choice(codes)) for k in range(240)]
    expected, dated = [], {}
    for _, when, score, *sides in events:
        if None not in sides and sides[0] != sides[1]:
            dated.setdefault(tuple(sorted(sides)), []).append((when, score))
    for pair, own in dated.items():
        runs = []
        for when, score in sorted(own, key=lambda e: e[0]):
            if not runs or (when - runs[-1][-1][0]).days > 7:
                runs.append([])
            runs[-1].append((when, score))
        expected += [(*pair, run[0][0], run[-1][0], len(run), min((s for _, s in run if s is not None), default=None)) for run in runs]
    assert len(expected) > 15

    schema = "event_id string, event_date date, goldstein_scale double, actor1_country string, actor2_country string"
    rows = events + events[:60]
    rng.shuffle(rows)
    folder, base = f"{scratch}/in", f"{scratch}/table"
    os.makedirs(folder)
    for i in range(4):  # the stream stops after the second file
        write_one_file(spark, spark.createDataFrame(rows[i * 75 : (i + 1) * 75], schema), f"{folder}/f{i}.parquet", i)
        if i in (1, 3):
            stream = common.read_stream(spark, folder, spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
            common.run_to_end(episodes.start_episodes(stream, base, f"{scratch}/checkpoint"))
    assert sorted(map(tuple, episodes.episodes(spark, base).collect()), key=str) == sorted(expected, key=str)
