"""Laws of the table writers and of the backfill."""

import datetime

from riskfeeds import schemas
from riskfeeds.operators import audit
from riskfeeds.plans import conflict, sinks

D1, D2, D3 = (datetime.date(2024, 1, d) for d in (1, 2, 3))


def batch(spark, rows):
    df = spark.createDataFrame(rows, "v LONG, pipeline_date DATE")
    return df.withColumn("ingested_at", audit.ingest_stamp("2025-01-01 00:00:00"))


def read(spark, path):
    return sorted((r.v, r.pipeline_date) for r in spark.read.parquet(path).collect())


def test_replace_days_is_idempotent_and_local(spark, scratch):
    target = f"{scratch}/t"
    sinks.replace_days(batch(spark, [(1, D1), (2, D2), (3, D3)]), target)
    second = batch(spark, [(20, D2)])
    sinks.replace_days(second, target, [D2])
    once = read(spark, target)
    sinks.replace_days(second, target, [D2])
    assert read(spark, target) == once == [(1, D1), (3, D3), (20, D2)]


def test_replace_clears_an_empty_day(spark, scratch):
    target = f"{scratch}/t"
    sinks.replace_days(batch(spark, [(1, D1), (2, D2)]), target)
    written, cleared = sinks.replace_days(batch(spark, [(5, D1)]), target, [D1, D2])
    assert written == [D1] and cleared == [D2]
    assert read(spark, target) == [(5, D1)]


def test_replace_writes_only_given_days(spark, scratch):
    target = f"{scratch}/t"
    sinks.replace_days(batch(spark, [(1, D1), (2, D2)]), target, [D1])
    assert read(spark, target) == [(1, D1)]


def test_append_twice_doubles(spark, scratch):
    target = f"{scratch}/t"
    b = batch(spark, [(1, D1), (2, D2)])
    sinks.append(b, target)
    sinks.append(b, target)
    assert read(spark, target) == [(1, D1), (1, D1), (2, D2), (2, D2)]


def test_snapshot_replaces_everything(spark, scratch):
    target = f"{scratch}/t"
    sinks.replace_snapshot(batch(spark, [(1, D1), (2, D1)]), target)
    sinks.replace_snapshot(batch(spark, [(3, D2)]), target)
    assert read(spark, target) == [(3, D2)]


def test_conform_nulls_what_the_type_cannot_hold(spark):
    df = spark.createDataFrame([("x", float("nan"), "2024-01-01"), ("7", float("inf"), "bad")],
                               "a STRING, b DOUBLE, c STRING")
    schema = schemas.struct(("a", schemas.LONG), ("b", schemas.DOUBLE), ("c", schemas.DATE))
    out = [tuple(r) for r in audit.conform(df, schema).collect()]
    assert out == [(None, None, datetime.date(2024, 1, 1)), (7, None, None)]


def _events(spark, rows):
    cols = schemas.GDELT_EVENTS.fieldNames()
    base = {c: None for c in cols}
    data = []
    for gid, day, root, a1 in rows:
        r = dict(base, GLOBALEVENTID=gid, SQLDATE=day, DATEADDED=day * 1000000, EventRootCode=root,
                 Actor1CountryCode=a1, NumMentions=1, NumSources=1, NumArticles=1, AvgTone=0.0)
        data.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(data, schemas.GDELT_EVENTS)


def test_backfill_resumes_without_repeats(spark, scratch):
    events = _events(spark, [(1, 20240101, "14", "RUS"), (2, 20240102, "20", "UKR"), (3, 20240103, "18", "RUS"),
                             (3, 20240103, "18", "RUS"), (4, 20240104, "04", "RUS"), (5, 20240231, "14", "RUS")])
    hotspots = spark.createDataFrame([("RUS",), ("UKR",)], "country_code STRING")
    days = conflict.event_days(events)
    assert days == [datetime.date(2024, 1, d) for d in (1, 2, 3, 4)]
    stopped, whole = f"{scratch}/stopped", f"{scratch}/whole"
    assert conflict.backfill_conflict(events, hotspots, stopped, days, "2025-01-01 00:00:00", chunk_days=1, max_chunks=2) == days[:2]
    assert conflict.backfill_conflict(events, hotspots, stopped, days, "2025-01-01 00:00:00", chunk_days=1) == days[2:]
    assert conflict.backfill_conflict(events, hotspots, stopped, days, "2025-01-01 00:00:00", chunk_days=1) == []
    conflict.load_conflict_days(events, hotspots, whole, days, "2025-01-01 00:00:00")
    a = sorted(tuple(r) for r in spark.read.schema(schemas.RAW_GDELT_EVENTS).parquet(stopped).collect())
    b = sorted(tuple(r) for r in spark.read.schema(schemas.RAW_GDELT_EVENTS).parquet(whole).collect())
    assert a == b and [r[0] for r in a] == [1, 2, 3, 3]
    assert conflict.completed_days(spark, stopped) == set(days)
