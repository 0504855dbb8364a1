"""Streaming jobs over multi-file sources: results equal the batch jobs, and a restart
from the checkpoint neither loses nor repeats rows."""

import datetime
import os

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskfeeds import schemas
from riskfeeds.plans import conflict, loads
from riskfeeds.sources import tables
from riskfeeds.streaming import alerts, common
from riskfeeds.streaming import conflict as conflict_streams
from riskfeeds.streaming import prices as price_streams
from tests.compare import canonical, rows_of


def write_one_file(spark, df, path, order):
    """Writes ``df`` as one Parquet file at ``path`` with its Spark types, stamped so
    that files are taken in ``order``."""
    staged = path + ".d"
    df.coalesce(1).write.mode("overwrite").parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    pq.write_table(pq.read_table(os.path.join(staged, part)), path)
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


def split_into_files(spark, df, folder, key, parts):
    """Writes ``df`` as ``parts`` Parquet files in ascending ``key`` order, oldest first."""
    numbered = df.withColumn("_n", F.row_number().over(Window.orderBy(key))).cache()
    size = -(-numbered.count() // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        chunk = numbered.filter((F.col("_n") > i * size) & (F.col("_n") <= (i + 1) * size)).drop("_n")
        write_one_file(spark, chunk, os.path.join(folder, f"part-{i:03d}.parquet"), i)


def _events_folder(spark, data_dir, scratch, parts=4):
    root = os.path.join(data_dir, "sf0.001")
    folder = f"{scratch}/events_in"
    split_into_files(spark, tables.gdelt_events(spark, root), f"{folder}/all", "DATEADDED", parts)
    return root, folder


def test_staging_stream_restarts_to_the_batch_result(spark, data_dir, scratch):
    root, folder = _events_folder(spark, data_dir, scratch)
    hotspots = tables.hotspots(tables.country_watchlist(spark, root))
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    first = common.read_stream(spark, f"{folder}/all", schemas.GDELT_EVENTS, max_files_per_trigger=1)
    query = conflict_streams.start_staging(first, hotspots, sink, ckpt, "2025-01-01 00:00:00", available_now=False,
                                           processing_time="1 second")
    query.processAllAvailable()
    query.stop()
    again = common.read_stream(spark, f"{folder}/all", schemas.GDELT_EVENTS, max_files_per_trigger=1)
    common.run_to_end(conflict_streams.start_staging(again, hotspots, sink, ckpt, "2025-01-01 00:00:00"))
    streamed = spark.read.parquet(sink)
    expected = conflict.staged_conflicts(spark, root)
    cols = expected.columns
    assert canonical(rows_of(streamed.select(*cols))) == canonical(rows_of(expected.select(*cols)))


def test_daily_counts_drop_late_rows_and_count_ids_once(spark, scratch):
    cols = schemas.GDELT_EVENTS.fieldNames()

    def row(gid, day, added, root="14"):
        r = {c: None for c in cols}
        r.update(GLOBALEVENTID=gid, SQLDATE=day, DATEADDED=added, EventRootCode=root, Actor1CountryCode="RUS",
                 NumMentions=1, NumSources=1, NumArticles=1, AvgTone=0.0)
        return tuple(r[c] for c in cols)

    batches = [
        [row(1, 20240101, 20240101000000), row(2, 20240101, 20240101001500)],
        [row(1, 20240101, 20240102000000), row(3, 20240101, 20240103000000)],
        [row(4, 20240101, 20240104000000), row(5, 20240105, 20240105000000, "20")],
    ]
    folder = f"{scratch}/in"
    os.makedirs(folder)
    for i, b in enumerate(batches):
        write_one_file(spark, spark.createDataFrame(b, schemas.GDELT_EVENTS), f"{folder}/b{i}.parquet", i)
    hotspots = spark.createDataFrame([("RUS",)], "country_code STRING")
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    stream = common.read_stream(spark, folder, schemas.GDELT_EVENTS, max_files_per_trigger=1)
    common.run_to_end(conflict_streams.start_daily_counts(stream, hotspots, sink, ckpt))
    stream = common.read_stream(spark, folder, schemas.GDELT_EVENTS, max_files_per_trigger=1)
    common.run_to_end(conflict_streams.start_daily_counts(stream, hotspots, sink, ckpt))
    got = sorted(tuple(r) for r in conflict_streams.daily_counts(spark, sink).collect())
    assert got == [(datetime.date(2024, 1, 1), "PROTEST", 3), (datetime.date(2024, 1, 5), "MASS_VIOLENCE", 1)]


def test_new_alerts_once_with_the_best_first_day_level(spark, scratch):
    def feed(items):
        return "<rss><channel>" + "".join(
            f"<item><gdacs:eventid>{e}</gdacs:eventid><gdacs:alertlevel>{lvl}</gdacs:alertlevel></item>" for e, lvl in items
        ) + "</channel></rss>"

    days = [
        (datetime.date(2024, 1, 1), [("A", "Green"), ("A", "Red"), ("B", "Orange")]),
        (datetime.date(2024, 1, 2), [("A", "Red"), ("B", "Red"), ("C", "Yellow"), ("C", "Amber")]),
        (datetime.date(2024, 1, 3), [("C", "Red")]),
    ]
    folder = f"{scratch}/in"
    os.makedirs(folder)
    for i, (day, items) in enumerate(days):
        rows = spark.createDataFrame([("gdacs", "k", day, 200, feed(items))], schemas.PAYLOADS)
        write_one_file(spark, rows, f"{folder}/d{i}.parquet", i)
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    for _ in range(2):
        stream = common.read_stream(spark, folder, schemas.PAYLOADS, max_files_per_trigger=1)
        common.run_to_end(alerts.start_new_alerts(stream, state, ckpt))
        alerts.flush_new_alerts(spark, state)
    got = sorted(tuple(r) for r in alerts.emitted_alerts(spark, state).collect())
    assert got == [
        ("A", datetime.date(2024, 1, 1), "RED", 3),
        ("B", datetime.date(2024, 1, 1), "ORANGE", 2),
        ("C", datetime.date(2024, 1, 2), "AMBER", 0),
    ]


def test_new_alerts_judge_a_first_day_split_over_files(spark, scratch):
    def feed(items):
        return "<rss><channel>" + "".join(
            f"<item><gdacs:eventid>{e}</gdacs:eventid><gdacs:alertlevel>{lvl}</gdacs:alertlevel></item>" for e, lvl in items
        ) + "</channel></rss>"

    d1, d2 = datetime.date(2024, 1, 1), datetime.date(2024, 1, 2)
    files = [(d1, [("A", "Green")]), (d1, [("A", "Red")]), (d2, [("A", "Orange"), ("B", "Orange")])]
    folder = f"{scratch}/in"
    os.makedirs(folder)
    for i, (day, items) in enumerate(files):
        rows = spark.createDataFrame([("gdacs", f"k{i}", day, 200, feed(items))], schemas.PAYLOADS)
        write_one_file(spark, rows, f"{folder}/f{i}.parquet", i)
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    stream = common.read_stream(spark, folder, schemas.PAYLOADS, max_files_per_trigger=1)
    common.run_to_end(alerts.start_new_alerts(stream, state, ckpt))
    before_flush = sorted(r.event_id for r in alerts.emitted_alerts(spark, state).collect())
    alerts.flush_new_alerts(spark, state)
    alerts.flush_new_alerts(spark, state)
    got = sorted(tuple(r) for r in alerts.emitted_alerts(spark, state).collect())
    assert before_flush == ["A"]
    assert got == [("A", d1, "RED", 3), ("B", d2, "ORANGE", 2)]


def test_price_stream_equals_the_batch_load(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    folder = f"{scratch}/payloads"
    split_into_files(spark, tables.payloads(spark, root), folder, "pipeline_date", 3)
    catalogue = tables.series_catalogue(spark, root)
    table, rejects, ckpt = f"{scratch}/prices", f"{scratch}/rejects", f"{scratch}/ckpt"
    for _ in range(2):
        stream = common.read_stream(spark, folder, schemas.PAYLOADS, max_files_per_trigger=1)
        for q in price_streams.start_price_load(stream, catalogue, table, rejects, ckpt, "2025-01-01 00:00:00"):
            common.run_to_end(q)
    streamed = spark.read.schema(schemas.RAW_COMMODITY_PRICES).parquet(table)
    batch = loads.price_batch(tables.payloads(spark, root), catalogue, "2025-01-01 00:00:00")
    cols = batch.columns
    assert canonical(rows_of(streamed.select(*cols))) == canonical(rows_of(batch.select(*cols)))
    rejected = spark.read.parquet(rejects)
    assert rejected.count() == tables.payloads(spark, root).filter(
        F.col("feed").isin("fred", "fx") & (F.col("status").isNull() | (F.col("status") != 200))
    ).count() + rejected.filter(F.col("reason") == "malformed").count()
