"""Merging the files of a table that a stream writes. Rows are made up."""

import datetime

import pytest
from pyspark.sql import functions as F

from riskfeeds import schemas
from riskfeeds.plans import listed_table

SCHEMA = schemas.struct(("event_id", schemas.STRING), ("size", schemas.LONG), ("pipeline_date", schemas.DATE))
DAYS = [datetime.date(2024, 1, k) for k in (1, 2, 3)]


def batch(spark, k):
    """Rows of the first two days in every batch, and of the third in one; some are copies."""
    return spark.createDataFrame([(f"e{n % 7}", k, DAYS[n % 2]) for n in range(20)] + [("once", k, DAYS[2])] * (k == 1), SCHEMA)


def rows(spark, table):
    return sorted(map(tuple, listed_table.read(spark, table, SCHEMA).collect()))


@pytest.fixture
def table(spark, scratch):
    for k in range(4):
        listed_table.add_batch(batch(spark, k).coalesce(1), f"{scratch}/table", k)
    return f"{scratch}/table"


def test_days_in_several_files_are_merged_once(spark, table):
    before = rows(spark, table)
    assert len(before) == 81
    report = {tuple(r) for r in listed_table.compact(spark, table, SCHEMA).collect()}
    assert report == {(DAYS[0], 40, 4, 1), (DAYS[1], 40, 4, 1), (DAYS[2], 1, 1, 1)}
    assert rows(spark, table) == before
    version = listed_table.latest(spark, table)
    assert {tuple(r) for r in listed_table.compact(spark, table, SCHEMA).collect()} == {(d, n, 1, 1) for d, n, *_ in report}
    assert listed_table.latest(spark, table) == version
    # The stream goes on, and a replayed batch is added once.
    for k in (3, 4, 4):
        listed_table.add_batch(batch(spark, k), table, k)
    assert rows(spark, table) == sorted(before + [tuple(r) for r in batch(spark, 4).collect()])


def test_large_days_are_spread_over_as_many_files_as_they_need(spark, table):
    size = listed_table.listed(spark, table).filter(F.col("pipeline_date") == DAYS[0]).agg(F.sum("bytes")).first()[0]
    report = {r.pipeline_date: (r.files_before, r.files_after) for r in listed_table.compact(spark, table, SCHEMA, file_bytes=size // 2 + 1).collect()}
    assert report[DAYS[2]] == (1, 1) and all(before == 4 and 1 <= after <= 2 for before, after in (report[d] for d in DAYS[:2]))


def test_more_rows_are_merged_by_more_tasks(spark, scratch, monkeypatch):
    days = spark.range(4000).selectExpr("cast(id AS string) AS event_id", "id AS size", "date_add(DATE'2024-01-01', int(id % 40)) AS pipeline_date")
    for k in range(2):
        listed_table.add_batch(days, f"{scratch}/table", k)
    real, most = listed_table._write, []

    def write(df, *args):
        most.append(max(df.rdd.mapPartitions(lambda own: [sum(1 for _ in own)]).collect()))
        return real(df, *args)

    monkeypatch.setattr(listed_table, "_write", write)
    monkeypatch.setattr(listed_table, "TASK_ROWS", 200, raising=False)
    report = listed_table.compact(spark, f"{scratch}/table", SCHEMA).collect()
    assert {(r.records, r.files_before, r.files_after) for r in report} == {(200, 2, 1)} and len(report) == 40
    assert most[0] <= 1000  # five days of 200 rows, where one task took all 8000


@pytest.mark.parametrize("step", ["_write", "_commit", "mark"])
def test_a_stopped_merge_changes_nothing_and_can_start_again(spark, table, monkeypatch, step):
    before = rows(spark, table)
    real = {name: getattr(listed_table, name) for name in ("_write", "_commit")}

    def stop(*args):
        if step == "_write":
            real["_write"](*args)  # the merged files are there, but no list names them
        elif step == "mark":  # the new list lacks its completion mark
            args[0].limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{args[1]}/_lists/version={args[2]}.batch={args[3]}")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(listed_table, "_write" if step == "_write" else "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            listed_table.compact(spark, table, SCHEMA)
    assert rows(spark, table) == before
    assert {r.files_after for r in listed_table.compact(spark, table, SCHEMA).collect()} == {1}
    assert rows(spark, table) == before


def test_readers_keep_the_version_they_began_with(spark, table):
    early = listed_table.read(spark, table, SCHEMA)
    before = rows(spark, table)
    listed_table.compact(spark, table, SCHEMA)
    assert sorted(map(tuple, early.collect())) == before


def test_an_empty_table(spark, scratch):
    assert listed_table.compact(spark, f"{scratch}/none", SCHEMA).count() == 0 and rows(spark, f"{scratch}/none") == []
