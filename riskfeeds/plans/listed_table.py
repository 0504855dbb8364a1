"""A Parquet table whose files a list names, so that small ones can be merged while others read it.

A stream leaves a few small files per batch in every day that the batch touches. Merging them in
place would show readers some rows twice or not at all. Here each change writes new files and
then a new version of the list, whose completion mark is the commit: readers take the files of
the latest complete version, and a change that stops before its mark has not happened.

    <table>/data/write=<name>/pipeline_date=<day>/<file>.parquet
    <table>/_lists/version=<n>.batch=<last stream batch>/

One writer works at a time: the stream, or a merge between its runs. Files that a later version no longer
names stay, for readers of the earlier ones.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfeeds.plans.sinks import PARTITION

#: Bytes of data that one file may hold before a day is spread over several.
FILE_BYTES = 128 * 1024 * 1024
#: Rows that one task of a merge sorts, about. A file is written by one task, whatever it holds.
TASK_ROWS = 20_000
LIST_SCHEMA = f"file string, {PARTITION} date, bytes bigint, records bigint"


def latest(spark: SparkSession, table: str) -> tuple[int, int]:
    """The latest complete version, and the last stream batch that it holds; -1 for none."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/_lists/version=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    names = [re.fullmatch(r"version=(\d+)\.batch=(-?\d+)", mark.getPath().getParent().getName()) for mark in found]
    return max(((int(name[1]), int(name[2])) for name in names if name), default=(-1, -1))


def listed(spark: SparkSession, table: str) -> DataFrame:
    """The table's files (file, pipeline_date, bytes, records). Files without rows are never listed."""
    version, batch = latest(spark, table)
    if version < 0:
        return spark.createDataFrame([], LIST_SCHEMA)
    return spark.read.schema(LIST_SCHEMA).parquet(f"{table}/_lists/version={version}.batch={batch}")


def read(spark: SparkSession, table: str, schema: T.StructType, files: DataFrame | None = None) -> DataFrame:
    """The table's rows, or those of some of its files. File names pass through the driver, as in any scan."""
    names = [f"{table}/data/{row.file}" for row in (listed(spark, table) if files is None else files).select("file").collect()]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{table}/data").parquet(*names).select(*schema.fieldNames())


def _write(df: DataFrame, table: str, name: str) -> DataFrame:
    """Writes rows to a folder of their own and returns its files."""
    folder = f"{table}/data/write={name}"
    df.write.partitionBy(PARTITION).mode("overwrite").parquet(folder)
    rows = df.sparkSession.read.schema(df.schema).parquet(folder)
    file = F.regexp_extract("_metadata.file_path", r"(write=[^/]*/[^/]*/[^/]*)$", 1)
    return rows.groupBy(file.alias("file"), PARTITION, F.col("_metadata.file_size").alias("bytes")).agg(
        F.count(F.lit(1)).alias("records")
    ).select("file", PARTITION, "bytes", "records")


def _commit(files: DataFrame, table: str, version: int, batch: int) -> None:
    files.coalesce(1).write.mode("overwrite").parquet(f"{table}/_lists/version={version}.batch={batch}")


def add_batch(df: DataFrame, table: str, batch: int) -> None:
    """Adds the rows of one stream batch. A batch that is replayed after a restart is added once."""
    spark = df.sparkSession
    version, last = latest(spark, table)
    if batch > last:
        added = _write(df.hint("rebalance", PARTITION), table, f"batch-{batch}")
        _commit(listed(spark, table).unionByName(added), table, version + 1, batch)


def compact(spark: SparkSession, table: str, schema: T.StructType, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merges the files of each day that lies in more of them than its size needs. Returns pipeline_date,
    records, files_before and files_after for every day.

    Rows are copied as they are. Other days keep their files, so merging again changes nothing. A
    run that stops leaves the table as it was.
    """
    version, batch = latest(spark, table)
    before = listed(spark, table)
    days = before.groupBy(PARTITION).agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("files_before"),
        F.greatest(F.ceil(F.sum("bytes") / file_bytes), F.lit(1)).cast("int").alias("needed"),
    )
    scattered = days.filter("files_before > needed").select(PARTITION, "needed")
    old = before.join(scattered, PARTITION, "left_semi")
    after = before
    if records := old.agg(F.sum("records")).first()[0]:
        # Each part of a day lies in one task, which writes it into one file.
        part = F.pmod(F.xxhash64(*[name for name in schema.fieldNames() if name != PARTITION]), F.col("needed"))
        rows = read(spark, table, schema, old).join(F.broadcast(scattered), PARTITION).withColumn("_part", part)
        tasks = -(-records // TASK_ROWS)
        merged = _write(rows.repartition(tasks, PARTITION, "_part").select(*schema.fieldNames()), table, f"merged-{uuid.uuid4().hex}")
        _commit(before.join(scattered, PARTITION, "left_anti").unionByName(merged), table, version + 1, batch)
        after = listed(spark, table)
    now = after.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("files_after"))
    return days.join(now, PARTITION).select(PARTITION, "records", "files_before", "files_after")
