"""Writing raw tables: append, replace given run days, replace a whole snapshot, and
the per-day load summary.

Fact tables are Parquet folders partitioned by ``pipeline_date``, so readers prune
to the days they ask for and a rerun touches only its own days.
"""

import datetime
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "pipeline_date"


def _writer(df: DataFrame):
    """Rows are rebalanced by day before writing, so each day is written by few tasks
    into few files instead of one file per input task and day. Rebalancing is adaptive:
    a day holding a large share of the rows is split over several tasks rather than
    landing in one."""
    balanced = df.hint("rebalance", PARTITION)
    return balanced.write.partitionBy(PARTITION).option("maxRecordsPerFile", 5_000_000)


def append(df: DataFrame, target: str) -> None:
    """Appends under the batch's schema, partitioned by run day. A rerun duplicates rows."""
    _writer(df).mode("append").parquet(target)


def _table_exists(spark: SparkSession, target: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def _day_folder(target: str, day: datetime.date) -> str:
    return f"{target.rstrip('/')}/{PARTITION}={day.isoformat()}"


def replace_days(df: DataFrame, target: str, days: Iterable[datetime.date] | None = None):
    """Replaces run days with the batch and leaves every other day as it was.

    Days with rows are replaced by one dynamic partition overwrite; the write reports
    which days it held through an observed metric, so the batch is computed once. A
    given day without rows is cleared by overwriting its folder with an empty file of
    the batch's schema. With ``days`` None, the days the batch holds are replaced and
    nothing is cleared. Rows dated outside given days are not written. Running the same
    batch again gives the same table. Returns (written days, cleared days).
    """
    spark = df.sparkSession
    batch = df
    if days is not None:
        days = sorted(set(days))
        batch = df.filter(F.col(PARTITION).isin(*days)) if days else df.limit(0)
    observed = Observation(f"written_days_{uuid.uuid4().hex}")
    batch = batch.observe(observed, F.collect_set(PARTITION).alias("days"))
    (
        _writer(batch)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(target)
    )
    written = _observed_days(observed)
    cleared = []
    data_schema = T.StructType([f for f in df.schema.fields if f.name != PARTITION])
    for day in days or []:
        if day not in written and empty_folder(spark, _day_folder(target, day), data_schema):
            cleared.append(day)
    return written, cleared


def _observed_days(observed: Observation) -> list:
    """The observed days of a finished write. A batch that turns out empty is planned away with its
    metrics, which Spark then fails to hand over; it held no days."""
    try:
        return sorted(observed.get["days"])
    except Py4JJavaError:
        return []


def empty_folder(spark: SparkSession, folder: str, schema: T.StructType) -> bool:
    """Overwrites a folder of a table, if it exists, with a file without rows."""
    if not _table_exists(spark, folder):
        return False
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)
    return True


def ensure_table(spark: SparkSession, target: str, schema: T.StructType, partitioned: bool = True) -> None:
    """Creates a table without rows where none exists yet, so that readers and views find its columns."""
    if _table_exists(spark, target):
        return
    fields = [f for f in schema.fields if not (partitioned and f.name == PARTITION)]
    folder = _day_folder(target, datetime.date(1970, 1, 1)) if partitioned else target
    spark.createDataFrame([], T.StructType(fields)).write.mode("append").parquet(folder)


def replace_snapshot(df: DataFrame, target: str) -> None:
    """Replaces the whole table; no row of the previous snapshot remains."""
    df.write.mode("overwrite").parquet(target)


def day_counts(df: DataFrame, domain: str, source=None) -> DataFrame:
    """Rows per run day and source value, as (domain, pipeline_date, source, records)."""
    src = F.col(source) if isinstance(source, str) and source in df.columns else F.lit(source or domain.upper())
    return (
        df.groupBy(F.col(PARTITION), src.alias("source"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.lit(domain).alias("domain"), PARTITION, "source", "records")
    )
