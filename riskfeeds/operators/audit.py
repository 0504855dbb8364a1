"""Audit stamps and conformance to the declared raw schemas."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfeeds.functions import numbers


def ingest_stamp(ingested_at=None) -> Column:
    """The load's ingestion time: a fixed value (text ``yyyy-MM-dd HH:mm:ss`` in the session
    zone, or a datetime) so that reruns give identical rows, else the query's start time."""
    if ingested_at is None:
        return F.current_timestamp()
    if isinstance(ingested_at, datetime.datetime):
        ingested_at = ingested_at.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(ingested_at)))


def stamp(df: DataFrame, ingested_at=None, pipeline_date: Column | None = None) -> DataFrame:
    """Adds ``ingested_at`` and, when given, ``pipeline_date`` (otherwise the existing one)."""
    stamped = df.withColumn("ingested_at", ingest_stamp(ingested_at))
    if pipeline_date is not None:
        stamped = stamped.withColumn("pipeline_date", pipeline_date)
    return stamped


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the declared columns, in order and type. Values that the type cannot hold
    become NULL, and NaN or infinite doubles become NULL, so one bad value never fails
    the batch."""
    cols = []
    for field in schema.fields:
        value = F.col(field.name)
        source_type = df.schema[field.name].dataType
        if source_type != field.dataType:
            value = value.try_cast(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = numbers.nan_to_null(value)
        cols.append(value.alias(field.name))
    return df.select(*cols)
