"""Scans of the source tables and the raw tables, always with a declared schema."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds import schemas


def source_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the source tables (events, landed payloads, catalogues) under ``root``."""
    if name not in schemas.SOURCE_TABLES:
        raise ValueError(f"unknown source table {name!r}; known: {sorted(schemas.SOURCE_TABLES)}")
    return spark.read.schema(schemas.SOURCE_TABLES[name]).parquet(source_path(root, name))


def gdelt_events(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "gdelt_events")


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "payloads")


def series_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "series_catalogue")


def region_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "region_catalogue")


def country_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "country_watchlist")


def hotspots(watchlist: DataFrame) -> DataFrame:
    """Watchlist codes flagged as hotspots, one column ``country_code``."""
    return watchlist.filter(F.col("is_hotspot")).select("country_code")


def raw_table_path(warehouse: str, name: str) -> str:
    return os.path.join(warehouse, name)


def read_raw(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Scan one of the six raw tables by name with its declared column names, order and
    types. Partitioned tables are read with partition discovery on ``pipeline_date``."""
    if name not in schemas.RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}; known: {list(schemas.RAW_TABLES)}")
    schema = schemas.RAW_TABLES[name]
    path = raw_table_path(warehouse, name)
    reader = spark.read.schema(schema)
    if name in schemas.PARTITIONED_RAW_TABLES:
        reader = reader.option("basePath", path)
    return reader.parquet(path).select(*schema.fieldNames())
