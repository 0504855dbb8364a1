"""Named queries that run the loads into a fresh warehouse folder and read the result
back, plus the checks over the raw tables and the staging views. Each takes
(spark, root), where root holds the source tables."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfeeds import schemas, workspace
from riskfeeds.operators import staging
from riskfeeds.plans import conflict, loads, sinks
from riskfeeds.sources import tables

FIXED = loads.FIXED_INGESTED_AT


def _fresh(spark: SparkSession, name: str) -> str:
    return workspace.new_folder(spark, name)


def _write_summary(spark: SparkSession, warehouse: str, result: loads.LoadResult) -> None:
    summary = spark.createDataFrame([tuple(row) for row in result.summary], loads.SUMMARY_SCHEMA)
    summary.coalesce(1).write.parquet(f"{warehouse}/load_summary")


def _load_and_read(spark: SparkSession, root: str, domain: str) -> DataFrame:
    """The raw table after one load of every landed day. The load's summary is written beside it."""
    warehouse = _fresh(spark, f"load_{domain}")
    _write_summary(spark, warehouse, loads.load_domain(spark, root, warehouse, domain, None, FIXED))
    return loads.read_raw_or_empty(spark, warehouse, loads.DOMAIN_TABLES[domain])


def load_commodity_prices(spark: SparkSession, root: str) -> DataFrame:
    return _load_and_read(spark, root, "prices")


def load_disaster_events(spark: SparkSession, root: str) -> DataFrame:
    return _load_and_read(spark, root, "disasters")


def load_weather_observations(spark: SparkSession, root: str) -> DataFrame:
    return _load_and_read(spark, root, "weather")


def load_energy_data(spark: SparkSession, root: str) -> DataFrame:
    return _load_and_read(spark, root, "energy")


def append_raw_days(spark: SparkSession, root: str) -> DataFrame:
    """The price table after appending the same batch twice: every row twice."""
    warehouse = _fresh(spark, "append_twice")
    for _ in range(2):
        loads.load_domain(spark, root, warehouse, "prices", None, FIXED)
    return tables.read_raw(spark, warehouse, "raw_commodity_prices")


def _january_2024(days) -> list:
    return [d for d in days if d.year == 2024 and d.month == 1]


def reload_price_days(spark: SparkSession, root: str) -> DataFrame:
    """Load every day, then reload the January 2024 run days: each holds its batch once."""
    warehouse = _fresh(spark, "reload_prices")
    loads.load_domain(spark, root, warehouse, "prices", None, FIXED)
    reload = _january_2024(loads.run_days(spark, root))
    if reload:
        loads.load_domain(spark, root, warehouse, "prices", reload, FIXED, mode="replace")
    return tables.read_raw(spark, warehouse, "raw_commodity_prices")


def replace_conflict_days(spark: SparkSession, root: str) -> DataFrame:
    """Every valid day loaded, then the days of January 2024 replaced by a batch of
    root code 20 only; January days without such rows end empty."""
    events = tables.gdelt_events(spark, root)
    hotspots = tables.hotspots(tables.country_watchlist(spark, root))
    target = _fresh(spark, "raw_gdelt_events")
    conflict.load_conflict_days(events, hotspots, target, None, FIXED)
    january = [datetime.date(2024, 1, 1) + datetime.timedelta(days=i) for i in range(31)]
    batch = conflict.conflict_batch(events, hotspots, FIXED, january, root_codes=("20",))
    sinks.replace_days(batch, target, january)
    return spark.read.schema(schemas.RAW_GDELT_EVENTS).parquet(target)


def refresh_country_reference(spark: SparkSession, root: str) -> DataFrame:
    """The country snapshot after one refresh. The load's summary is written beside it."""
    warehouse = _fresh(spark, "countries")
    result = loads.refresh_countries(spark, root, warehouse, None, FIXED)
    if result:
        _write_summary(spark, warehouse, result)
    return loads.read_raw_or_empty(spark, warehouse, "raw_country_reference")


def replace_country_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot after writing the earliest day's profiles, then the latest day's."""
    payloads = tables.payloads(spark, root)
    watchlist = tables.country_watchlist(spark, root)
    bounds = payloads.filter(F.col("feed").isin("countries", "worldbank")).agg(
        F.min("pipeline_date"), F.max("pipeline_date")
    ).first()
    target = loads.path(_fresh(spark, "snapshot"), "raw_country_reference")
    for day in (bounds[0], bounds[1]):
        if day is not None:
            sinks.replace_snapshot(loads.country_batch(payloads, watchlist, day, FIXED), target)
    return spark.read.schema(schemas.RAW_COUNTRY_REFERENCE).parquet(target)


def replay_country_refreshes(spark: SparkSession, root: str) -> DataFrame:
    """The report of one country refresh for each landed week, in order."""
    return loads.replay_country_refreshes(spark, root, _fresh(spark, "replayed_countries"), FIXED)


def refresh_daily(spark: SparkSession, root: str) -> DataFrame:
    return loads.refresh_daily_run(spark, root, _fresh(spark, "daily"), None, FIXED)


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows each daily load wrote, per domain, run day and source."""
    warehouse = _fresh(spark, "summary")
    rows = []
    for result in loads.run_loads(spark, root, warehouse, None, FIXED).values():
        rows.extend(result.summary)
    return spark.createDataFrame([tuple(r) for r in rows], loads.SUMMARY_SCHEMA)


def _built(spark: SparkSession, root: str) -> str:
    warehouse, _ = loads.build_warehouse(spark, root, _fresh(spark, "warehouse"), FIXED)
    return warehouse


def stamp_audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """The ingestion stamp and row count per fact table and run day."""
    warehouse = _fresh(spark, "stamps")
    loads.run_loads(spark, root, warehouse, None, FIXED)
    parts = [
        loads.read_raw_or_empty(spark, warehouse, name)
        .groupBy("pipeline_date")
        .agg(F.min("ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "pipeline_date", "ingested_at", "rows")
        for name in loads.DOMAIN_TABLES.values()
    ]
    return reduce(DataFrame.unionByName, parts)


def read_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the six raw tables, each read with its declared schema."""
    warehouse = _built(spark, root)
    parts = [
        tables.read_raw(spark, warehouse, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(schema.fields)).alias("column_count")
        )
        for name, schema in schemas.RAW_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def conform_raw_schema(spark: SparkSession, root: str) -> DataFrame:
    """Column names and types as found in the written files, and the number of NaN or
    infinite values per column (zero once conformed)."""
    warehouse = _built(spark, root)
    parts = []
    for name in schemas.RAW_TABLES:
        found = spark.read.parquet(tables.raw_table_path(warehouse, name))
        declared = schemas.RAW_TABLES[name].fieldNames()
        found = found.select(*declared)
        counts = []
        for field in found.schema.fields:
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                bad = F.isnan(field.name) | (F.abs(field.name) == float("inf"))
                counts.append(F.count_if(bad).alias(field.name))
            else:
                counts.append(F.lit(0).cast("long").alias(field.name))
        totals = found.agg(*counts)
        entries = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(schemas.ddl_type(field.dataType)).alias("data_type"),
                F.col(field.name).cast("long").alias("non_finite"),
            )
            for i, field in enumerate(found.schema.fields)
        ]
        parts.append(
            totals.select(F.explode(F.array(*entries)).alias("c")).select(
                F.lit(name).alias("table_name"), "c.column_name", "c.position", "c.data_type", "c.non_finite"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def publish_staging_views(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the six staging views over a freshly built warehouse and counts each."""
    warehouse = _built(spark, root)
    views = loads.publish_views(spark, warehouse)
    parts = [
        spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(v).alias("view_name"), "row_count")
        for v in views
    ]
    return reduce(DataFrame.unionByName, parts)


# Staged rows, computed from the load batches without writing them ----------------------


def stage_commodity_prices(spark: SparkSession, root: str) -> DataFrame:
    batch = loads.price_batch(tables.payloads(spark, root), tables.series_catalogue(spark, root), FIXED)
    return staging.stage_prices(batch)


def stage_disaster_events(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_disasters(loads.disaster_batch(tables.payloads(spark, root), FIXED))


def stage_weather_data(spark: SparkSession, root: str) -> DataFrame:
    batch = loads.weather_batch(tables.payloads(spark, root), tables.region_catalogue(spark, root), FIXED)
    return staging.stage_weather(batch)


def stage_energy_data(spark: SparkSession, root: str) -> DataFrame:
    batch = loads.energy_batch(tables.payloads(spark, root), tables.series_catalogue(spark, root), FIXED)
    return staging.stage_energy(batch)


def stage_country_reference(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_countries(refresh_country_reference(spark, root))
