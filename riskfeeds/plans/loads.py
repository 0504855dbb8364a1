"""The daily fact loads, the weekly country refresh, the raw-table checks and the
staging views, over a warehouse folder that holds one sub-folder per raw table.

Prices, disasters, weather and energy are appended per run day (a rerun duplicates
rows, as appends do); callers that rerun days use the replace mode instead. The
conflict table replaces its run days. The country snapshot is overwritten whole.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds import schemas, workspace
from riskfeeds.operators import audit, countries, disasters, energy, prices, weather
from riskfeeds.operators import staging
from riskfeeds.plans import conflict, sinks
from riskfeeds.plans.feeds import country_profile_rows, latest_metadata_day
from riskfeeds.sources import payloads as landed
from riskfeeds.sources import tables

FIXED_INGESTED_AT = conflict.FIXED_INGESTED_AT
REJECTED = "rejected_payloads"

DOMAIN_TABLES = {
    "conflict": "raw_gdelt_events",
    "prices": "raw_commodity_prices",
    "disasters": "raw_disaster_events",
    "weather": "raw_weather_data",
    "energy": "raw_energy_data",
}
DOMAIN_FEEDS = {
    "prices": ("fred", "fx"),
    "disasters": ("gdacs", "usgs"),
    "weather": ("weather",),
    "energy": ("eia_v2", "eia_v1"),
    "countries": ("countries", "worldbank"),
}
# Column holding the summary's source value; other domains report their own name.
DOMAIN_SOURCE = {"prices": "source", "disasters": "source"}

SUMMARY_SCHEMA = schemas.struct(
    ("domain", schemas.STRING), ("pipeline_date", schemas.DATE), ("source", schemas.STRING),
    ("records", schemas.LONG),
)


def path(warehouse: str, name: str) -> str:
    return tables.raw_table_path(warehouse, name)


def _on_days(payloads: DataFrame, days) -> DataFrame:
    return payloads.filter(F.col("pipeline_date").isin(*days)) if days else payloads


def _feeds(payloads: DataFrame, domain: str) -> DataFrame:
    return payloads.filter(F.col("feed").isin(*DOMAIN_FEEDS[domain]))


# Batches: the rows a load writes, stamped and conformed to the raw schema ---------------


def price_batch(payloads: DataFrame, catalogue: DataFrame, ingested_at=None) -> DataFrame:
    return audit.conform(audit.stamp(prices.price_rows(payloads, catalogue), ingested_at), schemas.RAW_COMMODITY_PRICES)


def disaster_batch(payloads: DataFrame, ingested_at=None) -> DataFrame:
    return audit.conform(audit.stamp(disasters.disaster_rows(payloads), ingested_at), schemas.RAW_DISASTER_EVENTS)


def weather_batch(payloads: DataFrame, regions: DataFrame, ingested_at=None) -> DataFrame:
    return audit.conform(audit.stamp(weather.weather_rows(payloads, regions), ingested_at), schemas.RAW_WEATHER_DATA)


def energy_batch(payloads: DataFrame, catalogue: DataFrame, ingested_at=None) -> DataFrame:
    return audit.conform(audit.stamp(energy.energy_rows(payloads, catalogue), ingested_at), schemas.RAW_ENERGY_DATA)


def country_batch(payloads: DataFrame, watchlist: DataFrame, day, ingested_at=None) -> DataFrame:
    profiles = country_profile_rows(payloads.filter(F.col("pipeline_date") == F.lit(day)), watchlist)
    return audit.conform(audit.stamp(profiles, ingested_at), schemas.RAW_COUNTRY_REFERENCE)


# Writing -------------------------------------------------------------------------------


@dataclass
class LoadResult:
    domain: str
    target: str
    summary: list = field(default_factory=list)  # Rows of SUMMARY_SCHEMA, one per day and source
    cleared_days: list = field(default_factory=list)

    def records_by_day(self) -> dict:
        counts = {}
        for row in self.summary:
            counts[row["pipeline_date"]] = counts.get(row["pipeline_date"], 0) + row["records"]
        return counts


def quarantine(payloads: DataFrame, warehouse: str, feeds) -> None:
    """Writes the rejected responses of the given feeds, with their reason, partitioned by
    feed and run day. Each (feed, day) folder is replaced, so reruns do not repeat rejects, and
    a day whose responses are all good now ends without rejects."""
    spark = payloads.sparkSession
    target, keys = path(warehouse, REJECTED), ["feed", "pipeline_date"]
    landed_rows = payloads.filter(F.col("feed").isin(*feeds))
    rejected = landed.with_reason(landed_rows).filter(F.col("reason").isNotNull())
    schema = rejected.drop(*keys).schema
    sinks.ensure_table(spark, f"{target}/feed={feeds[0]}", schema)
    folder = F.concat_ws("/", *(F.concat(F.lit(f"{key}="), F.col(key)) for key in keys))
    folders = lambda df: {row[0] for row in df.select(folder).distinct().collect()}  # one for each feed and day
    # Other loads may be replacing the folders of their feeds at the same time.
    before = folders(spark.read.schema(rejected.schema).parquet(target).filter(F.col("feed").isin(*feeds)))
    for own in before & folders(landed_rows) if before else ():
        sinks.empty_folder(spark, f"{target}/{own}", schema)
    (
        rejected.hint("rebalance", *keys)
        .write.partitionBy(*keys)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(target)
    )


def ensure_raw_tables(spark: SparkSession, warehouse: str) -> None:
    """Creates the raw tables that no load has written yet, without rows."""
    for name, schema in schemas.RAW_TABLES.items():
        sinks.ensure_table(spark, path(warehouse, name), schema, name in schemas.PARTITIONED_RAW_TABLES)


def write_batch(batch: DataFrame, warehouse: str, domain: str, mode: str = "append", days=None) -> LoadResult:
    """Writes one domain's batch and returns its per-day, per-source counts.

    Replacing days: after the write each written day holds exactly the batch's rows, so
    the counts are read back from those days' partitions and the batch is computed once.
    Appending: the day's folders may already hold rows, so the batch is persisted, counted
    and then written from the persisted blocks (recomputed from the deterministic plan
    if an executor is lost). Either way the counts are a few rows per day and source.
    """
    spark = batch.sparkSession
    target = path(warehouse, DOMAIN_TABLES[domain])
    source = DOMAIN_SOURCE.get(domain)
    if mode == "replace":
        written, cleared = sinks.replace_days(batch, target, days)
        summary = []
        if written:
            raw = tables.read_raw(spark, warehouse, DOMAIN_TABLES[domain])
            summary = sinks.day_counts(raw.filter(F.col("pipeline_date").isin(*written)), domain, source).collect()
        return LoadResult(domain, target, summary, cleared)
    if mode != "append":
        raise ValueError(f"unknown write mode {mode!r}")
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = sinks.day_counts(batch, domain, source).collect()
        if summary:
            sinks.append(batch, target)
    finally:
        batch.unpersist()
    return LoadResult(domain, target, summary, [])


def load_domain(spark: SparkSession, root: str, warehouse: str, domain: str, days=None,
                ingested_at=None, mode: str = "append") -> LoadResult:
    """One daily fact load over the given run days (every landed day when None)."""
    if domain == "conflict":
        events = tables.gdelt_events(spark, root)
        hotspots = tables.hotspots(tables.country_watchlist(spark, root))
        days = conflict.event_days(events) if days is None else days
        batch = conflict.conflict_batch(events, hotspots, ingested_at, days)
        return write_batch(batch, warehouse, domain, "replace", days)
    payloads = _on_days(_feeds(tables.payloads(spark, root), domain), days)
    quarantine(payloads, warehouse, DOMAIN_FEEDS[domain])
    if domain == "prices":
        batch = price_batch(payloads, tables.series_catalogue(spark, root), ingested_at)
    elif domain == "disasters":
        batch = disaster_batch(payloads, ingested_at)
    elif domain == "weather":
        batch = weather_batch(payloads, tables.region_catalogue(spark, root), ingested_at)
    elif domain == "energy":
        batch = energy_batch(payloads, tables.series_catalogue(spark, root), ingested_at)
    else:
        raise ValueError(f"unknown domain {domain!r}")
    return write_batch(batch, warehouse, domain, mode, days)


def refresh_countries(spark: SparkSession, root: str, warehouse: str, day=None, ingested_at=None):
    """Weekly country refresh: rebuilds the snapshot for ``day`` (default: the latest day
    whose metadata yields a tracked code) and overwrites the table. When no tracked code
    decodes, nothing is written and the previous snapshot stays. Returns the load's result, or
    None if nothing was written."""
    payloads = _on_days(_feeds(tables.payloads(spark, root), "countries"), [day] if day else None)
    quarantine(payloads, warehouse, DOMAIN_FEEDS["countries"])
    return _write_snapshot(payloads, tables.country_watchlist(spark, root), warehouse, ingested_at)


def _write_snapshot(payloads: DataFrame, watchlist: DataFrame, warehouse: str, ingested_at) -> LoadResult | None:
    """Overwrites the snapshot with the profiles of the latest day of ``payloads`` that names a tracked country."""
    day = latest_metadata_day(payloads, watchlist)
    if day is None:
        return None
    target = path(warehouse, "raw_country_reference")
    sinks.replace_snapshot(country_batch(payloads, watchlist, day, ingested_at), target)
    snapshot = tables.read_raw(payloads.sparkSession, warehouse, "raw_country_reference")
    return LoadResult("countries", target, sinks.day_counts(snapshot, "countries").collect())


def replay_country_refreshes(spark: SparkSession, root: str, warehouse: str, ingested_at=None) -> DataFrame:
    """Runs the country refresh for every landed day of its feeds, oldest first. Reports for each run
    whether a snapshot was written, its rows, and the day of the snapshot that then stands."""
    payloads, watchlist = _feeds(tables.payloads(spark, root), "countries"), tables.country_watchlist(spark, root)
    quarantine(payloads, warehouse, DOMAIN_FEEDS["countries"])
    report, standing = [], None
    for day in run_days(spark, root, DOMAIN_FEEDS["countries"]):
        result = _write_snapshot(_on_days(payloads, [day]), watchlist, warehouse, ingested_at)
        standing = day if result else standing
        report.append((day, "success" if result else "no_data", sum(result.records_by_day().values()) if result else 0, standing))
    return spark.createDataFrame(report, "pipeline_date date, status string, records bigint, snapshot_date date")


def run_days(spark: SparkSession, root: str, feeds=None) -> list:
    """Every run day present in the landing table, or on which one of ``feeds`` landed (a short
    list: one entry per day)."""
    landed_rows = tables.payloads(spark, root)
    landed_rows = landed_rows.filter(F.col("feed").isin(*feeds)) if feeds else landed_rows
    rows = landed_rows.select("pipeline_date").distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def run_loads(spark: SparkSession, root: str, warehouse: str, days=None, ingested_at=None,
              domains=tuple(DOMAIN_TABLES), parallel: int = 5) -> dict:
    """Runs several domain loads at once. The loads are independent Spark jobs over
    different feeds and tables; submitting them from a few driver threads keeps the
    cluster busy while one load commits its files. Returns LoadResult by domain."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(domains)))) as pool:
        futures = {d: pool.submit(load_domain, spark, root, warehouse, d, days, ingested_at) for d in domains}
        return {d: f.result() for d, f in futures.items()}


def refresh_daily_run(spark: SparkSession, root: str, warehouse: str, days=None, ingested_at=None) -> DataFrame:
    """Runs the five daily loads for the run days and reports, per domain and day, whether
    rows were loaded and how many. The conflict domain always reports success."""
    days = sorted(days) if days else run_days(spark, root)
    report = []
    results = run_loads(spark, root, warehouse, days, ingested_at)
    for domain in DOMAIN_TABLES:
        counts = results[domain].records_by_day()
        for day in days:
            n = counts.get(day, 0)
            status = "success" if n > 0 or domain == "conflict" else "no_data"
            report.append((domain, day, status, n))
    schema = schemas.struct(
        ("domain", schemas.STRING), ("pipeline_date", schemas.DATE), ("status", schemas.STRING),
        ("records", schemas.LONG),
    )
    return spark.createDataFrame(report, schema)


def build_warehouse(spark: SparkSession, root: str, warehouse: str | None = None, ingested_at=FIXED_INGESTED_AT):
    """All five daily loads over every day, plus the country refresh, into a new folder.
    Returns (warehouse, load results by domain)."""
    warehouse = warehouse or workspace.new_folder(spark, "warehouse")
    with ThreadPoolExecutor(max_workers=1) as pool:
        countries_done = pool.submit(refresh_countries, spark, root, warehouse, None, ingested_at)
        results = run_loads(spark, root, warehouse, None, ingested_at)
        countries_done.result()
    ensure_raw_tables(spark, warehouse)
    return warehouse, results


# Staging views -------------------------------------------------------------------------

def read_raw_or_empty(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A raw table, or an empty one of its schema when no load has written it yet."""
    try:
        return tables.read_raw(spark, warehouse, name)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schemas.RAW_TABLES[name])


def publish_views(spark: SparkSession, warehouse: str) -> list:
    """Registers each raw table and the six staging views as SQL views over the table
    folders. SQL views are resolved at query time, so rows appended later appear
    without republishing. Tables that no load has written yet are created without rows.
    Returns the staging view names."""
    ensure_raw_tables(spark, warehouse)
    for name, schema in schemas.RAW_TABLES.items():
        cols = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields)
        folder = path(warehouse, name).replace("`", "``")
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT {cols} FROM parquet.`{folder}`")
    for view, stage in staging.STAGES.items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS {stage.sql(stage.raw_table)}")
    return list(staging.STAGES)
