"""Data-quality reports: repeated conflict events, feed health, late event days, and gaps to fetch again."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfeeds.functions import dates
from riskfeeds.sources import payloads as landed


def _row_fingerprint(df: DataFrame, exclude=()) -> list:
    """Two independent hashes of all columns, with a null flag beside each value so that
    NULLs in different columns cannot cancel out. NaN hashes as one value."""
    cols = []
    for c in df.columns:
        if c in exclude:
            continue
        cols += [F.col(c), F.col(c).isNull()]
    return [F.xxhash64(*cols), F.hash(*cols)]


def duplicate_events(events: DataFrame, id_column: str = "GLOBALEVENTID") -> DataFrame:
    """Event ids delivered more than once, with the number of copies and whether all
    copies are equal in every column.

    Only the id and a 96-bit row fingerprint cross the shuffle, not whole rows; copies
    are identical exactly when every copy carries the same fingerprint.
    """
    long_hash, int_hash = _row_fingerprint(events, exclude=(id_column,))
    keyed = events.select(id_column, long_hash.alias("h1"), int_hash.alias("h2"))
    grouped = keyed.groupBy(id_column).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("h1").alias("h1_min"), F.max("h1").alias("h1_max"),
        F.min("h2").alias("h2_min"), F.max("h2").alias("h2_max"),
    )
    repeated = grouped.filter(F.col("copies") > 1)
    same = (F.col("h1_min") == F.col("h1_max")) & (F.col("h2_min") == F.col("h2_max"))
    return repeated.select(id_column, "copies", same.alias("identical"))


def feed_health(payloads: DataFrame) -> DataFrame:
    """Per feed and run day: responses landed, good, rejected by reason, and repeats
    (rows beyond the first for the same request key)."""
    tagged = landed.with_reason(payloads)
    reason = F.col("reason")
    return tagged.groupBy("feed", "pipeline_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(reason.isNull()).alias("good"),
        F.count_if(reason == landed.NO_RESPONSE).alias("no_response"),
        F.count_if(reason == landed.HTTP_ERROR).alias("http_error"),
        F.count_if(reason == landed.MALFORMED).alias("malformed"),
        (F.count(F.lit(1)) - F.count_distinct("request_key")).alias("repeats"),
    )


def late_event_days(disruptions: DataFrame, max_delay_days: int = 1) -> DataFrame:
    """(arrival day, event day) pairs with rows that arrived more than ``max_delay_days``
    after their event day, so the event day's load ran without them."""
    arrival = dates.yyyymmddhhmmss_to_date(F.col("DATEADDED"))
    event = dates.yyyymmdd_to_date(F.col("SQLDATE"))
    rows = disruptions.select(arrival.alias("arrival_date"), event.alias("event_date"), "GLOBALEVENTID")
    late = rows.filter(F.datediff("arrival_date", "event_date") > max_delay_days)
    return late.groupBy("arrival_date", "event_date").agg(
        F.count(F.lit(1)).alias("late_rows"), F.count_distinct("GLOBALEVENTID").alias("late_events")
    )


def response_gaps(payloads: DataFrame, series: DataFrame, regions: DataFrame) -> DataFrame:
    """Runs of run days on which a watched series, region or the exchange rates lack a good response.

    Energy series take a current answer, or a legacy one on days when the current version
    answered with an error. Run days are numbered in order, and a gap lies between two
    answered numbers that don't follow each other, so no grid of keys and days is built.
    """
    days = payloads.select("pipeline_date").distinct()
    days = days.select("pipeline_date", F.row_number().over(Window.orderBy("pipeline_date")).alias("number"))  # one row for each day
    watched = series.filter(F.col("feed").isin("fred", "eia")).select("feed", F.col("series_id").alias("request_key"))
    watched = watched.unionByName(regions.select(F.lit("weather").alias("feed"), F.col("region_id").alias("request_key")))
    watched = watched.unionByName(payloads.sparkSession.createDataFrame([("fx", "USD")], watched.schema))

    legacy, current = F.col("feed") == "eia_v1", F.col("feed") == "eia_v2"
    tagged = landed.with_reason(payloads.filter(F.col("feed").isin("fred", "fx", "weather", "eia_v1", "eia_v2")))
    tagged = tagged.select(
        F.when(legacy | current, "eia").otherwise(F.col("feed")).alias("feed"), "request_key", "pipeline_date",
        legacy.alias("legacy"), (current & F.coalesce(F.col("status") != 200, F.lit(False))).alias("failed"),
        F.col("reason").isNull().alias("good"),
    )
    answered = tagged.groupBy("feed", "request_key", "pipeline_date").agg(
        F.bool_or(F.col("good") & ~F.col("legacy")).alias("own"), F.bool_or(F.col("good") & F.col("legacy")).alias("older"),
        F.bool_or("failed").alias("failed"),
    ).filter(F.col("own") | (F.col("older") & F.col("failed")))
    numbers = answered.join(days, "pipeline_date").select("feed", "request_key", "number")
    end = watched.select("feed", "request_key", F.lit(days.count() + 1).cast("int").alias("number"))
    numbers = numbers.join(watched, ["feed", "request_key"], "left_semi").unionByName(end)
    before = F.lag("number", 1, 0).over(Window.partitionBy("feed", "request_key").orderBy("number"))
    gaps = numbers.withColumn("first", before + 1).withColumn("last", F.col("number") - 1).filter("first <= last")
    bound = lambda name, column: days.select(F.col("number").alias(name), F.col("pipeline_date").alias(column))
    return gaps.join(bound("first", "gap_start"), "first").join(bound("last", "gap_end"), "last").select(
        "feed", "request_key", "gap_start", "gap_end", (F.col("last") - F.col("first") + 1).cast("long").alias("run_days")
    )
