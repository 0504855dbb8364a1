"""Approximate summaries of the conflict tables, built on Spark's mergeable sketches
(HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles), so each group is
summarised with partial aggregation and bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds.functions import text


def distinct_actors_per_day(staged: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct cleaned actor names (both sides together) per event day."""
    names = staged.select("event_date", F.explode(F.array("actor1_name", "actor2_name")).alias("name"))
    return names.filter(F.col("name").isNotNull()).groupBy("event_date").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("distinct_actors_estimate")
    )


def goldstein_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of the impact score
    per event type; rank error at most n / accuracy."""
    scored = staged.filter(F.col("goldstein_scale").isNotNull())
    q = F.percentile_approx("goldstein_scale", [0.5, 0.9], accuracy)
    return scored.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "event_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def host_counts(events: DataFrame) -> DataFrame:
    """Rows per lower-cased URL host, with partial aggregation before the shuffle."""
    hosts = events.filter(F.col("SOURCEURL").isNotNull()).select(text.url_host(F.col("SOURCEURL")).alias("host"))
    return hosts.groupBy("host").agg(F.count(F.lit(1)).alias("est_rows"))


def top_hosts(events: DataFrame, share: float = 0.0075) -> DataFrame:
    """Hosts supplying at least ``share`` of the rows with a URL. Counts are exact; the
    share sits between the 0.5% floor and the 1% must-report level."""
    counts = host_counts(events)
    total = events.filter(F.col("SOURCEURL").isNotNull()).count()
    return counts.filter(F.col("est_rows") >= F.lit(share * total))
