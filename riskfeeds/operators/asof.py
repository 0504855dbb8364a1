"""The last known price before a day, without a calendar of days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prices_around(asked: DataFrame, prices: DataFrame, days_after: int = 7) -> DataFrame:
    """``asked`` (series_id, day: each once) with before_date and price_before, the latest price dated before the day,
    however old, and price_after, the latest one dated from the day to ``days_after`` days later. ``prices``
    has series_id, price_date and price_value, one row per series and date.

    Prices and questions are laid on one time line per series, where a question takes the last price that
    comes before it. A series has a few rows for each day of its life, however many events ask for them.
    """
    price = F.struct(F.col("price_date").alias("date"), F.col("price_value").alias("value"))
    line = prices.select("series_id", F.col("price_date").alias("at"), F.lit(1).alias("turn"), price.alias("price"), F.lit(None).cast("date").alias("day"))
    # A question comes before the prices of its own day, and one for the days after comes behind those of its last.
    for name, days, turn in (("before", 0, 0), ("after", days_after, 2)):
        line = line.unionByName(
            asked.select("series_id", F.date_add("day", days).alias("at"), F.lit(turn).alias("turn"), "day"), allowMissingColumns=True
        )
    so_far = Window.partitionBy("series_id").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = line.withColumn("last", F.last("price", ignorenulls=True).over(so_far)).filter(F.col("day").isNotNull())
    at = lambda turn: F.max(F.when(F.col("turn") == turn, F.col("last")))
    found = answers.groupBy("series_id", "day").agg(at(0).alias("before"), at(2).alias("after"))
    return found.select(
        "series_id", "day", F.col("before.date").alias("before_date"), F.col("before.value").alias("price_before"),
        F.when(F.col("after.date") >= F.col("day"), F.col("after.value")).alias("price_after"),
    )


def commodities(listed: Column) -> Column:
    """The names in a comma-separated list, in the form that series names use."""
    names = F.transform(F.split(listed, ","), lambda name: F.replace(F.lower(F.trim(name)), F.lit(" "), F.lit("_")))
    return F.array_distinct(F.transform(F.filter(names, lambda name: name != ""), lambda name: F.when(name.isin("oil", "crude_oil"), "crude").otherwise(name)))


def series_of_commodities(names: DataFrame, series: DataFrame) -> DataFrame:
    """(commodity, series_id, series_name): a series prices the commodities that its name contains as whole words.
    Every run of words in a series name is looked up, so names are joined as they are."""
    words = F.split("series_name", "_")
    runs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(words)),
        lambda start: F.transform(F.sequence(F.lit(1), F.size(words) - start + 1), lambda n: F.array_join(F.slice(words, start, n), "_")),
    ))
    return series.select("series_id", "series_name", F.explode(F.array_distinct(runs)).alias("commodity")).join(names, "commodity", "left_semi")


def supply_threat_prices(threats: DataFrame, changes: DataFrame, days_after: int = 7) -> DataFrame:
    """For each threatened region and day, and each series that prices one of the region's commodities: the last price
    before the day, the last within ``days_after`` days from it, and the move between them in percent.

    ``threats`` are rows of ``region_threats`` and ``changes`` of ``price_daily_change``. Series without an
    earlier price have no row; a series that prices two of the commodities has one.
    """
    own = ["region_id", "day", "conflict_events", "disasters"]
    regions = threats.select("region_id", "commodities_affected").distinct().select("region_id", F.explode(commodities(F.col("commodities_affected"))).alias("commodity"))
    series = changes.groupBy("series_id").agg(F.max("series_name").alias("series_name"))
    priced = series_of_commodities(regions.select("commodity").distinct(), series)
    pairs = threats.select(*own).join(regions.join(priced, "commodity").select("region_id", "series_id", "series_name").distinct(), "region_id")
    around = prices_around(pairs.select("series_id", "day").distinct(), changes.select("series_id", "price_date", "price_value"), days_after)
    move = F.when(F.col("price_before") != 0, 100 * (F.col("price_after") - F.col("price_before")) / F.col("price_before"))
    return pairs.join(around.filter(F.col("before_date").isNotNull()), ["series_id", "day"]).select(
        "region_id", "day", "series_id", "series_name", "conflict_events", "disasters", "before_date", "price_before", "price_after", move.alias("pct_move")
    )
