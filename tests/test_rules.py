"""Every classification threshold on both sides and with NULL, and the text helpers."""

import pytest
from pyspark.sql import functions as F

from riskfeeds.functions import rules, text
from riskfeeds.operators import staging


def classify(spark, rule, values, dtype="double"):
    if dtype == "double":
        values = [None if v is None else float(v) for v in values]
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(rules.case_column("x", rule)).collect()]


@pytest.mark.parametrize("rule,values,dtype,expected", [
    (rules.SEVERITY_LEVEL, [-8, -7.9, -5, -4.9, -2, -1.9, 10, None], "double",
     ["EXTREME", "HIGH", "HIGH", "MODERATE", "MODERATE", "LOW", "LOW", "LOW"]),
    (rules.PRECIPITATION_LEVEL, [0, -1, 4.9, 5, 19.9, 20, None], "double",
     ["DRY", "LIGHT", "LIGHT", "MODERATE", "MODERATE", "HEAVY", "HEAVY"]),
    (rules.WIND_SEVERITY, [90.1, 90, 60.1, 60, 30.1, 30, None], "double",
     ["EXTREME", "HIGH", "HIGH", "MODERATE", "MODERATE", "LOW", "LOW"]),
    (rules.TRADE_VULNERABILITY, [100.1, 100, 60.1, 60, 30.1, 30, None], "double",
     ["EXTREME", "HIGH", "HIGH", "MODERATE", "MODERATE", "LOW", "LOW"]),
    (rules.PRICE_CATEGORY, ["gasoil", "natural_gas", "usd_to_eur", "usdxto", "CRUDE", None], "string",
     ["OIL", "GAS", "CURRENCY", "CURRENCY", "OTHER", "OTHER"]),
    (rules.PRICE_TYPE, ["FRANKFURTER", "FRED", None], "string", ["CURRENCY", "COMMODITY", "COMMODITY"]),
    (rules.METRIC_CATEGORY, ["production_stocks", "imports_production", "x_utilization", "imports", "exports", None],
     "string", ["INVENTORY", "PRODUCTION", "UTILIZATION", "IMPORTS", "OTHER", "OTHER"]),
])
def test_thresholds(spark, rule, values, dtype, expected):
    assert classify(spark, rule, values, dtype) == expected


def test_alert_scores_after_trimming(spark):
    raw = spark.createDataFrame(
        [(e, lvl) for e, lvl in [("a", " red "), ("b", "Orange"), ("c", "GREEN"), ("d", "YELLOW"), ("e", None)]],
        "event_id STRING, alert_level STRING",
    )
    for c in ("event_type", "severity_value", "event_name", "description", "pub_date", "country", "source"):
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    for c in ("latitude", "longitude"):
        raw = raw.withColumn(c, F.lit(None).cast("double"))
    raw = raw.withColumn("ingested_at", F.current_timestamp()).withColumn("pipeline_date", F.current_date())
    out = {r["event_id"]: r["alert_severity_score"] for r in staging.stage_disasters(raw).collect()}
    assert out == {"a": 3, "b": 2, "c": 1, "d": 0, "e": 0}


def test_event_types_are_exact(spark):
    df = spark.createDataFrame([(c,) for c in ["14", "17", "18", "19", "20", " 14", "140", "04", None]], "c string")
    got = [r[0] for r in df.select(rules.event_type(F.col("c"))).collect()]
    assert got == ["PROTEST", "COERCE", "ASSAULT", "FIGHT", "MASS_VIOLENCE", "OTHER", "OTHER", "OTHER", "OTHER"]


@pytest.mark.parametrize("name,expected", [
    ("AL-KARUM BRIGADE", "Al-Karum Brigade"),
    ("O'DARRA CLAN", "O'darra Clan"),
    ("ÖSTVAL COUNCIL", "Östval Council"),
    ("DOUBLE  SPACE", "Double  Space"),
    ("u.s. army", "U.S. Army"),
    ("x\tY-z", "X\tY-Z"),
    ("", ""),
    (None, None),
])
def test_title_case_by_runs(spark, name, expected):
    df = spark.createDataFrame([(name,)], "n string")
    column = df.select(text.title_case(F.col("n"))).first()[0]
    sql = df.selectExpr(text.title_case_sql("n")).first()[0]
    assert column == expected and sql == expected


def test_unicode_trim_and_upper(spark):
    df = spark.createDataFrame([("  chn\t",), ("ukr ",), (" rus　",)], "c string")
    assert [r[0] for r in df.selectExpr(text.upper_strip_sql("c")).collect()] == ["CHN", "UKR", "RUS"]
    assert [r[0] for r in df.select(text.upper_strip(F.col("c"))).collect()] == ["CHN", "UKR", "RUS"]


def test_gdp_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1_005_000_000.0,), (None,)], "g double")
    assert [r[0] for r in df.selectExpr("round(g / 1e9, 2)").collect()] == [1.01, None]
