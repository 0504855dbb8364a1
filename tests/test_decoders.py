"""Decoders on hand-written responses, including failed and malformed ones."""

import datetime

from pyspark.sql import functions as F

from riskfeeds.operators import countries, disasters, energy, prices, weather
from riskfeeds.sources import payloads as landed_mod
from tests import fixtures as fx


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_commodity_observations_skip_missing_marker(spark):
    df = fx.landed(spark, fx.with_failures("fred", "DCOIL", fx.FRED))
    out = rows(prices.commodity_observations(df))
    assert out == [{"pipeline_date": fx.RUN_DAY, "series_id": "DCOIL", "price_date": fx.RUN_DAY,
                    "price_value": 76.5, "source": "FRED"}]


def test_fx_rates_are_dated_with_the_run_day(spark):
    out = {r["series_id"]: r for r in rows(prices.fx_rates(fx.landed(spark, fx.with_failures("fx", "USD", fx.FX))))}
    assert set(out) == {"FX_USD_EUR", "FX_USD_JPY"}
    assert out["FX_USD_EUR"]["series_name"] == "usd_to_eur" and out["FX_USD_EUR"]["price_value"] == 0.96
    assert out["FX_USD_JPY"]["price_value"] == 157.0
    assert {r["price_date"] for r in out.values()} == {fx.RUN_DAY}


def test_disaster_alerts_trim_and_default(spark):
    out = rows(disasters.disaster_alerts(fx.landed(spark, fx.with_failures("gdacs", "gdacs_0", fx.GDACS))))
    assert len(out) == 2
    first, second = sorted(out, key=lambda r: r["event_id"])
    assert first["event_id"] == "007" and first["event_name"] == "Flood A"
    assert first["severity_value"] == "Level 2" and first["alert_level"] == "Orange"
    assert (first["latitude"], first["longitude"]) == (15.5, 32.5)
    assert second == {
        "event_id": "UNKNOWN", "event_type": "UNKNOWN", "alert_level": "GREEN", "severity_value": None,
        "event_name": "Unknown Event", "description": None, "pub_date": None, "latitude": None,
        "longitude": None, "country": "UNKNOWN", "source": "GDACS", "pipeline_date": fx.RUN_DAY,
    }


def test_alert_first_child_and_entities(spark):
    # Made-up feed with a repeated title, an entity and blank children.
    body = ("<rss><channel><item><title>A &amp; B</title><title>second</title>"
            "<description>   </description><gdacs:eventid> 9 </gdacs:eventid></item></channel></rss>")
    (row,) = rows(disasters.disaster_alerts(fx.landed(spark, [("gdacs", "k", fx.RUN_DAY, 200, body)])))
    assert row["event_name"] == "A & B" and row["description"] is None and row["event_id"] == "9"


def test_earthquakes_and_significance(spark):
    df = fx.landed(spark, fx.with_failures("usgs", "usgs_0", fx.USGS))
    quakes = {r["event_id"]: r for r in rows(disasters.earthquakes(df))}
    a1 = quakes["USGS_a1"]
    assert a1["alert_level"] == "YELLOW" and a1["severity_value"] == "5.6"
    assert a1["pub_date"] == "2025-01-06T00:00:00.123000"
    assert (a1["latitude"], a1["longitude"]) == (38.1, 142.3)
    blank = quakes["USGS_UNKNOWN"]
    assert blank["severity_value"] == "0" and blank["description"] == "Magnitude ? earthquake"
    assert blank["event_name"] == "Unknown Earthquake" and blank["country"] == "UNKNOWN" and blank["pub_date"] is None
    kept = rows(disasters.significant_quakes(disasters.earthquakes(df)))
    assert [r["event_id"] for r in kept] == ["USGS_a1"]


def test_quake_time_window_is_the_utc_run_day(spark):
    day_ms = 1736121600000  # 2025-01-06T00:00:00Z
    feats = ",".join(
        f'{{"properties":{{"code":"{c}","mag":5,"time":{t}}}}}'
        for c, t in [("start", day_ms), ("end", day_ms + 86_400_000 - 1), ("next", day_ms + 86_400_000), ("before", day_ms - 1)]
    )
    df = fx.landed(spark, [("usgs", "k", fx.RUN_DAY, 200, '{"features":[' + feats + "]}")])
    kept = {r["event_id"] for r in rows(disasters.significant_quakes(disasters.earthquakes(df)))}
    assert kept == {"USGS_start", "USGS_end"}
    whole = {r["event_id"]: r["pub_date"] for r in rows(disasters.earthquakes(df))}
    assert whole["USGS_start"] == "2025-01-06T00:00:00"


def test_weather_metrics_by_position(spark):
    df = fx.landed(spark, fx.with_failures("weather", "r1", fx.WEATHER))
    (row,) = rows(weather.weather_observations(df))
    assert row["temp_max_c"] == 4.5 and row["temp_min_c"] == -3.0
    assert row["temp_mean_c"] is None and row["precipitation_mm"] is None and row["wind_max_kmh"] == 60.0


def test_weather_short_arrays_and_empty_time(spark):
    body = '{"daily":{"time":["2025-01-05","2025-01-06"],"temperature_2m_max":[1],"precipitation_sum":["NaN",2]}}'
    empty = '{"daily":{"time":[],"temperature_2m_max":[1]}}'
    df = fx.landed(spark, [("weather", "r", fx.RUN_DAY, 200, body), ("weather", "s", fx.RUN_DAY, 200, empty)])
    out = sorted(rows(weather.weather_observations(df)), key=lambda r: r["observation_date"])
    assert [r["temp_max_c"] for r in out] == [1.0, None]
    assert [r["precipitation_mm"] for r in out] == [None, 2.0]


def test_energy_fallback_and_latest(spark):
    df = fx.landed(spark, [
        ("eia_v2", "S1", datetime.date(2025, 1, 10), 200, fx.EIA_V2),
        ("eia_v2", "S2", datetime.date(2025, 1, 10), 500, "oops"),
        ("eia_v1", "S2", datetime.date(2025, 1, 10), 200, fx.EIA_V1),
        ("eia_v1", "S1", datetime.date(2025, 1, 10), 200, fx.EIA_V1),
        ("eia_v2", "S3", datetime.date(2025, 1, 10), None, None),
        ("eia_v1", "S3", datetime.date(2025, 1, 10), 200, fx.EIA_V1),
    ])
    merged = energy.with_fallback(df, energy.energy_current(df), energy.energy_legacy(df))
    assert {(r["series_id"], r["api_version"]) for r in rows(merged)} == {("S1", "v2"), ("S2", "v1")}
    latest = {r["series_id"]: r for r in rows(energy.latest_observation(merged))}
    assert latest["S1"]["period"] == "2025-01-17" and latest["S1"]["value"] == 411.5
    assert latest["S2"]["period"] == "20250103" and latest["S2"]["value"] == 414.0


def test_energy_null_newest_value_gives_no_row(spark):
    body = '{"response":{"data":[{"period":"2025-01-17","value":null},{"period":"2025-01-10","value":1}]}}'
    df = fx.landed(spark, [("eia_v2", "S", datetime.date(2025, 1, 6), 200, body)])
    merged = energy.with_fallback(df, energy.energy_current(df), energy.energy_legacy(df))
    assert rows(energy.latest_observation(merged)) == []


def test_current_version_periods_are_bounded_by_the_run_day(spark):
    body = '{"response":{"data":[{"period":"2025-01-03","value":5}]}}'
    df = fx.landed(spark, [("eia_v2", "S", datetime.date(2025, 1, 6), 200, body)])
    merged = energy.with_fallback(df, energy.energy_current(df), energy.energy_legacy(df))
    assert rows(energy.latest_observation(merged)) == []


def test_country_profiles_cover_every_tracked_code(spark):
    df = fx.landed(spark, [("countries", "all", fx.RUN_DAY, 200, fx.COUNTRIES),
                           ("worldbank", "NY.GDP.MKTP.CD", fx.RUN_DAY, 200, fx.WORLDBANK)])
    watch = spark.createDataFrame([("UKR", True), ("SGP", False), ("RUS", True)], "country_code STRING, is_hotspot BOOLEAN")
    from riskfeeds.plans.feeds import country_profile_rows

    out = {r["country_code"]: r for r in rows(country_profile_rows(df, watch))}
    assert set(out) == {"UKR", "SGP", "RUS"}
    assert out["UKR"]["borders"] == "POL,ROU" and out["UKR"]["gdp_usd"] == 1.6e11
    assert out["SGP"]["country_name"] == "Unknown" and out["SGP"]["population"] == 0 and out["SGP"]["latitude"] is None
    assert out["RUS"]["borders"] == "" and out["RUS"]["gdp_usd"] is None


def test_last_record_wins_whole(spark):
    body = '[{"cca3":"UKR","region":"A","population":1},{"cca3":"UKR","subregion":"B"}]'
    df = fx.landed(spark, [("countries", "all", fx.RUN_DAY, 200, body)] * 2)
    watch = spark.createDataFrame([("UKR", True)], "country_code STRING, is_hotspot BOOLEAN")
    (row,) = rows(countries.last_country_record(countries.keep_tracked(countries.country_metadata(df), watch)))
    assert row["region"] == "Unknown" and row["subregion"] == "B" and row["population"] == 0


def test_split_reasons_and_law(spark):
    feeds = [("fred", fx.FRED), ("gdacs", fx.GDACS), ("usgs", fx.USGS), ("countries", fx.COUNTRIES)]
    data = [r for feed, body in feeds for r in fx.with_failures(feed, "k", body)]
    data.append(("fred", "shape", fx.RUN_DAY, 200, '{"unexpected":true}'))
    df = fx.landed(spark, data)
    good, rejected = landed_mod.split_payloads(df)
    reasons = {(r["feed"], r["request_key"]): r["reason"] for r in rows(rejected)}
    assert reasons[("fred", "k_t")] == "malformed" and reasons[("gdacs", "k_t")] == "malformed"
    assert reasons[("usgs", "k_e")] == "http_error" and reasons[("countries", "k_n")] == "no_response"
    assert ("fred", "shape") not in reasons
    assert good.count() + rejected.count() == df.count()
    assert good.filter(F.col("status").isNull()).count() == 0


def test_json_must_parse_as_a_whole(spark):
    # Made-up bodies: complete, truncated, trailing text, early close, repeated keys.
    bodies = {'{"a":1}': True, '{"a":1,"a":2}': True, '[1, {"b": [2]}]  ': True, "1": True,
              '{"a":1': False, '{"a":1} xx': False, '{"a":1}, {"b":2}': False, '{"a":1}]': False,
              "": False, "  ": False, "<html/>": False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r[0]: r[1] for r in df.select("body", landed_mod.json_parses(F.col("body"))).collect()}
    assert got == bodies
