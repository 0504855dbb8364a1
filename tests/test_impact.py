"""The conflict-to-price estimate on a made-up series with a known slope."""

import datetime as dt

import pytest

from riskfeeds.operators import impact


def test_returns_follow_intensity_over_calendar_days(spark):
    first = dt.date(2024, 1, 1)
    counts = [0, 1, 2, 3, 0, 1, 0, 2, 1, 1]
    day = lambda k: first + dt.timedelta(days=k)
    # Events by AAA, a hotspot; one by BBB on the first day only makes that day covered.
    events = [(f"e{k}-{n}", day(k), "AAA", None) for k, own in enumerate(counts) for n in range(own)] + [("b", first, "BBB", None)]
    staged = spark.createDataFrame(events, "event_id string, event_date date, actor1_country string, actor2_country string")
    prices, value = [], 100.0
    for k in range(len(counts) + 1):
        prices.append(("s", "crude", "OIL", day(k), value))
        value *= 1 + 0.01 * (counts[k] if k < len(counts) else 0)
    prices.append(("s", "crude", "OIL", day(40), 1.0))  # outside the days that events cover
    table = spark.createDataFrame(prices, "series_id string, series_name string, price_category string, price_date date, price_value double")
    spots = spark.createDataFrame([("AAA",)], "country_code string")
    got = {row.horizon_days: row for row in impact.conflict_price_impact(staged, spots, table).collect()}
    assert got[1].n_obs == len(counts)
    assert got[1].beta_per_event == pytest.approx(0.01)
    assert got[1].corr_intensity == pytest.approx(1.0)
    # Mean 1.1 and deviation 0.94: days with more than two events are high.
    assert got[1].high_days == 1 and got[1].mean_return_high_days == pytest.approx(0.03)
