"""Physical plans: no Python workers, filters and column pruning at the scan, small
dimensions broadcast, top-k as a group limit."""

import os

import pytest

from riskfeeds.plans import conflict, feeds, reports, warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("query", [
    conflict.stage_conflict_events, feeds.union_prices, feeds.union_disasters, feeds.country_profiles,
    warehouse.stage_energy_data, reports.hotspot_rolling_7d, reports.conflict_duplicate_report,
])
def test_no_python_udf(spark, root, query):
    text = plan(query(spark, root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_disruption_filters_reach_the_scan(spark, root):
    text = plan(conflict.select_disruptions(spark, root))
    assert "In(EventRootCode, [14,17,18,19,20])" in text
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_projection_prunes_scanned_columns(spark, root):
    df = conflict.staged_conflicts(spark, root).select("event_id", "event_date")
    scan = [line for line in plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "ActionGeo_FullName" not in scan and "SOURCEURL" not in scan


def test_catalogue_joins_are_broadcast(spark, root):
    for df in (feeds.attach_series_catalogue(spark, root), feeds.attach_region_catalogue(spark, root),
               feeds.keep_tracked_countries(spark, root)):
        text = plan(df)
        assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_monthly_top_locations_use_a_group_limit(spark, root):
    df = reports.top_conflict_locations(spark, root)
    df.collect()
    assert "WindowGroupLimit" in plan(df)
