"""One event may hold a large share of a log: its rows must not all meet in one task."""

from __future__ import annotations

import pytest

from boostlens import jobs

from .conftest import data_dir

REPORTS = ["approx_event_reach", "event_reach_rollup", "hourly_event_impressions",
           "boost_window_leakage", "event_funnel_by_surface", "package_event_cost"]


@pytest.fixture
def large_dimensions(spark):
    """Joins as they run when the promoted events are too many to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("name", REPORTS)
def test_event_joins_deal_out_hot_events(spark, large_dimensions, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "SortMergeJoin [artist_event_int_id" in line]
    assert joins and all("_group" in line for line in joins)
    # Grouping by event starts anew from partial counts instead of the join's partitioning.
    above = plan[:plan.index(joins[0])]
    assert "Exchange hashpartitioning(event_id" in above and "partial_" in above
