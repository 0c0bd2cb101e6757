"""The models over the odd tables (nulls, repeats, repeated keys), the facts numbered or
tiled globally, and the shape of the physical plans."""

from __future__ import annotations

import pytest

from boostlens import jobs
from boostlens.plans import engagement_sql

from .conftest import assert_same_rows, data_dir, duck_for, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def odd_duck():
    return duck_for("odd")


def test_click_ids(spark, duck):
    df = jobs.fct_event_click(spark, data_dir("sf0.01"))
    body = engagement_sql.FCT_EVENT_CLICK_BODY_SQL
    assert rows_of_spark(df, ("click_id", "updated_at")) == rows_of_duck(
        duck, body, ("click_id",))[0]
    got = df.select("click_id", "clicked_at", "event_id", "fan_id").collect()
    assert sorted(r.click_id for r in got) == list(range(1, len(got) + 1))
    ordered = [((r.clicked_at is None, r.clicked_at), (r.event_id is None, r.event_id),
                (r.fan_id is None, r.fan_id)) for r in sorted(got, key=lambda r: r.click_id)]
    assert ordered == sorted(ordered)


def test_inventory_tiles(spark, duck):
    df = jobs.fct_boost_event_inventory(spark, data_dir("sf0.01"))
    body = engagement_sql.FCT_BOOST_EVENT_INVENTORY_BODY_SQL
    assert rows_of_spark(df, ("size_quintile", "updated_at")) == rows_of_duck(
        duck, body, ("size_quintile",))[0]
    got = df.select("size_quintile", "lifetime_impressions").collect()
    n = len(got)
    sizes = [sum(1 for r in got if r.size_quintile == t) for t in range(1, 6)]
    assert sizes == [n // 5 + (1 if t < n % 5 else 0) for t in range(5)]
    for t in range(1, 5):
        hi = max(r.lifetime_impressions for r in got if r.size_quintile == t)
        lo = min(r.lifetime_impressions for r in got if r.size_quintile == t + 1)
        assert hi <= lo


def test_daily_fact(spark, duck):
    df = jobs.fct_event_daily(spark, data_dir("sf0.01"))
    assert_same_rows(df, duck, engagement_sql.FCT_EVENT_DAILY_BODY_SQL, ("updated_at",))
    assert df.select("updated_at").distinct().count() == 1


@pytest.mark.parametrize("name", ["approx_event_reach", "approx_daily_unique_fans",
                                  "event_reach_rollup"])
def test_approximate_reach_within_bound(spark, name):
    from pyspark.sql import functions as F

    from boostlens.plans.models import Models
    m = Models(spark, data_dir("sf0.1"))
    approx = getattr(jobs, name)(spark, data_dir("sf0.1"))
    if name in ("approx_event_reach", "event_reach_rollup"):
        exact = m.fct_event_impression.groupBy("event_id").agg(
            F.count_distinct("fan_id").alias("exact"))
        key = "event_id"
    else:
        both = m.fct_event_impression.select(
            F.col("impression_logged_at").cast("date").alias("date"), "fan_id").unionByName(
            m.attributed_clicks.select(F.col("clicked_at").cast("date").alias("date"), "fan_id"))
        exact = both.groupBy("date").agg(F.count_distinct("fan_id").alias("exact"))
        key = "date"
    joined = approx.join(exact, key, "full").collect()
    assert joined
    for r in joined:
        assert r.approx_unique_fans is not None and r.exact is not None
        assert abs(r.approx_unique_fans - r.exact) <= 0.05 * r.exact


PLAN_QUERIES = ["mart_featured_event_performance", "fct_event_daily", "dim_boost_package_events",
                "int_boost_package_daily_activity", "fan_engagement_summary", "fct_event_click",
                "fct_boost_event_inventory", "click_to_rsvp_conversion"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plan_shape(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert banned not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            below = []
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                below.append(nxt)
            assert not any("FileScan" in b for b in below), name


def test_scans_read_only_needed_columns(spark):
    df = jobs.fct_event_impression(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [ln for ln in plan.splitlines() if "FileScan" in ln and "pixelactivities" in ln][0]
    assert "user_agent" not in scan and "referer" not in scan and "json" not in scan


@pytest.mark.parametrize("name", ["dim_event_impression", "dim_featured_events_rsvps",
                                  "dim_featured_event", "nonce_duplicate_audit"])
def test_dedups_combine_before_the_shuffle(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.01"))._jdf.queryExecution() \
        .executedPlan().toString()
    lines = plan.splitlines()
    exchanges = [i for i, ln in enumerate(lines) if "Exchange hashpartitioning" in ln]
    assert exchanges
    below = "\n".join(lines[exchanges[0] + 1:])
    assert "partial_" in below, name
