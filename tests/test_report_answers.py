"""Every report on a few rows made up for the tests, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boostlens.plans import reports


def day(n: int) -> dt.date:
    return dt.date(2026, 5, n)


def at(n: int, hour: int) -> dt.datetime:
    return dt.datetime(2026, 5, n, hour, 30)


def answers(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def shown(spark):
    return spark.createDataFrame(
        [("a", 1, 9, 101, "web", "organic", at(1, 10)), ("b", 1, 9, 102, "email", "boosted", at(1, 10)),
         ("c", 1, 9, 101, "web", "organic", at(2, 11)), ("d", 2, 9, None, "app_ios", "boosted", at(2, 11))],
        "nonce string, event_id int, artist_id int, fan_id int, surface string, placement_type string, "
        "impression_logged_at timestamp_ntz")


@pytest.fixture(scope="module")
def clicked(spark):
    return spark.createDataFrame(
        [(1, 101, "email", "boosted", "owned", at(1, 12)), (1, 103, "web", "organic", "paid", at(3, 9)),
         (2, 101, "email", "boosted", "owned", at(2, 9))],
        "event_id int, fan_id int, surface string, placement_type string, traffic_source_category string, "
        "clicked_at timestamp_ntz")


@pytest.fixture(scope="module")
def answered(spark):
    return spark.createDataFrame(
        [(1, day(1), 101, "going"), (1, day(1), 102, "going"), (2, day(2), None, "interested")],
        "artist_event_int_id int, ds date, user_id int, status string")


@pytest.fixture(scope="module")
def bridge(spark):
    return spark.createDataFrame(
        [(7, 1, 70, "NO", "club", 300, 0.75, 30.0, day(1), day(2)),
         (7, 2, 71, "NO", "club", None, 0.25, 10.0, day(3), day(4)),
         (8, 1, 70, "SE", "arena", 9000, 1.0, 5.0, day(3), day(3))],
        "package_id int, event_id int, venue_id int, country string, venue_size_bucket string, venue_capacity int, "
        "revenue_allocation_pct double, revenue_allocated double, flight_start_date date, flight_end_date date")


def test_reach(shown, clicked):
    assert answers(reports.approx_event_reach(shown)) == {(1, 3, 2.0), (2, 1, 0.0)}
    assert answers(reports.approx_daily_unique_fans(shown, clicked)) == {(day(1), 2.0), (day(2), 1.0), (day(3), 1.0)}
    assert answers(reports.event_reach_rollup(reports.daily_reach_sketches(shown))) == {(1, 2, 3, 2.0), (2, 1, 1, 0.0)}
    assert answers(reports.artist_daily_reach(shown)) == {(9, day(1), 2, 1, 2), (9, day(2), 2, 2, 1)}
    assert answers(reports.hourly_event_impressions(shown)) == {
        (1, day(1), 10, 2, 1, 2), (1, day(2), 11, 1, 0, 1), (2, day(2), 11, 1, 1, 0)}


def test_impressions_against_clicks(shown, clicked):
    assert answers(reports.email_engagement_daily(shown, clicked)) == {(day(1), 1, 1, 1.0), (day(2), 0, 1, 0.0)}
    assert answers(reports.event_funnel_by_surface(shown, clicked)) == {
        (1, "web", "organic", 2, 1), (1, "email", "boosted", 1, 1),
        (2, "app_ios", "boosted", 1, 0), (2, "email", "boosted", 0, 1)}
    assert answers(reports.surface_daily_ctr(shown, clicked)) == {
        (day(1), "web", "organic", 1, 0, 0.0), (day(1), "email", "boosted", 1, 1, 1.0),
        (day(2), "web", "organic", 1, 0, 0.0), (day(2), "app_ios", "boosted", 1, 0, 0.0),
        (day(2), "email", "boosted", 0, 1, 0.0), (day(3), "web", "organic", 0, 1, 0.0)}


def test_fans_and_answers(shown, clicked, answered):
    assert answers(reports.click_to_rsvp_conversion(clicked, answered)) == {(1, 2, 2, 1), (2, 1, 0, 0)}
    assert answers(reports.fan_engagement_summary(shown, clicked, answered)) == {
        (101, 2, 1, 2, 1), (102, 1, 1, 0, 1), (103, 0, 0, 1, 0)}
    assert answers(reports.rsvp_status_daily(answered)) == {(1, day(1), "going", 2, 2), (2, day(2), "interested", 1, 0)}
    assert answers(reports.traffic_source_daily(clicked)) == {
        (day(1), "owned", 1, 1, 1), (day(2), "owned", 1, 1, 1), (day(3), "paid", 1, 1, 0)}


def test_top_events_resolve_ties_by_lower_id(spark):
    daily = spark.createDataFrame([(day(1), 2, 5), (day(1), 1, 3), (day(1), 1, 2), (day(2), 2, 4)],
                                  "date date, event_id int, total_impressions long")
    assert answers(reports.top_events_daily(daily, 1)) == {(day(1), 1, 1, 5), (day(2), 1, 2, 4)}


def test_repeated_nonces(spark):
    log = spark.createDataFrame(
        [("a", day(1), "pixel", 1), ("a", day(1), "pixel", 1), ("b", day(1), "pixel", 1),
         ("c", day(2), "pixel", 1), ("c", day(1), "email", 2), ("c", None, "email", None),
         (None, day(1), "pixel", 1), (None, day(1), "pixel", 1)],
        "nonce string, ds date, impression_channel string, artist_event_int_id int")
    assert answers(reports.nonce_duplicate_audit(log)) == {
        ("a", 2, 1, 1, 1, day(1), day(1)), ("c", 3, 2, 2, 2, day(1), day(2))}


def test_late_rows(spark):
    log = spark.createDataFrame([(day(3), at(3, 1)), (day(3), at(1, 1)), (day(3), None), (day(4), at(5, 1))],
                                "ds date, logged timestamp_ntz")
    assert answers(reports.late_arrival_report({"views": (log, F.col("ds"), F.col("logged"))})) == {
        ("views", day(3), 3, 1, 2), ("views", day(4), 1, 0, None)}


def test_boosts_and_campaigns(spark):
    pairs = spark.createDataFrame(
        [(1, at(1, 9), day(1), "2026-05-02", "2026-05-03"), (1, None, day(4), "2026-05-02", "2026-05-03"),
         (1, at(2, 9), day(2), "2026-05-02 10:00:00", None)],
        "event_id int, impression_logged_at timestamp_ntz, ds date, boost_start_date string, boost_end_date string")
    assert answers(reports.boost_window_leakage(pairs)) == {(1, 3, 1, 1)}
    featured = spark.createDataFrame(
        [(1, "live", True, True, False, 10.0), (1, "live", None, False, True, 5.0), (2, None, None, None, None, None)],
        "event_id int, campaign_state string, goal_achieved boolean, cpc_goal_met boolean, cpm_goal_met boolean, "
        "campaign_flat_fee double")
    assert answers(reports.campaign_goal_summary(featured)) == {("live", 2, 1, 1, 1, 1, 15.0), (None, 1, 1, 0, 0, 0, None)}


def test_package_revenue(bridge, shown, clicked):
    assert answers(reports.package_revenue_summary(bridge)) == {(7, 2, 2, 1.0, 40.0), (8, 1, 1, 1.0, 5.0)}
    assert answers(reports.revenue_by_market(bridge)) == {("NO", "club", 2, 2, 2, 40.0), ("SE", "arena", 1, 1, 1, 5.0)}
    assert answers(reports.venue_tier_inventory(bridge)) == {("club", 2, 2, 2, 1, 40.0), ("arena", 1, 1, 1, 0, 5.0)}
    assert answers(reports.package_event_cost(bridge, shown, clicked)) == {
        (7, 1, 30.0, day(1), day(2), 3, 1, 10000.0, 30.0), (7, 2, 10.0, day(3), day(4), 0, 0, None, None),
        (8, 1, 5.0, day(3), day(3), 0, 1, None, 5.0)}


def test_packages_and_promoters(spark):
    daily = spark.createDataFrame(
        [(7, day(1), 2, 5, 1, 1, 3), (7, day(3), 1, 4, 0, 2, 1)],
        "package_id int, activity_date date, daily_clicks long, daily_impressions long, daily_email_clicks long, "
        "daily_email_impressions long, active_event_count long")
    assert answers(reports.package_lifetime_activity(daily)) == {(7, 2, day(1), day(3), 3, 9, 1, 3, 3)}
    packages = spark.createDataFrame(
        [(5, False, Decimal("10.50")), (5, False, Decimal("1.25")), (5, True, Decimal("99")), (6, False, None)],
        "promoter_id int, deleted boolean, price decimal(10,2)")
    links = spark.createDataFrame([(5, 1), (5, 1), (5, 2)], "promoter_id int, event_id int")
    assert answers(reports.promoter_spend_summary(packages, links)) == {(5, 2, Decimal("11.75"), 2), (6, 1, None, 0)}
