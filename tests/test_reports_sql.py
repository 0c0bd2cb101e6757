"""Reports, audits, writers and streams against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from boostlens import jobs
from boostlens.plans import engagement_sql, reports_sql

from .conftest import assert_same_rows, data_dir

CASES = [
    ("artist_daily_reach", reports_sql.ARTIST_DAILY_REACH_SQL),
    ("boost_window_leakage", reports_sql.BOOST_WINDOW_LEAKAGE_SQL),
    ("campaign_goal_summary", reports_sql.CAMPAIGN_GOAL_SUMMARY_SQL),
    ("campaign_state_history", reports_sql.CAMPAIGN_STATE_HISTORY_SQL),
    ("click_to_rsvp_conversion", reports_sql.CLICK_TO_RSVP_CONVERSION_SQL),
    ("email_engagement_daily", reports_sql.EMAIL_ENGAGEMENT_DAILY_SQL),
    ("event_funnel_by_surface", reports_sql.EVENT_FUNNEL_BY_SURFACE_SQL),
    ("fan_engagement_summary", reports_sql.FAN_ENGAGEMENT_SUMMARY_SQL),
    ("surface_daily_ctr", reports_sql.SURFACE_DAILY_CTR_SQL),
    ("package_event_cost", reports_sql.PACKAGE_EVENT_COST_SQL),
    ("hourly_event_impressions", reports_sql.HOURLY_EVENT_IMPRESSIONS_SQL),
    ("late_arrival_report", reports_sql.LATE_ARRIVAL_REPORT_SQL),
    ("source_freshness", reports_sql.SOURCE_FRESHNESS_SQL),
    ("nonce_duplicate_audit", reports_sql.NONCE_DUPLICATE_AUDIT_SQL),
    ("package_lifetime_activity", reports_sql.PACKAGE_LIFETIME_ACTIVITY_SQL),
    ("package_revenue_summary", reports_sql.PACKAGE_REVENUE_SUMMARY_SQL),
    ("revenue_by_market", reports_sql.REVENUE_BY_MARKET_SQL),
    ("venue_tier_inventory", reports_sql.VENUE_TIER_INVENTORY_SQL),
    ("promoter_spend_summary", reports_sql.PROMOTER_SPEND_SUMMARY_SQL),
    ("rsvp_status_daily", reports_sql.RSVP_STATUS_DAILY_SQL),
    ("top_events_daily", reports_sql.TOP_EVENTS_DAILY_SQL),
    ("traffic_source_daily", reports_sql.TRAFFIC_SOURCE_DAILY_SQL),
    ("compare_builds", reports_sql.COMPARE_BUILDS_SQL),
    ("check_relationships", reports_sql.CHECK_RELATIONSHIPS_SQL),
    ("check_share_range", reports_sql.CHECK_SHARE_RANGE_SQL),
    ("write_partitioned_impressions", reports_sql.WRITE_PARTITIONED_IMPRESSIONS_SQL),
    ("incremental_click_load", engagement_sql.DIM_FEATURED_EVENTS_TICKET_CLICKS_SQL),
    ("nightly_mart_build", engagement_sql.MART_FEATURED_EVENT_PERFORMANCE_SQL),
    ("streaming_impression_dedup", engagement_sql.DIM_EVENT_IMPRESSION_SQL),
    ("streaming_rsvp_dedup", engagement_sql.DIM_FEATURED_EVENTS_RSVPS_SQL),
    ("streaming_daily_event_counts", reports_sql.STREAMING_DAILY_EVENT_COUNTS_SQL),
    ("streaming_click_attribution", reports_sql.STREAMING_CLICK_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, duck, name, sql):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    assert_same_rows(df, duck, sql)
