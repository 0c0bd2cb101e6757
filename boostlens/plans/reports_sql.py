"""Reference SQL (DuckDB dialect) for the reports, the audits and the streaming results.

Approximate reports have no entry: their answer is a bound, not a value.
"""

from __future__ import annotations

from .engagement_sql import (
    ATTRIBUTED_CLICK_CTES,
    DAILY_CTES,
    DEDUP_CTES,
    FEATURED_CTES,
    IMPRESSION_FACT_CTES,
    IMPRESSION_LOG_CTES,
    RSVP_CTES,
)
from .revenue_sql import DIM_BOOST_PACKAGE_EVENTS_SQL, INT_BOOST_PACKAGE_DAILY_ACTIVITY_SQL
from .staging_sql import staged, with_ctes

_FACTS = {**IMPRESSION_FACT_CTES, **ATTRIBUTED_CLICK_CTES}

ARTIST_DAILY_REACH_SQL = with_ctes(IMPRESSION_FACT_CTES, """
SELECT artist_id, CAST(impression_logged_at AS DATE) AS date, count(*) AS impressions,
       count(DISTINCT event_id) AS events, count(DISTINCT fan_id) AS unique_fans
FROM fct_event_impression GROUP BY ALL""")

BOOST_WINDOW_LEAKAGE_SQL = with_ctes(IMPRESSION_FACT_CTES, """
SELECT event_id, count(*) AS impressions,
       count(*) FILTER (WHERE boost_end_date IS NOT NULL AND day > boost_end_date) AS after_end,
       count(*) FILTER (WHERE day < substr(boost_start_date, 1, 10)) AS before_start
FROM (SELECT f.event_id, f.boost_start_date, f.boost_end_date,
             strftime(CAST(coalesce(i.impression_logged_at, CAST(i.ds AS TIMESTAMP)) AS DATE),
                      '%Y-%m-%d') AS day
      FROM dim_event_impression i JOIN dim_featured_event f ON i.artist_event_int_id = f.event_id
      WHERE f.boost_start_date IS NOT NULL
        AND (f.boost_end_date IS NULL OR strftime(i.ds, '%Y-%m-%d') >= f.boost_start_date))
GROUP BY event_id""")

CAMPAIGN_GOAL_SUMMARY_SQL = with_ctes(FEATURED_CTES, """
SELECT campaign_state, count(*) AS rows, count(DISTINCT event_id) AS events,
       count(*) FILTER (WHERE goal_achieved) AS goals_achieved,
       count(*) FILTER (WHERE cpc_goal_met) AS cpc_goals_met,
       count(*) FILTER (WHERE cpm_goal_met) AS cpm_goals_met,
       sum(campaign_flat_fee) AS total_flat_fee
FROM dim_featured_event GROUP BY campaign_state""")

CAMPAIGN_STATE_HISTORY_SQL = with_ctes({
    **staged("stg_featured_events_changelog"),
    "versions": """
SELECT event_id, tracked_at, max(campaign_state) AS campaign_state
FROM stg_featured_events_changelog
WHERE event_id IS NOT NULL AND tracked_at IS NOT NULL GROUP BY event_id, tracked_at""",
    "starts": """
SELECT * FROM (
  SELECT *, row_number() OVER w = 1
            OR campaign_state IS DISTINCT FROM lag(campaign_state) OVER w AS _starts
  FROM versions WINDOW w AS (PARTITION BY event_id ORDER BY tracked_at))
WHERE _starts""",
}, """
SELECT event_id, campaign_state, tracked_at AS valid_from,
       lead(tracked_at) OVER (PARTITION BY event_id ORDER BY tracked_at) AS valid_to,
       lead(tracked_at) OVER (PARTITION BY event_id ORDER BY tracked_at) IS NULL AS is_current
FROM starts""")

CLICK_TO_RSVP_CONVERSION_SQL = with_ctes({**ATTRIBUTED_CLICK_CTES, **RSVP_CTES}, """
SELECT coalesce(c.event_id, r.event_id) AS event_id,
       count(c.fan_id) AS clicking_fans, count(r.fan_id) AS rsvp_fans,
       count(*) FILTER (WHERE c.fan_id IS NOT NULL AND r.fan_id IS NOT NULL) AS both_fans
FROM (SELECT DISTINCT event_id, fan_id FROM attributed_clicks WHERE fan_id IS NOT NULL) c
FULL JOIN (SELECT DISTINCT artist_event_int_id AS event_id, user_id AS fan_id
           FROM dim_featured_events_rsvps WHERE user_id IS NOT NULL) r
  ON c.event_id = r.event_id AND c.fan_id = r.fan_id
GROUP BY 1""")

EMAIL_ENGAGEMENT_DAILY_SQL = with_ctes(_FACTS, """
SELECT date, CAST(sum(i) AS BIGINT) AS email_impressions, CAST(sum(c) AS BIGINT) AS email_clicks,
       CASE WHEN sum(i) > 0 THEN CAST(sum(c) AS DOUBLE) / sum(i) ELSE 0.0 END AS click_rate
FROM (SELECT CAST(impression_logged_at AS DATE) AS date, 1 AS i, 0 AS c
      FROM fct_event_impression WHERE surface = 'email'
      UNION ALL
      SELECT CAST(clicked_at AS DATE), 0, 1 FROM attributed_clicks WHERE surface = 'email')
GROUP BY date""")

EVENT_FUNNEL_BY_SURFACE_SQL = with_ctes(_FACTS, """
SELECT event_id, surface, placement_type, CAST(sum(i) AS BIGINT) AS impressions,
       CAST(sum(c) AS BIGINT) AS clicks
FROM (SELECT event_id, surface, placement_type, 1 AS i, 0 AS c FROM fct_event_impression
      UNION ALL
      SELECT event_id, surface, placement_type, 0, 1 FROM attributed_clicks)
GROUP BY ALL""")

FAN_ENGAGEMENT_SUMMARY_SQL = with_ctes({**_FACTS, **RSVP_CTES}, """
SELECT fan_id, CAST(sum(i) AS BIGINT) AS impressions, count(DISTINCT seen) AS events_seen,
       CAST(sum(c) AS BIGINT) AS clicks, CAST(sum(r) AS BIGINT) AS rsvps
FROM (SELECT fan_id, event_id AS seen, 1 AS i, 0 AS c, 0 AS r FROM fct_event_impression
      UNION ALL SELECT fan_id, NULL, 0, 1, 0 FROM attributed_clicks
      UNION ALL SELECT user_id, NULL, 0, 0, 1 FROM dim_featured_events_rsvps)
WHERE fan_id IS NOT NULL GROUP BY fan_id""")

HOURLY_EVENT_IMPRESSIONS_SQL = with_ctes(IMPRESSION_FACT_CTES, """
SELECT event_id, CAST(impression_logged_at AS DATE) AS date,
       CAST(hour(impression_logged_at) AS INTEGER) AS hour, count(*) AS impressions,
       count(*) FILTER (WHERE placement_type = 'boosted') AS boosted,
       count(DISTINCT fan_id) AS unique_fans
FROM fct_event_impression GROUP BY ALL""")


def _day(col: str) -> str:
    return f"CAST(substr({col}, 1, 10) AS DATE)"


def _ts(col: str) -> str:
    return f"CAST(replace({col}, 'T', ' ') AS TIMESTAMP)"


_LOG_TIMES = f"""
SELECT 'pixelactivities' AS source, {_day('ds')} AS ds, {_ts('datetime')} AS logged
FROM pixelactivities
UNION ALL SELECT 'pixel_impressions_v2', {_day('ds')}, {_ts('"timestamp"')} FROM pixel_impressions_v2
UNION ALL SELECT 'email_real_opens', CAST(ds AS DATE), {_ts('timestamp_str')} FROM email_real_opens
UNION ALL SELECT 'ticketclicks', {_day('ds')}, {_ts('click_datetime')} FROM ticketclicks
UNION ALL SELECT 'rsvps', {_day('ds')}, {_ts('"timestamp"')} FROM rsvps"""

LATE_ARRIVAL_REPORT_SQL = with_ctes({"log_times": _LOG_TIMES}, """
SELECT source, ds, count(*) AS rows,
       count(*) FILTER (WHERE CAST(logged AS DATE) < ds) AS late_rows,
       CAST(max(CASE WHEN CAST(logged AS DATE) < ds
                     THEN date_diff('day', CAST(logged AS DATE), ds) END) AS INTEGER)
         AS max_lag_days
FROM log_times GROUP BY source, ds""")

SOURCE_FRESHNESS_SQL = with_ctes({"log_times": _LOG_TIMES, "newest": """
SELECT source, max(logged) AS max_loaded_at FROM log_times GROUP BY source"""}, """
SELECT source, max_loaded_at,
       epoch_us(TIMESTAMP '2026-06-02 12:00:00' - max_loaded_at) / 3600000000.0 AS age_hours,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-06-02 12:00:00' - max_loaded_at) > 48 * 3600000000
              THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-06-02 12:00:00' - max_loaded_at) > 24 * 3600000000
              THEN 'warn'
            ELSE 'pass' END AS status
FROM newest""")

NONCE_DUPLICATE_AUDIT_SQL = with_ctes(IMPRESSION_LOG_CTES, """
SELECT nonce, count(*) AS raw_rows, count(DISTINCT ds) AS distinct_ds,
       count(DISTINCT impression_channel) AS channels,
       count(DISTINCT artist_event_int_id) AS events, min(ds) AS first_ds, max(ds) AS last_ds
FROM int_featured_event_impressions WHERE nonce IS NOT NULL
GROUP BY nonce HAVING count(*) >= 2""")

PACKAGE_LIFETIME_ACTIVITY_SQL = f"""
SELECT package_id, count(*) AS active_days, min(activity_date) AS first_activity_date,
       max(activity_date) AS last_activity_date,
       CAST(sum(daily_clicks) AS BIGINT) AS total_clicks,
       CAST(sum(daily_impressions) AS BIGINT) AS total_impressions,
       CAST(sum(daily_email_clicks) AS BIGINT) AS total_email_clicks,
       CAST(sum(daily_email_impressions) AS BIGINT) AS total_email_impressions,
       max(active_event_count) AS peak_active_events
FROM ({INT_BOOST_PACKAGE_DAILY_ACTIVITY_SQL}) GROUP BY package_id"""

PACKAGE_REVENUE_SUMMARY_SQL = f"""
SELECT package_id, count(*) AS bridge_rows, count(DISTINCT event_id) AS events,
       sum(revenue_allocation_pct) AS total_share, sum(revenue_allocated) AS allocated_revenue
FROM ({DIM_BOOST_PACKAGE_EVENTS_SQL}) GROUP BY package_id"""

REVENUE_BY_MARKET_SQL = f"""
SELECT country, venue_size_bucket, count(*) AS bridge_rows,
       count(DISTINCT event_id) AS events, count(DISTINCT venue_id) AS venues,
       sum(revenue_allocated) AS allocated_revenue
FROM ({DIM_BOOST_PACKAGE_EVENTS_SQL}) GROUP BY country, venue_size_bucket"""

VENUE_TIER_INVENTORY_SQL = f"""
SELECT venue_size_bucket, count(*) AS bridge_rows, count(DISTINCT event_id) AS events,
       count(DISTINCT venue_id) AS venues,
       count(*) FILTER (WHERE venue_capacity IS NULL) AS missing_venues,
       sum(revenue_allocated) AS allocated_revenue
FROM ({DIM_BOOST_PACKAGE_EVENTS_SQL}) GROUP BY venue_size_bucket"""

PROMOTER_SPEND_SUMMARY_SQL = with_ctes(
    staged("stg_alacarte_promoter_events", "stg_alacarte_promoter_packages"), """
SELECT s.promoter_id, s.packages, s.total_price, coalesce(e.live_events, 0) AS live_events
FROM (SELECT promoter_id, count(*) AS packages,
             CAST(sum(price) AS DECIMAL(20, 2)) AS total_price
      FROM stg_alacarte_promoter_packages WHERE NOT deleted GROUP BY promoter_id) s
LEFT JOIN (SELECT p.promoter_id, count(DISTINCT l.event_id) AS live_events
           FROM stg_alacarte_promoter_events l
           JOIN stg_alacarte_promoter_packages p ON l.package_id = p.id
           WHERE NOT l.deleted AND NOT p.deleted GROUP BY p.promoter_id) e
  ON s.promoter_id IS NOT DISTINCT FROM e.promoter_id""")

RSVP_STATUS_DAILY_SQL = with_ctes(RSVP_CTES, """
SELECT artist_event_int_id, ds, status, count(*) AS rsvps,
       count(DISTINCT user_id) AS unique_users
FROM dim_featured_events_rsvps GROUP BY ALL""")

TOP_EVENTS_DAILY_SQL = with_ctes(DAILY_CTES, """
SELECT date, CAST(rank AS INTEGER) AS rank, event_id, total_impressions FROM (
  SELECT date, event_id, total_impressions,
         row_number() OVER (PARTITION BY date
                            ORDER BY total_impressions DESC, event_id NULLS LAST) AS rank
  FROM (SELECT date, event_id, CAST(sum(total_impressions) AS BIGINT) AS total_impressions
        FROM fct_event_daily GROUP BY date, event_id))
WHERE rank <= 10""")

TRAFFIC_SOURCE_DAILY_SQL = with_ctes(ATTRIBUTED_CLICK_CTES, """
SELECT CAST(clicked_at AS DATE) AS date, traffic_source_category, count(*) AS clicks,
       count(DISTINCT fan_id) AS unique_fans,
       count(*) FILTER (WHERE surface = 'email') AS email_clicks
FROM attributed_clicks GROUP BY ALL""")

COMPARE_BUILDS_SQL = with_ctes({
    **DEDUP_CTES,
    "old_build": """
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY nonce
    ORDER BY ds DESC NULLS LAST, artist_event_int_id DESC NULLS LAST,
             user_id DESC NULLS LAST, property DESC NULLS LAST,
             impression_logged_at DESC NULLS LAST, impression_channel DESC NULLS LAST,
             fe_source DESC NULLS LAST, pixel_source DESC NULLS LAST) AS _rank
  FROM int_featured_event_impressions
  WHERE nonce IS NOT NULL AND artist_event_int_id IS NOT NULL AND ds < DATE '2026-05-31')
WHERE _rank = 1""",
    "signed": """
SELECT *, -1 AS _sign FROM old_build UNION ALL SELECT *, 1 FROM dim_event_impression""",
}, """
SELECT CASE WHEN sum(_sign) > 0 THEN 'new_only' ELSE 'old_only' END AS side,
       artist_event_int_id, ds, fe_source, nonce, user_id, pixel_source, property,
       impression_logged_at, impression_channel, CAST(abs(sum(_sign)) AS BIGINT) AS copies
FROM signed GROUP BY ALL HAVING sum(_sign) <> 0""")

CHECK_RELATIONSHIPS_SQL = with_ctes(
    staged("stg_alacarte_promoter_events", "stg_alacarte_promoter_packages",
           "stg_featured_events"), """
SELECT 'link_package' AS relationship, CAST(package_id AS BIGINT) AS child_value,
       count(*) AS child_rows
FROM stg_alacarte_promoter_events
WHERE package_id IS NOT NULL
  AND package_id NOT IN (SELECT id FROM stg_alacarte_promoter_packages WHERE id IS NOT NULL)
GROUP BY package_id
UNION ALL
SELECT 'featured_event_catalogue', CAST(event_id AS BIGINT), count(*)
FROM stg_featured_events
WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT artist_event_int_id FROM events_batch_v2)
GROUP BY event_id
UNION ALL
SELECT 'catalogue_venue', CAST(CAST(venue_id AS INTEGER) AS BIGINT), count(*)
FROM events_batch_v2
WHERE CAST(venue_id AS INTEGER) NOT IN (SELECT CAST(id AS INTEGER) FROM venues_batch)
GROUP BY 2""")

CHECK_SHARE_RANGE_SQL = f"""
SELECT 'dim_boost_package_events' AS model, 'revenue_allocation_pct' AS column_name,
       count(*) FILTER (WHERE NOT (revenue_allocation_pct > 0
                                   AND revenue_allocation_pct <= 1)) AS failures,
       CASE WHEN count(*) FILTER (WHERE NOT (revenue_allocation_pct > 0
                                             AND revenue_allocation_pct <= 1)) = 0
            THEN 'pass' ELSE 'fail' END AS status
FROM ({DIM_BOOST_PACKAGE_EVENTS_SQL})"""

STREAMING_DAILY_EVENT_COUNTS_SQL = with_ctes(IMPRESSION_LOG_CTES, """
SELECT artist_event_int_id, ds, count(*) AS impressions,
       count(*) FILTER (WHERE impression_channel = 'pixel') AS pixel,
       count(*) FILTER (WHERE impression_channel = 'pixel_v2') AS pixel_v2,
       count(*) FILTER (WHERE impression_channel = 'email') AS email
FROM int_featured_event_impressions
WHERE artist_event_int_id IS NOT NULL AND ds IS NOT NULL GROUP BY ALL""")

STREAMING_CLICK_ATTRIBUTION_SQL = with_ctes(ATTRIBUTED_CLICK_CTES,
                                            "SELECT * FROM attributed_clicks")

WRITE_PARTITIONED_IMPRESSIONS_SQL = with_ctes(IMPRESSION_FACT_CTES, """
SELECT CAST(impression_logged_at AS DATE) AS impression_date, count(*) AS rows
FROM fct_event_impression GROUP BY 1""")

SURFACE_DAILY_CTR_SQL = with_ctes(_FACTS, """
SELECT date, surface, placement_type, CAST(sum(i) AS BIGINT) AS impressions,
       CAST(sum(c) AS BIGINT) AS clicks,
       CASE WHEN sum(i) > 0 THEN CAST(sum(c) AS DOUBLE) / sum(i) ELSE 0.0 END AS ctr
FROM (SELECT CAST(impression_logged_at AS DATE) AS date, surface, placement_type, 1 AS i,
             0 AS c FROM fct_event_impression
      UNION ALL
      SELECT CAST(clicked_at AS DATE), surface, placement_type, 0, 1 FROM attributed_clicks)
GROUP BY ALL""")

PACKAGE_EVENT_COST_SQL = with_ctes({
    **_FACTS,
    "bridge": DIM_BOOST_PACKAGE_EVENTS_SQL,
    "flights": """
SELECT package_id, event_id, sum(revenue_allocated) AS revenue_allocated,
       min(flight_start_date) AS flight_start_date, max(flight_end_date) AS flight_end_date
FROM bridge GROUP BY package_id, event_id""",
    "days": """
SELECT event_id, day, sum(i) AS impressions, sum(c) AS clicks FROM (
  SELECT event_id, CAST(impression_logged_at AS DATE) AS day, 1 AS i, 0 AS c
  FROM fct_event_impression
  UNION ALL SELECT event_id, CAST(clicked_at AS DATE), 0, 1 FROM attributed_clicks)
GROUP BY event_id, day""",
}, """
SELECT f.package_id, f.event_id, f.revenue_allocated, f.flight_start_date, f.flight_end_date,
       CAST(coalesce(sum(d.impressions), 0) AS BIGINT) AS impressions,
       CAST(coalesce(sum(d.clicks), 0) AS BIGINT) AS clicks,
       f.revenue_allocated * 1000.0 / nullif(coalesce(sum(d.impressions), 0), 0)
         AS cost_per_mille,
       f.revenue_allocated / nullif(coalesce(sum(d.clicks), 0), 0) AS cost_per_click
FROM flights f LEFT JOIN days d
  ON f.event_id = d.event_id AND d.day BETWEEN f.flight_start_date AND f.flight_end_date
GROUP BY f.package_id, f.event_id, f.revenue_allocated, f.flight_start_date,
         f.flight_end_date""")
