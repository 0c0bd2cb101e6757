"""Reference SQL (DuckDB dialect) for the engagement models.

Models stamped with a build time (``updated_at``) are stated without that column under
``*_BODY`` names; tests compare the other columns.
"""

from __future__ import annotations

from .staging_sql import staged, with_ctes

_IMPRESSION_COLS = ("artist_event_int_id, ds, fe_source, nonce, user_id, pixel_source, "
                    "property, impression_logged_at, impression_channel")

IMPRESSION_LOG_CTES = {
    **staged("stg_featured_events_pixel_impressions",
             "stg_featured_events_pixel_impressions_v2",
             "stg_featured_events_email_impressions"),
    "int_featured_event_impressions": """
SELECT artist_event_int_id, ds, fe_source, nonce, user_id, source AS pixel_source, property,
       pixel_datetime AS impression_logged_at, 'pixel' AS impression_channel
FROM stg_featured_events_pixel_impressions
UNION ALL
SELECT artist_event_int_id, ds, fe_source, nonce, user_id, source, property,
       pixel_datetime, 'pixel_v2'
FROM stg_featured_events_pixel_impressions_v2
UNION ALL
SELECT artist_event_int_id, ds, fe_source, nonce, user_id, CAST(NULL AS VARCHAR),
       CAST(NULL AS VARCHAR), CAST(replace(timestamp_str, 'T', ' ') AS TIMESTAMP), 'email'
FROM stg_featured_events_email_impressions
WHERE lower(event) = 'real_open'
  AND len(list_filter(featured_events_ids, lambda x: x IS NOT NULL AND x <> '')) > 0""",
}

DEDUP_CTES = {
    **IMPRESSION_LOG_CTES,
    "dim_event_impression": f"""
SELECT {_IMPRESSION_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY nonce
    ORDER BY ds DESC NULLS LAST, artist_event_int_id DESC NULLS LAST,
             user_id DESC NULLS LAST, property DESC NULLS LAST,
             impression_logged_at DESC NULLS LAST, impression_channel DESC NULLS LAST,
             fe_source DESC NULLS LAST, pixel_source DESC NULLS LAST) AS _rank
  FROM int_featured_event_impressions
  WHERE nonce IS NOT NULL AND artist_event_int_id IS NOT NULL)
WHERE _rank = 1""",
}

FEATURED_CTES = {
    **staged("stg_featured_events", "stg_featured_events_changelog"),
    "latest_campaign_versions": """
SELECT * FROM (
  SELECT event_id AS _cl_event, tracked_at, campaign_flat_fee, urgency_score, cpc_goal_met,
         cpm_goal_met, campaign_state, goal_achieved,
         row_number() OVER (
           PARTITION BY event_id
           ORDER BY tracked_at DESC NULLS LAST, campaign_state DESC NULLS LAST,
                    campaign_flat_fee DESC NULLS LAST, urgency_score DESC NULLS LAST,
                    cpc_goal_met DESC NULLS LAST, cpm_goal_met DESC NULLS LAST,
                    goal_achieved DESC NULLS LAST) AS _rank
  FROM stg_featured_events_changelog WHERE event_id IS NOT NULL)
WHERE _rank = 1""",
    "dim_featured_event": """
SELECT f.event_id, f.artist_id, f.venue_id, f.festival_id, f.fe_source, f.boost_start_date,
       f.boost_end_date, l.campaign_flat_fee, l.urgency_score, l.cpc_goal_met,
       l.cpm_goal_met, l.campaign_state, l.goal_achieved, l.tracked_at AS last_tracked_at
FROM stg_featured_events f LEFT JOIN latest_campaign_versions l ON f.event_id = l._cl_event""",
}

IMPRESSION_FACT_CTES = {
    **DEDUP_CTES,
    **FEATURED_CTES,
    "fct_event_impression": """
SELECT i.nonce, f.event_id, f.artist_id, i.user_id AS fan_id,
       CASE WHEN i.impression_channel = 'email' THEN 'email'
            WHEN lower(i.property) = 'ios_fan_app' THEN 'app_ios'
            WHEN lower(i.property) = 'android_fan_app' THEN 'app_android'
            ELSE 'web' END AS surface,
       CASE WHEN i.impression_channel IN ('pixel_v2', 'email') THEN 'boosted'
            ELSE 'organic' END AS placement_type,
       coalesce(i.impression_logged_at, CAST(i.ds AS TIMESTAMP)) AS impression_logged_at
FROM dim_event_impression i JOIN dim_featured_event f ON i.artist_event_int_id = f.event_id
WHERE f.boost_start_date IS NOT NULL
  AND (f.boost_end_date IS NULL OR strftime(i.ds, '%Y-%m-%d') >= f.boost_start_date)""",
}


def _json_scalar(key: str) -> str:
    path = f"'$.{key}'"
    valid = "CASE WHEN json_valid(json) THEN json END"
    return (f"CASE WHEN json_type({valid}, {path}) IN "
            f"('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN json_extract_string({valid}, {path}) END")


CLICK_CTES = {
    **staged("stg_featured_events_ticket_clicks"),
    "dim_featured_events_ticket_clicks": f"""
SELECT artist_event_int_id, ds, fe_source, click_datetime, user_id, user_agent, artist,
       event_region, event_country, event_city, ticket_seller_url, ticket_seller_host,
       mobile, referer_host, referer, app_id, affil_code, ip, came_from,
       {_json_scalar('utm_medium')} AS utm_medium,
       {_json_scalar('utm_campaign')} AS utm_campaign
FROM stg_featured_events_ticket_clicks WHERE artist_event_int_id IS NOT NULL""",
}

ATTRIBUTED_CLICK_CTES = {
    **CLICK_CTES,
    **FEATURED_CTES,
    # The first word found in a click's medium names the app or site it came from.
    "medium_words": "SELECT * FROM (VALUES (1, 'ios', 'app_ios'), (2, 'android', 'app_android'), (3, 'web', 'web')) w(rank, word, place)",
    "medium_places": """
SELECT m.utm_medium, arg_min(w.place, w.rank) AS place
FROM (SELECT DISTINCT utm_medium FROM dim_featured_events_ticket_clicks) m JOIN medium_words w ON contains(lower(m.utm_medium), w.word)
GROUP BY m.utm_medium""",
    "traffic_labels": """
SELECT unnest([242, 267, 269, 700, 702]) AS came_from, 'artist_property' AS label
UNION ALL SELECT unnest(range(280, 290) || [990]), 'distribution_partner'""",
    "attributed_clicks": """
SELECT k.event_id, f.artist_id, k.fan_id, if(k.mailed, 'email', coalesce(k.place, 'other')) AS surface,
       if(k.mailed OR k.campaigned, 'boosted', if(k.place IS NULL, 'organic', 'other')) AS placement_type,
       if(k.came_from IS NULL, 'unknown', coalesce(k.label, 'platform_owned')) AS traffic_source_category, k.clicked_at
FROM (SELECT artist_event_int_id AS event_id, user_id AS fan_id, came_from, place, label, click_datetime AS clicked_at,
             lower(fe_source) IS NOT DISTINCT FROM 'email' AS mailed,
             coalesce(regexp_matches(utm_campaign, 'feature.event', 'is'), false) AS campaigned
      FROM dim_featured_events_ticket_clicks LEFT JOIN medium_places USING (utm_medium) LEFT JOIN traffic_labels USING (came_from)) k
LEFT JOIN dim_featured_event f USING (event_id)""",
}

RSVP_CTES = {
    **staged("stg_featured_events_rsvps"),
    "dim_featured_events_rsvps": """
SELECT artist_event_int_id, ds, fe_source, nonce, user_id, status FROM (
  SELECT *, row_number() OVER (
    PARTITION BY nonce
    ORDER BY ds DESC NULLS LAST, artist_event_int_id DESC NULLS LAST,
             fe_source DESC NULLS LAST, user_id DESC NULLS LAST,
             status DESC NULLS LAST) AS _rank
  FROM stg_featured_events_rsvps
  WHERE nonce IS NOT NULL AND artist_event_int_id IS NOT NULL)
WHERE _rank = 1""",
}

DAILY_CTES = {
    **IMPRESSION_FACT_CTES,
    **ATTRIBUTED_CLICK_CTES,
    **RSVP_CTES,
    # Everything that happened to an event, with the columns that its kind lacks left empty.
    "happenings": """
SELECT 'seen' AS what, event_id, artist_id, CAST(impression_logged_at AS DATE) AS date, surface, fan_id, nonce FROM fct_event_impression
UNION ALL SELECT 'clicked', event_id, NULL, CAST(clicked_at AS DATE), surface, fan_id, NULL FROM attributed_clicks
UNION ALL SELECT 'answered', artist_event_int_id, NULL, ds, NULL, user_id, NULL FROM dim_featured_events_rsvps""",
    "happenings_counted": """
SELECT what, event_id, artist_id, date, count(*) AS n, count(DISTINCT fan_id) AS fans, count(DISTINCT nonce) AS nonces,
       sum(CAST(surface IS NOT DISTINCT FROM 'email' AS BIGINT)) AS mailed
FROM happenings GROUP BY what, event_id, artist_id, date""",
    "fct_event_daily": """
SELECT event_id, s.artist_id, date, CAST(s.n - s.mailed AS BIGINT) AS pixel_impressions, CAST(s.mailed AS BIGINT) AS email_impressions,
       s.n AS total_impressions, s.nonces AS unique_impressions, s.fans AS unique_users_impression,
       ifnull(k.n, 0) AS ticket_clicks, ifnull(k.fans, 0) AS unique_users_click, CAST(ifnull(k.mailed, 0) AS BIGINT) AS email_clicks,
       ifnull(a.n, 0) AS rsvp_events, ifnull(a.fans, 0) AS unique_users_rsvp,
       ifnull(CAST(ifnull(k.mailed, 0) AS DOUBLE) / nullif(s.mailed, 0), 0.0) AS boost_ctr_email
FROM (FROM happenings_counted WHERE what = 'seen') s
LEFT JOIN (FROM happenings_counted WHERE what = 'clicked') k USING (event_id, date)
LEFT JOIN (FROM happenings_counted WHERE what = 'answered') a USING (event_id, date)""",
}

INT_FEATURED_EVENT_IMPRESSIONS_SQL = with_ctes(
    IMPRESSION_LOG_CTES, "SELECT * FROM int_featured_event_impressions")
DIM_EVENT_IMPRESSION_SQL = with_ctes(DEDUP_CTES, "SELECT * FROM dim_event_impression")
DIM_FEATURED_EVENT_SQL = with_ctes(FEATURED_CTES, "SELECT * FROM dim_featured_event")
DIM_FEATURED_EVENTS_RSVPS_SQL = with_ctes(RSVP_CTES, "SELECT * FROM dim_featured_events_rsvps")
DIM_FEATURED_EVENTS_TICKET_CLICKS_SQL = with_ctes(
    CLICK_CTES, "SELECT * FROM dim_featured_events_ticket_clicks")
FCT_EVENT_IMPRESSION_SQL = with_ctes(IMPRESSION_FACT_CTES, "SELECT * FROM fct_event_impression")
FCT_EVENT_CLICK_BODY_SQL = with_ctes(ATTRIBUTED_CLICK_CTES, """
SELECT row_number() OVER (ORDER BY clicked_at NULLS LAST, event_id NULLS LAST,
                                   fan_id NULLS LAST) AS click_id,
       event_id, artist_id, fan_id, surface, placement_type, traffic_source_category,
       CAST(NULL AS VARCHAR) AS nonce, clicked_at
FROM attributed_clicks""")
CLICK_LAST_IMPRESSION_SQL = with_ctes(DAILY_CTES, """
SELECT click_id, any_value(c.event_id) AS event_id, any_value(c.fan_id) AS fan_id, any_value(clicked_at) AS clicked_at,
       max(i.shown).nonce AS impression_nonce, max(i.shown).surface AS impression_surface,
       max(i.shown).placement AS impression_placement,
       (epoch_us(any_value(clicked_at)) - epoch_us(max(i.shown).at)) / 1e6 AS seconds_since_impression
FROM (SELECT *, row_number() OVER (ORDER BY clicked_at NULLS LAST, event_id NULLS LAST, fan_id NULLS LAST) AS click_id
      FROM attributed_clicks) c
LEFT JOIN (SELECT event_id, fan_id, {'at': impression_logged_at, 'nonce': nonce, 'surface': surface, 'placement': placement_type} AS shown
           FROM fct_event_impression) i
  ON i.event_id = c.event_id AND i.fan_id = c.fan_id AND i.shown.at <= c.clicked_at
GROUP BY click_id""")
FCT_EVENT_DAILY_BODY_SQL = with_ctes(DAILY_CTES, "SELECT * FROM fct_event_daily")
FCT_BOOST_EVENT_INVENTORY_BODY_SQL = with_ctes(IMPRESSION_FACT_CTES, """
SELECT event_id, artist_id, boost_start_date, boost_end_date, campaign_state,
       campaign_flat_fee, lifetime_impressions, lifetime_unique_users,
       ntile(5) OVER (ORDER BY lifetime_impressions, event_id NULLS LAST) AS size_quintile,
       CASE WHEN lifetime_impressions = 0 THEN 'no_activity'
            WHEN lifetime_impressions < 100 THEN 'xs'
            WHEN lifetime_impressions < 1000 THEN 'small'
            WHEN lifetime_impressions < 10000 THEN 'medium'
            WHEN lifetime_impressions < 100000 THEN 'large'
            ELSE 'xl' END AS size_bucket
FROM (SELECT f.event_id, f.artist_id, f.boost_start_date, f.boost_end_date,
             f.campaign_state, f.campaign_flat_fee,
             coalesce(r.n, 0) AS lifetime_impressions,
             coalesce(r.fans, 0) AS lifetime_unique_users
      FROM dim_featured_event f
      LEFT JOIN (SELECT event_id, count(*) AS n, count(DISTINCT fan_id) AS fans
                 FROM fct_event_impression GROUP BY event_id) r ON f.event_id = r.event_id)""")
MART_FEATURED_EVENT_PERFORMANCE_SQL = with_ctes(DAILY_CTES, """
SELECT f.event_id, f.fe_source, f.boost_start_date, f.boost_end_date,
       CAST(sum(d.pixel_impressions) AS BIGINT) AS total_pixel_impressions,
       CAST(sum(d.email_impressions) AS BIGINT) AS total_email_impressions,
       CAST(sum(d.total_impressions) AS BIGINT) AS total_impressions,
       CAST(sum(d.unique_impressions) AS BIGINT) AS total_unique_impressions,
       CAST(sum(d.ticket_clicks) AS BIGINT) AS total_ticket_clicks,
       CAST(sum(d.rsvp_events) AS BIGINT) AS total_rsvps,
       min(d.date) AS first_activity_date, max(d.date) AS last_activity_date,
       count(DISTINCT d.date) AS active_days
FROM dim_featured_event f LEFT JOIN fct_event_daily d ON f.event_id = d.event_id
GROUP BY f.event_id, f.fe_source, f.boost_start_date, f.boost_end_date""")
