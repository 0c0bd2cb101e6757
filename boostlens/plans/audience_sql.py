"""Reference SQL (DuckDB dialect) for reach over time, exposure, visits, lift, monthly revenue and build changes.

Each states its rule row by row, without regard to cost.
"""

from __future__ import annotations

from .engagement_sql import (
    CLICK_CTES, CLICK_LAST_IMPRESSION_SQL, DEDUP_CTES, FCT_EVENT_DAILY_BODY_SQL, FEATURED_CTES, IMPRESSION_FACT_CTES, RSVP_CTES,
)
from .packages_sql import PACKAGE_CTES
from .staging_sql import staged, with_ctes

ROLLING_EVENT_REACH_SQL = with_ctes({
    **IMPRESSION_FACT_CTES,
    "seen": "SELECT event_id, fan_id, CAST(impression_logged_at AS DATE) AS day FROM fct_event_impression",
    "calendar": """
SELECT event_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date FROM seen GROUP BY event_id""",
}, """
SELECT c.event_id, c.date, count(*) FILTER (day > date - 7) AS impressions_7d, count(DISTINCT fan_id) FILTER (day > date - 7) AS fans_7d,
       count(day) AS impressions_28d, count(DISTINCT fan_id) AS fans_28d
FROM calendar c LEFT JOIN seen s ON s.event_id = c.event_id AND day BETWEEN date - 27 AND date
GROUP BY c.event_id, c.date""")

EXPOSURE_FREQUENCY_SQL = with_ctes({
    **IMPRESSION_FACT_CTES,
    "credited": f"SELECT DISTINCT impression_nonce AS nonce FROM ({CLICK_LAST_IMPRESSION_SQL}) WHERE impression_nonce IS NOT NULL",
    "shown": "SELECT DISTINCT nonce, event_id, fan_id, impression_logged_at FROM fct_event_impression WHERE fan_id IS NOT NULL",
    "placed": "SELECT nonce, row_number() OVER (PARTITION BY event_id, fan_id ORDER BY impression_logged_at, nonce) AS exposure FROM shown",
}, """
SELECT exposure, count(*) AS impressions, count(c.nonce) AS clicked, count(c.nonce) / count(*) AS click_rate
FROM placed LEFT JOIN credited c USING (nonce) GROUP BY exposure""")

FAN_SESSIONS_SQL = with_ctes({
    **DEDUP_CTES, **CLICK_CTES, **staged("stg_featured_events_rsvps"),
    "activity": """
SELECT user_id AS fan_id, impression_logged_at AS moment, artist_event_int_id AS event_id, 'seen' AS what, NULL AS answer FROM dim_event_impression
UNION ALL SELECT user_id, click_datetime, artist_event_int_id, 'clicked', NULL FROM dim_featured_events_ticket_clicks
UNION ALL SELECT user_id, rsvp_timestamp, artist_event_int_id, 'answered', nonce FROM stg_featured_events_rsvps
          WHERE nonce IS NOT NULL AND artist_event_int_id IS NOT NULL""",
    "gaps": """
SELECT *, ifnull(moment - lag(moment) OVER (PARTITION BY fan_id ORDER BY moment) > INTERVAL 30 MINUTE, true) AS opens
FROM activity WHERE fan_id IS NOT NULL AND moment IS NOT NULL""",
    "visits": "SELECT *, count(*) FILTER (opens) OVER (PARTITION BY fan_id ORDER BY moment, opens DESC ROWS UNBOUNDED PRECEDING) AS visit FROM gaps",
}, """
SELECT fan_id, min(moment) AS session_start, max(moment) AS session_end, count(*) FILTER (what = 'seen') AS impressions,
       count(*) FILTER (what = 'clicked') AS clicks, count(DISTINCT answer) AS rsvps, count(DISTINCT event_id) AS events
FROM visits GROUP BY fan_id, visit""")

BOOST_LIFT_SQL = with_ctes({
    **FEATURED_CTES, **CLICK_CTES, **RSVP_CTES,
    "calendar": """
SELECT CAST(unnest(generate_series(min(click_datetime)::DATE, max(click_datetime)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
FROM dim_featured_events_ticket_clicks""",
    "boosts": """
SELECT DISTINCT event_id, CAST(left(boost_start_date, 10) AS DATE) AS boost_start, CAST(left(boost_end_date, 10) AS DATE) AS boost_end
FROM stg_featured_events WHERE boost_start_date IS NOT NULL""",
    "clicked": "SELECT artist_event_int_id AS event_id, click_datetime::DATE AS day, count(*) AS clicks FROM dim_featured_events_ticket_clicks GROUP BY ALL",
    "answered": "SELECT artist_event_int_id AS event_id, ds AS day, count(*) AS rsvps FROM dim_featured_events_rsvps GROUP BY ALL",
    "boost_days": """
SELECT b.*, day < boost_start AS early, ifnull(clicks, 0) AS clicks, ifnull(rsvps, 0) AS rsvps, day
FROM boosts b LEFT JOIN calendar ON day < boost_start OR day <= boost_end OR boost_end IS NULL
LEFT JOIN clicked USING (event_id, day) LEFT JOIN answered USING (event_id, day)""",
    "totals": """
SELECT event_id, boost_start, boost_end, count(day) FILTER (early) AS days_before, count(day) FILTER (NOT early) AS days_during,
       CAST(ifnull(sum(clicks) FILTER (early), 0) AS BIGINT) AS clicks_before, CAST(ifnull(sum(clicks) FILTER (NOT early), 0) AS BIGINT) AS clicks_during,
       CAST(ifnull(sum(rsvps) FILTER (early), 0) AS BIGINT) AS rsvps_before, CAST(ifnull(sum(rsvps) FILTER (NOT early), 0) AS BIGINT) AS rsvps_during
FROM boost_days GROUP BY ALL""",
}, """
SELECT *, (clicks_during / nullif(days_during, 0)) / nullif(clicks_before / nullif(days_before, 0), 0) AS click_lift,
       (rsvps_during / nullif(days_during, 0)) / nullif(rsvps_before / nullif(days_before, 0), 0) AS rsvp_lift
FROM totals""")

REVENUE_RECOGNITION_SQL = with_ctes({
    **PACKAGE_CTES, **staged("stg_events_batch_v2", "stg_venues_batch"),
    "parts": """
SELECT l.purchaser_type, l.package_id, l.spend, row_number() OVER () AS part,
       coalesce(l.first_day, CAST(left(e.starts_at, 10) AS DATE)) AS first_day, CAST(left(e.starts_at, 10) AS DATE) AS event_day,
       CASE WHEN ifnull(v.capacity, 0) BETWEEN 0 AND 499 THEN 50.0 WHEN v.capacity BETWEEN 500 AND 1499 THEN 100.0
            WHEN v.capacity BETWEEN 1500 AND 2499 THEN 150.0 WHEN v.capacity BETWEEN 2500 AND 4999 THEN 250.0
            WHEN v.capacity BETWEEN 5000 AND 999999999 THEN 500.0 END AS tier_price
FROM owned_links l JOIN stg_events_batch_v2 e ON e.artist_event_int_id = l.event_id
LEFT JOIN stg_venues_batch v ON CAST(v.venue_id AS INT) = CAST(e.venue_id AS INT)""",
    "split": "SELECT *, CAST(spend AS DOUBLE) * tier_price / sum(tier_price) OVER (PARTITION BY purchaser_type, package_id) AS earned FROM parts",
    "earned_days": "SELECT *, unnest(generate_series(first_day, greatest(first_day, event_day), INTERVAL 1 DAY)) AS day FROM split",
    "daily": "SELECT *, earned / count(*) OVER (PARTITION BY part) AS revenue FROM earned_days",
}, """
SELECT purchaser_type, package_id, CAST(date_trunc('month', day) AS DATE) AS month, sum(revenue) AS revenue FROM daily GROUP BY ALL""")

_KPI_COLUMNS = ["pixel_impressions", "email_impressions", "total_impressions", "unique_impressions", "unique_users_impression",
                "ticket_clicks", "unique_users_click", "email_clicks", "rsvp_events", "unique_users_rsvp", "boost_ctr_email"]
_LOGS = ["pixelactivities", "pixel_impressions_v2", "email_real_opens", "ticketclicks", "rsvps"]

COMPARE_BUILD_COLUMNS_SQL = with_ctes({
    "new_build": f"SELECT *, 1 AS there FROM ({FCT_EVENT_DAILY_BODY_SQL})",
    "old_build": with_ctes({log: f"SELECT * FROM main.{log} WHERE CAST(ds AS VARCHAR) < '2026-05-31'" for log in _LOGS},
                           f"SELECT *, 1 AS there FROM ({FCT_EVENT_DAILY_BODY_SQL})"),
    "pairs": """
SELECT o, n FROM old_build o FULL JOIN new_build n
ON o.event_id IS NOT DISTINCT FROM n.event_id AND o.artist_id IS NOT DISTINCT FROM n.artist_id AND o.date IS NOT DISTINCT FROM n.date""",
}, "\nUNION ALL ".join(f"""
SELECT '{c}' AS column_name, count(*) FILTER (o.there = 1 AND n.there = 1 AND o.{c} IS NOT DISTINCT FROM n.{c}) AS equal_rows,
       count(*) FILTER (o.there = 1 AND n.there = 1 AND o.{c} IS DISTINCT FROM n.{c}) AS changed_rows,
       count(*) FILTER (n.there IS NULL) AS only_old, count(*) FILTER (o.there IS NULL) AS only_new FROM pairs""" for c in _KPI_COLUMNS))
