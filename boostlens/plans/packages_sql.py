"""Reference SQL (DuckDB dialect) for boost packages and their purchasers.

Flights are not merged here: the days of each owner and event are listed once, whatever holds them.
"""

from __future__ import annotations

from .engagement_sql import DAILY_CTES
from .staging_sql import with_ctes

PACKAGE_CTES = {
    **DAILY_CTES,
    "live_packages": """
SELECT purchaser_type, package_id, upper(md5(purchaser_type || '||' || coalesce(CAST(buyer AS VARCHAR), '_null_'))) AS promoter_id, spend
FROM (SELECT 'promoter' AS purchaser_type, CAST(id AS INT) AS package_id, CAST(promoter_id AS INT) AS buyer,
             CAST(price AS DECIMAL(10, 2)) AS spend FROM alacarte_promoter_packages WHERE NOT deleted
      UNION ALL
      SELECT 'artist', CAST(id AS INT), artist_id, CAST(price AS DECIMAL(10, 2)) FROM alacarte_artists_packages WHERE deleted = 0)""",
    "live_links": """
SELECT 'promoter' AS purchaser_type, CAST(package_id AS INT) AS package_id, CAST(event_id AS INT) AS event_id,
       CAST(make_timestamp(start_date * 1000000) AS DATE) AS first_day FROM alacarte_promoter_events WHERE NOT deleted
UNION ALL
SELECT 'artist', CAST(package_id AS INT), CAST(event_id AS INT), CAST(make_timestamp(activated_at * 1000000) AS DATE)
FROM alacarte_artists_events WHERE deleted = 0""",
    "owned_links": "SELECT * FROM live_packages JOIN live_links USING (purchaser_type, package_id)",
    "busy_days": """
SELECT event_id, date, sum(CAST(what = 'seen' AS INT)) AS shown, sum(CAST(what = 'clicked' AS INT)) AS clicked
FROM happenings GROUP BY event_id, date""",
    "promoted_days": """
SELECT DISTINCT purchaser_type, package_id, promoter_id, event_id, d.date
FROM owned_links JOIN (SELECT artist_event_int_id AS event_id, starts_at FROM events_batch_v2) USING (event_id)
JOIN busy_days d USING (event_id)
WHERE d.date BETWEEN first_day AND CAST(left(starts_at, 10) AS DATE)""",
}

FCT_BOOST_PACKAGE_SQL = with_ctes(PACKAGE_CTES, """
SELECT purchaser_type, package_id, promoter_id, spend,
       (SELECT count(DISTINCT event_id) FROM live_links l WHERE l.purchaser_type = p.purchaser_type AND l.package_id = p.package_id) AS events,
       CAST(coalesce(shown, 0) AS BIGINT) AS impressions, CAST(coalesce(clicked, 0) AS BIGINT) AS clicks
FROM live_packages p LEFT JOIN (
  SELECT purchaser_type, package_id, sum(shown) AS shown, sum(clicked) AS clicked
  FROM promoted_days JOIN busy_days USING (event_id, date) GROUP BY ALL) USING (purchaser_type, package_id)""")

PROMOTER_CAMPAIGN_REPORT_SQL = with_ctes(PACKAGE_CTES, """
SELECT promoter_id, any_value(purchaser_type) AS purchaser_type, count(*) AS packages, CAST(sum(spend) AS DECIMAL(20, 2)) AS spend,
       (SELECT count(DISTINCT event_id) FROM owned_links l WHERE l.promoter_id = p.promoter_id) AS events,
       CAST(coalesce(any_value(shown), 0) AS BIGINT) AS impressions, CAST(coalesce(any_value(clicked), 0) AS BIGINT) AS clicks,
       coalesce(any_value(fans), 0) AS fans_reached
FROM live_packages p LEFT JOIN (
  SELECT promoter_id, sum(shown) AS shown, sum(clicked) AS clicked
  FROM (SELECT DISTINCT promoter_id, event_id, date FROM promoted_days) JOIN busy_days USING (event_id, date) GROUP BY ALL)
  USING (promoter_id)
LEFT JOIN (SELECT promoter_id, count(DISTINCT fan_id) AS fans FROM promoted_days JOIN happenings h USING (event_id, date)
           WHERE what = 'seen' GROUP BY ALL) USING (promoter_id)
GROUP BY promoter_id""")
