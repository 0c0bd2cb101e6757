"""Reference SQL (DuckDB dialect) for the staging models, over the raw tables by name.

Each constant is a complete SELECT; the mart SQL reuses them as common table
expressions through ``with_ctes``.  Tests run these in DuckDB and compare with the
Spark models.
"""

from __future__ import annotations


def with_ctes(ctes: dict[str, str], final: str) -> str:
    """``WITH name AS (sql), ... final``."""
    body = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {body}\n{final}"


def _ts(col: str) -> str:
    return f"CAST(replace({col}, 'T', ' ') AS TIMESTAMP)"


def _epoch(col: str) -> str:
    return f"make_timestamp(CAST({col} AS BIGINT) * 1000000)"


def _day(col: str) -> str:
    return f"CAST(substr({col}, 1, 10) AS DATE)"


STG_FEATURED_EVENTS_PIXEL_IMPRESSIONS_SQL = f"""
SELECT CAST(artist_event_int_id AS INTEGER) AS artist_event_int_id, {_day('ds')} AS ds,
       fe_source, source, nonce, CAST(user_id AS INTEGER) AS user_id, user_agent,
       {_ts('datetime')} AS pixel_datetime, referer, ip_address, property, custom, json
FROM pixelactivities"""

STG_FEATURED_EVENTS_PIXEL_IMPRESSIONS_V2_SQL = f"""
SELECT CAST(NULLIF(_event, '') AS INTEGER) AS artist_event_int_id, {_day('ds')} AS ds,
       source AS fe_source, source, nonce, CAST(NULL AS INTEGER) AS user_id, user_agent,
       {_ts('"timestamp"')} AS pixel_datetime, referer, ip_address, property, request_uid,
       status_code, path, query_string, is_valid, param_json, custom, came_from, "date"
FROM (SELECT *, unnest(featured_event_ids) AS _event FROM pixel_impressions_v2)"""

STG_FEATURED_EVENTS_EMAIL_IMPRESSIONS_SQL = """
SELECT CAST(NULLIF(_event, '') AS INTEGER) AS artist_event_int_id, CAST(ds AS DATE) AS ds,
       'email' AS fe_source, nonce, CAST(user_id AS INTEGER) AS user_id,
       useragent AS user_agent, category, event, email, sg_machine_open, ip,
       sg_content_type, sg_event_id, sg_message_id, sg_template_id, sg_template_name,
       response, correlation_id, reason, status, type, smtp_id, last_opened_at,
       activity_id, message_id, url, venue_id, timestamp_str,
       "timestamp" AS event_timestamp, artist_ids, event_ids, featured_events_ids,
       upcoming_event_ids
FROM (SELECT *, unnest(featured_events_ids) AS _event FROM email_real_opens)"""

STG_FEATURED_EVENTS_RSVPS_SQL = f"""
SELECT CAST(artist_event_int_id AS INTEGER) AS artist_event_int_id, {_day('ds')} AS ds,
       source AS fe_source, nonce, CAST(user_id AS INTEGER) AS user_id, status, action,
       {_ts('"timestamp"')} AS rsvp_timestamp, {_ts('created_at')} AS created_at, fe_sources
FROM rsvps"""

STG_FEATURED_EVENTS_TICKET_CLICKS_SQL = f"""
SELECT CAST(artist_event_int_id AS INTEGER) AS artist_event_int_id, {_day('ds')} AS ds,
       fe_source, {_ts('click_datetime')} AS click_datetime,
       CAST(user_id AS INTEGER) AS user_id, user_agent, artist, event_region,
       event_country, event_city, ticket_seller_url, ticket_seller_host, mobile,
       referer_host, referer, extended_affil_code, CAST(came_from AS INTEGER) AS came_from,
       app_id, affil_code, ip, json
FROM ticketclicks"""

STG_FEATURED_EVENTS_SQL = """
SELECT CAST(event_id AS INTEGER) AS event_id, CAST(artist_id AS INTEGER) AS artist_id,
       CAST(venue_id AS INTEGER) AS venue_id, CAST(festival_id AS INTEGER) AS festival_id,
       fe_source, boost_start_date, boost_end_date
FROM featured_events"""

STG_FEATURED_EVENTS_CHANGELOG_SQL = f"""
SELECT CAST(event_id AS INTEGER) AS event_id, CAST(artist_id AS INTEGER) AS artist_id,
       CAST(venue_id AS INTEGER) AS venue_id, CAST(festival_id AS INTEGER) AS festival_id,
       sources, boost_start_date, boost_end_date,
       CAST(campaign_flat_fee AS DOUBLE) AS campaign_flat_fee,
       CAST(urgency_score AS DOUBLE) AS urgency_score, urgency_basis, cpc_goal_met,
       cpm_goal_met, campaign_state, goal_achieved, change_type,
       {_ts('tracked_at')} AS tracked_at, dt
FROM featured_events_changelog"""

STG_ALACARTE_PROMOTER_PACKAGES_SQL = f"""
SELECT CAST(id AS INTEGER) AS id, CAST(promoter_id AS INTEGER) AS promoter_id, name,
       description, sf_opportunity_id, invoice_id, status,
       {_epoch('activated_at')} AS activated_at, audience_sharing, type, created_by,
       updated_by, {_epoch('created_at')} AS created_at,
       {_epoch('updated_at')} AS updated_at, deleted, price
FROM alacarte_promoter_packages"""

STG_ALACARTE_PROMOTER_EVENTS_SQL = f"""
SELECT CAST(id AS INTEGER) AS id, CAST(event_id AS VARCHAR) AS event_id, reason,
       {_epoch('start_date')} AS start_date, pixels, info,
       CAST(package_id AS INTEGER) AS package_id, created_by, updated_by,
       {_epoch('created_at')} AS created_at, {_epoch('updated_at')} AS updated_at,
       deleted, genres
FROM alacarte_promoter_events"""

STG_ALACARTE_ARTISTS_EVENTS_SQL = f"""
SELECT CAST(id AS INTEGER) AS id, CAST(event_id AS INTEGER) AS event_id,
       CAST(package_id AS INTEGER) AS package_id, description, event_data, status,
       {_epoch('created_at')} AS created_at, {_epoch('updated_at')} AS updated_at,
       created_by, updated_by, {_epoch('activated_at')} AS activated_at,
       CAST(deleted AS INTEGER) AS deleted
FROM alacarte_artists_events"""

STG_VENUES_BATCH_SQL = """
SELECT CAST(id AS VARCHAR) AS venue_id, name, address, city_name, region_code,
       country_name, postal_code, latitude, longitude, deleted, modification_date,
       CAST(verified AS INTEGER) AS verified, latlong, website, phone_number,
       CAST(media_id AS INTEGER) AS media_id, location, description,
       CAST(video_media_id AS INTEGER) AS video_media_id,
       CAST(age_requirement AS INTEGER) AS age_requirement,
       CAST(capacity AS INTEGER) AS capacity, facebook_page, youtube_channel,
       instagram_user, twitter_handle, CAST(is_managed AS INTEGER) AS is_managed, type,
       fan_venue_media_modification_date, CAST(num_events AS INTEGER) AS num_events,
       CAST(tracker_count AS INTEGER) AS tracker_count, tracking, is_premium, timezone,
       CAST(banner_media_id AS INTEGER) AS banner_media_id,
       CAST(from_google_place AS INTEGER) AS from_google_place,
       CAST(alert_radius AS INTEGER) AS alert_radius, tiktok_handle, normalized_country,
       normalized_city, normalized_region_code, country_iso_code, currency_code,
       continent, CAST(test_venue AS INTEGER) AS test_venue, name_variations, is_niva
FROM venues_batch"""

STG_EVENTS_BATCH_V2_SQL = """
SELECT * REPLACE (
  CAST(artist_event_int_id AS INTEGER) AS artist_event_int_id,
  CAST(media_id AS INTEGER) AS media_id, CAST(artist_id AS INTEGER) AS artist_id,
  CAST(artist_media_id AS INTEGER) AS artist_media_id,
  CAST(artist_tracker_count AS INTEGER) AS artist_tracker_count,
  CAST(num_collected_tickets AS INTEGER) AS num_collected_tickets,
  CAST(num_managed_tickets AS INTEGER) AS num_managed_tickets,
  CAST(rsvp_count AS INTEGER) AS rsvp_count, CAST(venue_media_id AS INTEGER) AS venue_media_id)
FROM events_batch_v2"""

# Staging models by name, for reuse as common table expressions.
STAGING_SQL = {
    "stg_featured_events_pixel_impressions": STG_FEATURED_EVENTS_PIXEL_IMPRESSIONS_SQL,
    "stg_featured_events_pixel_impressions_v2": STG_FEATURED_EVENTS_PIXEL_IMPRESSIONS_V2_SQL,
    "stg_featured_events_email_impressions": STG_FEATURED_EVENTS_EMAIL_IMPRESSIONS_SQL,
    "stg_featured_events_rsvps": STG_FEATURED_EVENTS_RSVPS_SQL,
    "stg_featured_events_ticket_clicks": STG_FEATURED_EVENTS_TICKET_CLICKS_SQL,
    "stg_featured_events": STG_FEATURED_EVENTS_SQL,
    "stg_featured_events_changelog": STG_FEATURED_EVENTS_CHANGELOG_SQL,
    "stg_alacarte_promoter_packages": STG_ALACARTE_PROMOTER_PACKAGES_SQL,
    "stg_alacarte_promoter_events": STG_ALACARTE_PROMOTER_EVENTS_SQL,
    "stg_alacarte_artists_events": STG_ALACARTE_ARTISTS_EVENTS_SQL,
    "stg_venues_batch": STG_VENUES_BATCH_SQL,
    "stg_events_batch_v2": STG_EVENTS_BATCH_V2_SQL,
}


def staged(*names: str) -> dict[str, str]:
    """The staging CTEs with the given names, in order."""
    return {n: STAGING_SQL[n] for n in names}
