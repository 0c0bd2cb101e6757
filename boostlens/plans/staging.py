"""Staging models: one typed view per raw source.

Each function takes the raw DataFrame (read with its declared schema) and returns the
typed one.  Only the two array sources change the row count: an impression listing
several events becomes one row per listed event.  Nothing is filtered or deduplicated
here, and unused columns cost nothing, because Catalyst prunes them before the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    date_prefix,
    epoch_to_timestamp,
    int_via_text,
    strict_cast,
    text_timestamp,
)
from ..operators.core import conform, normalize_ids


def _c(name: str) -> Column:
    return F.col(name)


def _int(name: str) -> Column:
    return strict_cast(F.col(name), "int").alias(name)


def _ts(name: str, alias: str | None = None) -> Column:
    return epoch_to_timestamp(name).alias(alias or name)


def _id(name: str, alias: str | None = None) -> Column:
    return int_via_text(name).alias(alias or name)


def _element_id(c: Column) -> Column:
    """An exploded id element as int; an empty string is read as NULL."""
    return int_via_text(F.nullif(c, F.lit("")))


def stg_artist_batch(raw: DataFrame) -> DataFrame:
    """The artist catalogue: ``id`` becomes ``artist_id``; counts and ids as int."""
    ints = ["media_id", "upcoming_event_count", "tracker_count", "tour_trailer_media_id",
            "label_id", "label_optin", "label_parent_id"]
    rest = [
        "name", "music_brainz_id", "facebook_page_url", "formation", "bio", "members",
        "active_since", "hometown", "links", "created_at", "updated_at", "status",
        "custom_contents", "label_name", "label_parent_name", "name_variations", "genres",
        "aliases", "urls", "relations", "tracking", "verified", "disambig_flag",
        "show_performers_on_tab", "auto_publish_new_events", "apple_play_whitelist",
        "bt_ticketlink", "on_tour", "testing", "artist_optin_show_phone_number",
        "show_multi_ticket", "is_managed", "is_premium", "facebook_page_id",
    ]
    return raw.select(strict_cast("id", "int").alias("artist_id"), *[_int(c) for c in ints],
                      *[_c(c) for c in rest])


EVENT_CATALOGUE_INTS = frozenset({
    "artist_event_int_id", "media_id", "artist_id", "artist_media_id", "artist_tracker_count",
    "num_collected_tickets", "num_managed_tickets", "rsvp_count", "venue_media_id"})


def stg_events_batch_v2(raw: DataFrame) -> DataFrame:
    """The event catalogue: counts and ids as int, dates and venue id kept as text."""
    return conform(raw, [(c, c, "int" if c in EVENT_CATALOGUE_INTS else None)
                         for c in raw.columns])


# Event statuses the documented event staging treats as valid.
VALID_EVENT_STATUSES = ("upcoming", "cancelled", "postponed", "past")


def stg_events(raw: DataFrame) -> DataFrame:
    """Events from a JSON-lines feed, with date parts and a status check.

    Rows lacking an event id, artist id or date are dropped.  ``is_valid_status`` is
    true for the listed statuses and false otherwise, NULL included.
    """
    kept = raw.where(F.col("event_id").isNotNull() & F.col("artist_id").isNotNull()
                     & F.col("event_date").isNotNull())
    day = F.col("event_date").cast("date")
    return kept.select(
        "event_id", "artist_id", "venue_id", "event_date", "event_status", "ticket_url",
        "created_at", "updated_at", day.alias("event_date_only"),
        F.date_format(day, "yyyy-MM").alias("event_month"),
        F.year(day).alias("event_year"),
        F.coalesce(F.col("event_status").isin(*VALID_EVENT_STATUSES), F.lit(False))
        .alias("is_valid_status"))


def parse_event_feed(lines: DataFrame) -> DataFrame:
    """The events in a feed's ``line`` column, in the columns of ``EVENT_FEED_SCHEMA``.

    A line that is not one complete JSON object gives no row; times that don't parse are NULL.
    """
    names = [f.split()[0] for f in EVENT_FEED_SCHEMA.split(", ")]
    # Wrapped in an array, a line is read to its end, so anything after the object is an error.
    events = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit("]")),
                         f"array<struct<{', '.join(f'{n}: string' for n in names)}>>",
                         {"allowSingleQuotes": "false"})
    parsed = lines.select(events.alias("events")).where(F.size("events") == 1).select(
        F.get("events", F.lit(0)).alias("e")).select("e.*")
    return parsed.withColumns({
        n: F.replace(n, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz")
        for n in ("event_date", "created_at", "updated_at")})


# Declared schema of the JSON-lines event feed.
EVENT_FEED_SCHEMA = (
    "event_id string, artist_id string, venue_id string, event_date timestamp_ntz, "
    "event_status string, ticket_url string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz"
)


def stg_venues_batch(raw: DataFrame) -> DataFrame:
    """The venue snapshot, one row per venue: ``id`` becomes text ``venue_id``; counts as int."""
    return raw.select(
        F.col("id").cast("string").alias("venue_id"), "name", "address", "city_name",
        "region_code", "country_name", "postal_code", "latitude", "longitude", "deleted",
        "modification_date", _int("verified"), "latlong", "website", "phone_number",
        _int("media_id"), "location", "description", _int("video_media_id"),
        _int("age_requirement"), _int("capacity"), "facebook_page", "youtube_channel",
        "instagram_user", "twitter_handle", _int("is_managed"), "type",
        "fan_venue_media_modification_date", _int("num_events"), _int("tracker_count"),
        "tracking", "is_premium", "timezone", _int("banner_media_id"),
        _int("from_google_place"), _int("alert_radius"), "tiktok_handle",
        "normalized_country", "normalized_city", "normalized_region_code",
        "country_iso_code", "currency_code", "continent", _int("test_venue"),
        "name_variations", "is_niva",
    )


def stg_alacarte_artists_events(raw: DataFrame) -> DataFrame:
    """Links of artist packages to events, deleted rows kept; epoch times as UTC timestamps."""
    return raw.select(
        _int("id"), _int("event_id"), _int("package_id"), "description", "event_data",
        "status", _ts("created_at"), _ts("updated_at"), "created_by", "updated_by",
        _ts("activated_at"), _int("deleted"),
    )


def stg_alacarte_artists_packages(raw: DataFrame) -> DataFrame:
    """Artist packages, deleted rows kept; price stays text; epoch times as UTC timestamps."""
    return raw.select(
        _int("id"), _int("artist_id"), _int("manager_id"), "description", "checkout_id",
        "invoice_id", "sf_opportunity_id", "price", "source", "status", "created_by",
        "updated_by", _ts("start_date_time"), _ts("end_date_time"), _ts("created_at"),
        _ts("updated_at"), _ts("activated_at"), _int("deleted"),
    )


def stg_alacarte_promoter_events(raw: DataFrame) -> DataFrame:
    """Links of promoter packages to events, deleted rows kept; ids as int, event id text."""
    return raw.select(
        _id("id"), F.col("event_id").cast("string").alias("event_id"), "reason",
        _ts("start_date"), "pixels", "info", _id("package_id"), "created_by", "updated_by",
        _ts("created_at"), _ts("updated_at"), "deleted", "genres",
    )


def stg_alacarte_promoter_packages(raw: DataFrame) -> DataFrame:
    """Promoter packages, deleted rows kept; ids as int, decimal price, UTC timestamps."""
    return raw.select(
        _id("id"), _id("promoter_id"), "name", "description", "sf_opportunity_id",
        "invoice_id", "status", _ts("activated_at"), "audience_sharing", "type",
        "created_by", "updated_by", _ts("created_at"), _ts("updated_at"), "deleted",
        strict_cast("price", "decimal(10,2)").alias("price"),
    )


def stg_featured_events(raw: DataFrame) -> DataFrame:
    """Current state of promoted events, one row per raw row; ids as int, dates as text."""
    ids = ["event_id", "artist_id", "venue_id", "festival_id"]
    return normalize_ids(raw, ids).select(
        *ids, "fe_source", "boost_start_date", "boost_end_date")


def stg_featured_events_changelog(raw: DataFrame) -> DataFrame:
    """Campaign changelog, one row per logged version, with the tracked time parsed."""
    return raw.select(
        _id("event_id"), _id("artist_id"), _id("venue_id"), _id("festival_id"), "sources",
        "boost_start_date", "boost_end_date",
        F.col("campaign_flat_fee").cast("double"), F.col("urgency_score").cast("double"),
        "urgency_basis", "cpc_goal_met", "cpm_goal_met", "campaign_state", "goal_achieved",
        "change_type", text_timestamp("tracked_at").alias("tracked_at"), "dt",
    )


def stg_featured_events_pixel_impressions(raw: DataFrame) -> DataFrame:
    """Web pixel impressions, one typed row per raw row; date prefix, parsed time."""
    return raw.select(
        _id("artist_event_int_id"), date_prefix("ds").alias("ds"), "fe_source", "source",
        "nonce", _id("user_id"), "user_agent",
        text_timestamp("datetime").alias("pixel_datetime"), "referer", "ip_address",
        "property", "custom", "json",
    )


def stg_featured_events_pixel_impressions_v2(raw: DataFrame) -> DataFrame:
    """App pixel impressions, one row per listed event id (empty id read as NULL)."""
    exploded = raw.select("*", F.explode("featured_event_ids").alias("_event"))
    return exploded.select(
        _element_id(F.col("_event")).alias("artist_event_int_id"),
        date_prefix("ds").alias("ds"), F.col("source").alias("fe_source"), "source", "nonce",
        F.lit(None).cast("int").alias("user_id"), "user_agent",
        text_timestamp("timestamp").alias("pixel_datetime"), "referer", "ip_address",
        "property", "request_uid", _int("status_code"), "path", "query_string",
        F.col("is_valid").cast("boolean"), "param_json", "custom", _int("came_from"), "date",
    )


def stg_featured_events_email_impressions(raw: DataFrame) -> DataFrame:
    """E-mail opens, one row per listed featured event id, the whole list kept."""
    exploded = raw.select("*", F.explode("featured_events_ids").alias("_event"))
    return exploded.select(
        _element_id(F.col("_event")).alias("artist_event_int_id"),
        F.col("ds").cast("date"), F.lit("email").alias("fe_source"), "nonce",
        _id("user_id"), F.col("useragent").alias("user_agent"), "category", "event",
        "email", "sg_machine_open", "ip", "sg_content_type", "sg_event_id",
        "sg_message_id", "sg_template_id", "sg_template_name", "response",
        "correlation_id", "reason", "status", "type", "smtp_id", "last_opened_at",
        F.col("activity_id").cast("bigint"), F.col("message_id").cast("bigint"), "url",
        _int("venue_id"), "timestamp_str",
        F.col("timestamp").cast("bigint").alias("event_timestamp"),
        "artist_ids", "event_ids", "featured_events_ids", "upcoming_event_ids",
    )


def stg_featured_events_rsvps(raw: DataFrame) -> DataFrame:
    """RSVPs, one typed row per raw row; source becomes ``fe_source``."""
    return raw.select(
        _id("artist_event_int_id"), date_prefix("ds").alias("ds"),
        F.col("source").alias("fe_source"), "nonce", _id("user_id"), "status", "action",
        text_timestamp("timestamp").alias("rsvp_timestamp"),
        text_timestamp("created_at").alias("created_at"), "fe_sources",
    )


def stg_featured_events_ticket_clicks(raw: DataFrame) -> DataFrame:
    """Ticket clicks, one typed row per raw row, raw JSON payload kept."""
    return raw.select(
        _id("artist_event_int_id"), date_prefix("ds").alias("ds"), "fe_source",
        text_timestamp("click_datetime").alias("click_datetime"), _id("user_id"),
        "user_agent", "artist", "event_region", "event_country", "event_city",
        "ticket_seller_url", "ticket_seller_host", "mobile", "referer_host", "referer",
        "extended_affil_code", _id("came_from"), "app_id", "affil_code", "ip", "json",
    )
