"""Declared schemas of the raw sources and readers that apply them.

Each raw table is read with its declared schema rather than an inferred one, so a file
whose column types drift fails at the scan instead of deep inside a model.  Two sources
(the artist catalogue and artist packages) are optional: where their files are absent
the reader returns an empty frame of the declared schema, and every model built on them
is empty rather than missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import path_exists
from .catalog import catalog_table

_STR_LIST = "array<string>"

# Declared raw column types, in file order.
RAW_SCHEMAS: dict[str, str] = {
    "pixelactivities": (
        "artist_event_int_id string, user_id string, ds string, fe_source string, source string, "
        "nonce string, user_agent string, referer string, ip_address string, property string, "
        "json string, datetime string, custom struct<slot:string,position:int>"
    ),
    "pixel_impressions_v2": (
        f"featured_event_ids {_STR_LIST}, ds string, source string, nonce string, user_agent string, "
        "referer string, ip_address string, property string, request_uid string, status_code int, "
        "path string, query_string string, is_valid boolean, param_json string, "
        "custom struct<sdk:string>, came_from int, date string, timestamp string"
    ),
    "email_real_opens": (
        f"activity_id bigint, featured_events_ids {_STR_LIST}, ds date, nonce string, useragent string, "
        "category string, event string, email string, sg_machine_open string, ip string, "
        "sg_content_type string, sg_event_id string, sg_message_id string, sg_template_id string, "
        "sg_template_name string, response string, correlation_id string, reason string, "
        "status string, type string, smtp_id string, last_opened_at string, url string, "
        "timestamp_str string, user_id string, message_id bigint, timestamp bigint, venue_id int, "
        f"artist_ids {_STR_LIST}, event_ids {_STR_LIST}, upcoming_event_ids {_STR_LIST}"
    ),
    "ticketclicks": (
        "artist_event_int_id string, user_id string, ds string, fe_source string, user_agent string, "
        "artist string, event_region string, event_country string, event_city string, "
        "ticket_seller_url string, ticket_seller_host string, mobile string, referer_host string, "
        "referer string, extended_affil_code string, app_id string, affil_code string, ip string, "
        "came_from string, json string, click_datetime string"
    ),
    "rsvps": (
        "artist_event_int_id string, user_id string, ds string, source string, nonce string, "
        f"status string, action string, timestamp string, created_at string, fe_sources {_STR_LIST}"
    ),
    "featured_events": (
        "event_id string, artist_id string, venue_id string, festival_id string, fe_source string, "
        "boost_start_date string, boost_end_date string"
    ),
    "featured_events_changelog": (
        f"event_id string, artist_id string, venue_id string, festival_id string, sources {_STR_LIST}, "
        "boost_start_date string, boost_end_date string, urgency_basis string, campaign_state string, "
        "change_type string, dt string, campaign_flat_fee double, urgency_score double, "
        "cpc_goal_met boolean, cpm_goal_met boolean, goal_achieved boolean, tracked_at string"
    ),
    "alacarte_promoter_packages": (
        "id string, promoter_id string, name string, description string, sf_opportunity_id string, "
        "invoice_id string, status string, type string, created_by string, updated_by string, "
        "activated_at bigint, created_at bigint, updated_at bigint, audience_sharing boolean, "
        "deleted boolean, price decimal(10,2)"
    ),
    "alacarte_promoter_events": (
        "id string, package_id string, event_id string, reason string, info string, created_by string, "
        "updated_by string, genres string, start_date bigint, created_at bigint, updated_at bigint, "
        f"pixels {_STR_LIST}, deleted boolean"
    ),
    "alacarte_artists_events": (
        "id bigint, event_id bigint, package_id bigint, deleted int, description string, "
        "event_data string, status string, created_by string, updated_by string, created_at bigint, "
        "updated_at bigint, activated_at bigint"
    ),
    "alacarte_artists_packages": (
        "id bigint, artist_id bigint, manager_id bigint, deleted int, description string, "
        "checkout_id string, invoice_id string, sf_opportunity_id string, price string, source string, "
        "status string, created_by string, updated_by string, start_date_time bigint, "
        "end_date_time bigint, created_at bigint, updated_at bigint, activated_at bigint"
    ),
    "artist_batch": (
        "id bigint, name string, music_brainz_id string, media_id bigint, facebook_page_url string, "
        "facebook_page_id bigint, upcoming_event_count bigint, tracker_count bigint, formation string, "
        "bio string, members string, active_since string, hometown string, links string, "
        "created_at string, updated_at string, status string, tour_trailer_media_id bigint, "
        "custom_contents string, label_id bigint, label_name string, label_optin bigint, "
        "label_parent_id bigint, label_parent_name string, "
        f"name_variations {_STR_LIST}, genres {_STR_LIST}, aliases {_STR_LIST}, urls {_STR_LIST}, "
        f"relations {_STR_LIST}, tracking struct<origin:string>, verified boolean, "
        "disambig_flag boolean, show_performers_on_tab boolean, auto_publish_new_events boolean, "
        "apple_play_whitelist boolean, bt_ticketlink boolean, on_tour boolean, testing boolean, "
        "artist_optin_show_phone_number boolean, show_multi_ticket boolean, is_managed boolean, "
        "is_premium boolean"
    ),
    "event_feed": "line string, ds string",
    "events_batch_v2": (
        "event_id string, artist_event_int_id bigint, version string, artist_event_id string, "
        "title string, description string, artist_name string, artist_stamp string, "
        "first_manager_ticket_type string, venue_id string, venue_name string, venue_location string, "
        "venue_address string, venue_city string, venue_region string, venue_country string, "
        "venue_country_iso_code string, venue_postal_code string, venue_latlong string, "
        "venue_timezone string, venue_deleted string, venue_modification_date string, "
        "on_sale_date_time string, announcement_date_time string, last_modified_time string, "
        "starts_at string, starts_at_gmt string, cutover_datetime_gmt string, ends_at string, "
        "datetime_display_rule string, streaming_url string, streaming_service_type string, "
        "streaming_service_name string, streaming_service_logo string, playback_status string, "
        "subscription_channel string, chat_channel_id string, media_id bigint, artist_id bigint, "
        "artist_media_id bigint, artist_tracker_count bigint, num_collected_tickets bigint, "
        "num_managed_tickets bigint, rsvp_count bigint, venue_media_id bigint, "
        "use_custom_title boolean, artist_verified boolean, artist_on_tour boolean, "
        "show_multi_ticket boolean, widget_visible boolean, streaming_event boolean, "
        "embeddable boolean, testing_artist boolean, platform_plus boolean, platform_ticket boolean, "
        "sold_out boolean, free boolean, has_tickets boolean, promoted boolean, "
        f"tags {_STR_LIST}, artist_genres {_STR_LIST}, lineup {_STR_LIST}, lineup_names {_STR_LIST}, "
        f"manager_tickets {_STR_LIST}, platform_tickets {_STR_LIST}, subscription_types {_STR_LIST}, "
        f"festival_names {_STR_LIST}, festival_ids {_STR_LIST}, presale {_STR_LIST}, "
        "tickets array<struct<kind:string,url:string,status:string>>, tracking struct<origin:string>, "
        "venue_latitude double, venue_longitude double"
    ),
    "venues_batch": (
        "id string, name string, address string, city_name string, region_code string, "
        "country_name string, postal_code string, latitude string, longitude string, deleted string, "
        "modification_date string, latlong string, website string, phone_number string, "
        "location string, description string, facebook_page string, youtube_channel string, "
        "instagram_user string, twitter_handle string, type string, "
        "fan_venue_media_modification_date string, timezone string, tiktok_handle string, "
        "normalized_country string, normalized_city string, normalized_region_code string, "
        "country_iso_code string, currency_code string, continent string, verified int, "
        "media_id int, video_media_id int, age_requirement int, capacity int, is_managed int, "
        "num_events int, tracker_count int, banner_media_id int, from_google_place int, "
        "alert_radius int, test_venue int, tracking struct<origin:string>, "
        f"name_variations {_STR_LIST}, is_premium boolean, is_niva boolean"
    ),
}

# Sources that a deployment may lack; their models are then empty.
OPTIONAL_SOURCES = frozenset({"artist_batch", "alacarte_artists_packages"})


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def empty_source(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], raw_schema(name))


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table under ``root`` with its declared schema.

    ``root`` is a folder, or ``catalog:schema`` for a schema of the session's catalog.
    """
    schema = raw_schema(name)
    database = catalog_table(root)
    if database:
        table = f"{database}.{name}"
        if name in OPTIONAL_SOURCES and not spark.catalog.tableExists(table):
            return empty_source(spark, name)
        return spark.table(table).to(schema)
    path = source_path(root, name)
    if name in OPTIONAL_SOURCES and not path_exists(spark, path):
        return empty_source(spark, name)
    return spark.read.schema(schema).parquet(path)


def read_json_source(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines with a declared schema; malformed lines fail the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


class RawTables:
    """Lazy access to the raw tables under one folder, by attribute or by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self[name]
        raise AttributeError(name)
