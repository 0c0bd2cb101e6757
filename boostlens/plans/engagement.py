"""Engagement models: impressions, clicks and RSVPs of promoted events.

Data flow::

    pixel, pixel v2, e-mail -> int_featured_event_impressions -> dim_event_impression
    featured events, changelog -> dim_featured_event
    dim_event_impression, dim_featured_event -> fct_event_impression
    ticket clicks -> dim_featured_events_ticket_clicks -> fct_event_click
    rsvps -> dim_featured_events_rsvps
    facts -> fct_event_daily -> mart_featured_event_performance
    fct_event_impression -> fct_boost_event_inventory

Log-sized inputs are shuffled once on their dedup or grouping key.  Joins against the
featured-event dimension deal each event's rows out over several groups, since one event
can hold a large share of all impressions; adaptive execution broadcasts the dimension
when its measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import json_scalar, lower_or_empty, ratio_or_zero, text_timestamp, wall_clock
from ..operators.core import (
    attach_metrics,
    best_per_key,
    bucket_by_thresholds,
    classify,
    code_lookup,
    count_where,
    join_dimension,
    quantile_buckets,
    require_keys,
    sequence_ids,
    stack,
)
from ..operators.ordered import carry_last
from ..sources.lookups import OWNED_TRAFFIC_LABEL
from ..sources.sinks import stored

# Priority of an impression within its nonce: latest ds, then highest event id; the
# other columns only break ties.  The columns that no fact reads come last.
FACT_IMPRESSION_PRIORITY = [
    "ds", "artist_event_int_id", "user_id", "property", "impression_logged_at",
    "impression_channel",
]
IMPRESSION_PRIORITY = [*FACT_IMPRESSION_PRIORITY, "fe_source", "pixel_source"]

# Priority of an RSVP within its nonce: latest ds; the other columns break ties.
RSVP_PRIORITY = ["ds", "artist_event_int_id", "fe_source", "user_id", "status"]
RSVP_COLUMNS = ["artist_event_int_id", "ds", "fe_source", "nonce", "user_id", "status"]

IMPRESSION_COLUMNS = [
    "artist_event_int_id", "ds", "fe_source", "nonce", "user_id", "pixel_source",
    "property", "impression_logged_at", "impression_channel",
]


def build_time(as_of: dt.datetime | None = None) -> Column:
    """The build stamp of a run as a zone-free timestamp literal.

    Pass one value to every model of a run so all ``updated_at`` columns agree.
    """
    return wall_clock(as_of or dt.datetime.now())


# Impression log ----------------------------------------------------------------------

def real_email_opens(email: DataFrame) -> DataFrame:
    """E-mail rows that are real opens naming at least one event.

    ``event`` must equal ``real_open`` ignoring letter case only, and the id list must
    hold an element that is neither NULL nor empty.  The test is on the list, so an
    exploded NULL element of a qualifying list stays.
    """
    named = F.exists("featured_events_ids", lambda x: x.isNotNull() & (x != F.lit("")))
    return email.where((F.lower("event") == F.lit("real_open")) & named)


def int_featured_event_impressions(pixel: DataFrame, pixel_v2: DataFrame,
                                   email: DataFrame) -> DataFrame:
    """Bag union of the three impression channels, labelled by channel."""
    web = pixel.select(
        "artist_event_int_id", "ds", "fe_source", "nonce", "user_id",
        F.col("source").alias("pixel_source"), "property",
        F.col("pixel_datetime").alias("impression_logged_at"))
    app = pixel_v2.select(
        "artist_event_int_id", "ds", "fe_source", "nonce", "user_id",
        F.col("source").alias("pixel_source"), "property",
        F.col("pixel_datetime").alias("impression_logged_at"))
    mail = real_email_opens(email).select(
        "artist_event_int_id", "ds", "fe_source", "nonce", "user_id",
        F.lit(None).cast("string").alias("pixel_source"),
        F.lit(None).cast("string").alias("property"),
        text_timestamp("timestamp_str").alias("impression_logged_at"))
    return stack([web, app, mail], "impression_channel", ["pixel", "pixel_v2", "email"])


def dim_event_impression(impressions: DataFrame) -> DataFrame:
    """One impression per nonce: latest ``ds``, then highest event id, across channels.

    The remaining columns break ties (greatest first, NULLs last), so the kept row is
    the same on every run, the model is idempotent, and the streaming dedup, built on the
    same operator, keeps the same row.
    """
    keyed = require_keys(impressions, ["nonce", "artist_event_int_id"])
    return best_per_key(keyed, "nonce", IMPRESSION_PRIORITY, IMPRESSION_COLUMNS)


def fact_impressions(impressions: DataFrame) -> DataFrame:
    """``dim_event_impression`` without its two source columns.

    They come last in the order of priority, so the same rows are kept, while the log is
    read, sorted and shuffled without them.
    """
    keyed = require_keys(impressions, ["nonce", "artist_event_int_id"])
    return best_per_key(keyed, "nonce", FACT_IMPRESSION_PRIORITY,
                        ["nonce", *FACT_IMPRESSION_PRIORITY])


def impression_build_changes(impressions: DataFrame, before) -> DataFrame:
    """Row-level difference between the impression dimension built from rows with
    ``ds`` before ``before`` (the earlier build) and the one built from all rows.

    Each build holds one row per nonce and the nonce is part of the row, so rows of
    different nonces never match and the bag difference is decided per nonce.  Both
    builds' winners come from one grouped pass (the earlier build's as a conditional
    maximum), so the log is shuffled once.  Output: ``side`` (``new_only`` or
    ``old_only``), the nine columns and ``copies`` (always 1).
    """
    keyed = require_keys(impressions, ["nonce", "artist_event_int_id"])
    best = F.struct(*IMPRESSION_PRIORITY)
    earlier = F.when(F.col("ds") < F.lit(before), best)
    both = keyed.groupBy("nonce").agg(F.max(best).alias("_new"), F.max(earlier).alias("_old"))
    changed = both.where(~F.col("_new").eqNullSafe(F.col("_old")))
    sides = changed.select("nonce", F.explode(F.array(
        F.struct(F.lit("new_only").alias("side"), F.col("_new").alias("row")),
        F.struct(F.lit("old_only").alias("side"), F.col("_old").alias("row")))).alias("_d"))
    present = sides.where(F.col("_d.row").isNotNull())
    return present.select(
        F.col("_d.side").alias("side"),
        *[F.col("nonce") if c == "nonce" else F.col(f"_d.row.{c}").alias(c)
          for c in IMPRESSION_COLUMNS],
        F.lit(1).cast("long").alias("copies"))


# RSVPs and clicks ----------------------------------------------------------------------

def dim_featured_events_rsvps(rsvps: DataFrame) -> DataFrame:
    """One RSVP per nonce, the latest ``ds`` winning; ties break on the other columns,
    greatest first."""
    keyed = require_keys(rsvps.select(*RSVP_COLUMNS), ["nonce", "artist_event_int_id"])
    return best_per_key(keyed, "nonce", RSVP_PRIORITY, RSVP_COLUMNS)


def dim_featured_events_ticket_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks with an event id, UTM medium and campaign read from the JSON payload.

    Repeated clicks are kept: clicks carry no dedup token.
    """
    return clicks.where(F.col("artist_event_int_id").isNotNull()).select(
        "artist_event_int_id", "ds", "fe_source", "click_datetime", "user_id",
        "user_agent", "artist", "event_region", "event_country", "event_city",
        "ticket_seller_url", "ticket_seller_host", "mobile", "referer_host", "referer",
        "app_id", "affil_code", "ip", "came_from",
        json_scalar("json", "utm_medium").alias("utm_medium"),
        json_scalar("json", "utm_campaign").alias("utm_campaign"))


# Featured events ---------------------------------------------------------------------

# Priority of a changelog version within its event: latest tracked time (NULL lowest);
# the other columns only break ties.
CAMPAIGN_PRIORITY = [
    "tracked_at", "campaign_state", "campaign_flat_fee", "urgency_score", "cpc_goal_met",
    "cpm_goal_met", "goal_achieved",
]


def latest_campaign_versions(changelog: DataFrame) -> DataFrame:
    """The changelog row with the greatest ``tracked_at`` per event, whole.

    Written as a grouped maximum over a struct led by ``tracked_at``: it is combined
    map-side, so an event with many versions is reduced before the shuffle, and the
    result is known to hold one row per event, which lets the optimizer drop the join
    wherever a consumer reads no changelog column.  Versions sharing the greatest time
    are ordered by their other columns (greatest first, NULLs lowest), so the winner is
    stable.
    """
    versions = changelog.where(F.col("event_id").isNotNull())
    best = versions.groupBy("event_id").agg(F.max(F.struct(*CAMPAIGN_PRIORITY)).alias("_v"))
    return best.select("event_id", *[F.col(f"_v.{c}").alias(c) for c in CAMPAIGN_PRIORITY])


def dim_featured_event(featured: DataFrame, changelog: DataFrame) -> DataFrame:
    """Every featured row with its event's latest campaign version (NULLs when none)."""
    latest = latest_campaign_versions(changelog).withColumnRenamed("event_id", "_cl_event")
    joined = featured.join(latest, featured["event_id"] == latest["_cl_event"], "left")
    return joined.select(
        "event_id", "artist_id", "venue_id", "festival_id", "fe_source", "boost_start_date",
        "boost_end_date", "campaign_flat_fee", "urgency_score", "cpc_goal_met",
        "cpm_goal_met", "campaign_state", "goal_achieved",
        F.col("tracked_at").alias("last_tracked_at"))


# Facts ------------------------------------------------------------------------------

def boost_eligible(impressions: DataFrame, featured: DataFrame) -> DataFrame:
    """Pairs of a deduplicated impression and a featured row that pass the boost rule.

    The boost must have a start; the end never bounds, and an open-ended boost has no
    lower bound.  Otherwise ``ds`` as ``yyyy-MM-dd`` text must be at least the start
    text, so a start with a time of day excludes its own day.
    """
    f = featured.select(
        F.col("event_id"), F.col("artist_id"), F.col("boost_start_date"),
        F.col("boost_end_date"))
    joined = join_dimension(impressions, f, "artist_event_int_id", "event_id", ["nonce"])
    rule = F.col("boost_start_date").isNotNull() & (
        F.col("boost_end_date").isNull()
        | (F.col("ds").cast("string") >= F.col("boost_start_date")))
    return joined.where(rule)


def impression_surface(channel: Column, prop: Column) -> Column:
    p = F.lower(prop)
    return classify([(channel == "email", "email"), (p == "ios_fan_app", "app_ios"),
                     (p == "android_fan_app", "app_android")], "web")


def fct_event_impression(impressions: DataFrame, featured: DataFrame) -> DataFrame:
    """Boost-eligible impressions of promoted events, classified by surface and placement."""
    pairs = boost_eligible(impressions, featured)
    channel = F.col("impression_channel")
    return pairs.select(
        "nonce", "event_id", "artist_id", F.col("user_id").alias("fan_id"),
        impression_surface(channel, F.col("property")).alias("surface"),
        F.when(channel.isin("pixel_v2", "email"), F.lit("boosted"))
        .otherwise(F.lit("organic")).alias("placement_type"),
        F.coalesce(F.col("impression_logged_at"), F.col("ds").cast("timestamp_ntz"))
        .alias("impression_logged_at"))


def click_surface(fe_source: Column, medium: Column) -> Column:
    src, med = lower_or_empty(fe_source), lower_or_empty(medium)
    return classify([(src == "email", "email"), (med.contains("ios"), "app_ios"),
                     (med.contains("android"), "app_android"), (med.contains("web"), "web")],
                    "other")


def click_placement(fe_source: Column, medium: Column, campaign: Column) -> Column:
    """``boosted`` for e-mail or a campaign like ``%feature_event%`` (``_`` is a
    wildcard); ``organic`` when the medium names no app or web; else ``other``."""
    src, med, camp = lower_or_empty(fe_source), lower_or_empty(medium), lower_or_empty(campaign)
    named = med.contains("ios") | med.contains("android") | med.contains("web")
    return classify([((src == "email") | camp.like("%feature_event%"), "boosted"),
                     (~named, "organic")], "other")


def attributed_clicks(clicks: DataFrame, featured: DataFrame, traffic: DataFrame,
                      owned_label: str = OWNED_TRAFFIC_LABEL) -> DataFrame:
    """Clicks left-joined to the featured rows of their event and attributed.

    Every click stays; a repeated featured row repeats it, an unknown event leaves the
    artist NULL.
    """
    f = featured.select(F.col("event_id").alias("_fe_event"), F.col("artist_id"))
    joined = join_dimension(clicks, f, "artist_event_int_id", "_fe_event",
                            ["click_datetime", "user_id"], "left")
    labelled = code_lookup(joined, "came_from", traffic, "traffic_source_category",
                           if_null="unknown", if_missing=owned_label)
    return labelled.select(
        F.col("artist_event_int_id").alias("event_id"), "artist_id",
        F.col("user_id").alias("fan_id"),
        click_surface(F.col("fe_source"), F.col("utm_medium")).alias("surface"),
        click_placement(F.col("fe_source"), F.col("utm_medium"), F.col("utm_campaign"))
        .alias("placement_type"),
        "traffic_source_category",
        F.col("click_datetime").alias("clicked_at"))


def fct_event_click(clicks: DataFrame, featured: DataFrame, traffic: DataFrame,
                    as_of: Column | None = None,
                    owned_label: str = OWNED_TRAFFIC_LABEL) -> DataFrame:
    """Every click numbered 1..N by time, event and fan (NULLs last), and attributed.

    The attributed clicks are stored first: numbering reads them twice.
    """
    attributed = stored(attributed_clicks(clicks, featured, traffic, owned_label),
                        "attributed_clicks")
    numbered = sequence_ids(attributed, ["clicked_at", "event_id", "fan_id"], "click_id")
    return numbered.select(
        "click_id", "event_id", "artist_id", "fan_id", "surface", "placement_type",
        "traffic_source_category", F.lit(None).cast("string").alias("nonce"),
        "clicked_at", (as_of if as_of is not None else build_time()).alias("updated_at"))


def click_last_impression(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Every click with the last impression that its fan saw of the event, however long before.

    Clicks and impressions are put in one order and each click takes the impression before it, so no
    click meets more than one.  At equal times impressions come first, the greatest nonce last.
    """
    seen = impressions.where(F.col("fan_id").isNotNull()).select(
        "event_id", "fan_id", F.col("impression_logged_at").alias("at"), F.lit(0).alias("kind"), "nonce", "surface", "placement_type")
    clicked = clicks.select("event_id", "fan_id", F.col("clicked_at").alias("at"), F.lit(1).alias("kind"), "click_id")
    impression = F.when(F.col("kind") == 0, F.struct("event_id", "fan_id", "at", "nonce", "surface", "placement_type"))
    found = carry_last(seen.unionByName(clicked, allowMissingColumns=True), ["event_id", "fan_id", "at", "kind", "nonce"], impression, "last")
    own = (F.col("last.event_id") == F.col("event_id")) & (F.col("last.fan_id") == F.col("fan_id"))
    last = F.when(own, F.col("last"))
    seconds = (F.col("at") - last["at"]).cast("interval second").cast("decimal(20,6)").cast("double")
    return found.where("kind = 1").select(
        "click_id", "event_id", "fan_id", F.col("at").alias("clicked_at"), last["nonce"].alias("impression_nonce"),
        last["surface"].alias("impression_surface"), last["placement_type"].alias("impression_placement"),
        seconds.alias("seconds_since_impression"))


def fct_event_daily(impressions: DataFrame, clicks: DataFrame, rsvps: DataFrame,
                    as_of: Column | None = None) -> DataFrame:
    """Daily KPIs per promoted event; days without impressions get no row.

    Each side is aggregated to (event, day) before the joins, so the joins see one row
    per event-day rather than log rows.
    """
    shown = impressions.groupBy(
        "event_id", "artist_id", F.col("impression_logged_at").cast("date").alias("date")
    ).agg(
        count_where(F.col("surface") != "email").alias("pixel_impressions"),
        count_where(F.col("surface") == "email").alias("email_impressions"),
        F.count(F.lit(1)).alias("total_impressions"),
        F.count_distinct("nonce").alias("unique_impressions"),
        F.count_distinct("fan_id").alias("unique_users_impression"))
    clicked = clicks.groupBy(
        F.col("event_id").alias("_c_event"), F.col("clicked_at").cast("date").alias("_c_date")
    ).agg(
        F.count(F.lit(1)).alias("ticket_clicks"),
        F.count_distinct("fan_id").alias("unique_users_click"),
        count_where(F.col("surface") == "email").alias("email_clicks"))
    answered = rsvps.groupBy(
        F.col("artist_event_int_id").alias("_r_event"), F.col("ds").alias("_r_date")
    ).agg(
        F.count(F.lit(1)).alias("rsvp_events"),
        F.count_distinct("user_id").alias("unique_users_rsvp"))
    with_clicks = attach_metrics(shown, clicked, [("event_id", "_c_event"), ("date", "_c_date")],
                                 ["ticket_clicks", "unique_users_click", "email_clicks"])
    joined = attach_metrics(with_clicks, answered,
                            [("event_id", "_r_event"), ("date", "_r_date")],
                            ["rsvp_events", "unique_users_rsvp"])
    return joined.select(
        "event_id", "artist_id", "date", "pixel_impressions", "email_impressions",
        "total_impressions", "unique_impressions", "unique_users_impression",
        "ticket_clicks", "unique_users_click", "email_clicks", "rsvp_events",
        "unique_users_rsvp",
        ratio_or_zero(F.col("email_clicks"), F.col("email_impressions")).alias("boost_ctr_email"),
        (as_of if as_of is not None else build_time()).alias("updated_at"))


SIZE_BOUNDS = [100, 1_000, 10_000, 100_000]
SIZE_LABELS = ["xs", "small", "medium", "large", "xl"]


def fct_boost_event_inventory(featured: DataFrame, impressions: DataFrame,
                              as_of: Column | None = None) -> DataFrame:
    """Lifetime reach per featured row, an equal-count size quintile and a size class."""
    reach = impressions.groupBy(F.col("event_id").alias("_i_event")).agg(
        F.count(F.lit(1)).alias("_imps"), F.count_distinct("fan_id").alias("_fans"))
    attached = attach_metrics(featured, reach, [("event_id", "_i_event")], ["_imps", "_fans"])
    base = attached.select(
        "event_id", "artist_id", "boost_start_date", "boost_end_date", "campaign_state",
        "campaign_flat_fee", F.col("_imps").alias("lifetime_impressions"),
        F.col("_fans").alias("lifetime_unique_users"))
    tiled = quantile_buckets(base, ["lifetime_impressions", "event_id"], 5, "size_quintile")
    size = bucket_by_thresholds("lifetime_impressions", SIZE_BOUNDS, SIZE_LABELS, "no_activity")
    return tiled.select(
        "event_id", "artist_id", "boost_start_date", "boost_end_date", "campaign_state",
        "campaign_flat_fee", "lifetime_impressions", "lifetime_unique_users",
        "size_quintile", size.alias("size_bucket"),
        (as_of if as_of is not None else build_time()).alias("updated_at"))


def mart_featured_event_performance(featured: DataFrame, daily: DataFrame) -> DataFrame:
    """Lifetime funnel per promoted event (the flagship mart).

    Featured rows are left-joined to the daily facts on the event only and grouped by
    event, source and boost dates; an event without daily rows has NULL sums and dates
    and 0 active days.
    """
    d = daily.select(
        F.col("event_id").alias("_d_event"), "date", "pixel_impressions",
        "email_impressions", "total_impressions", "unique_impressions", "ticket_clicks",
        "rsvp_events")
    joined = featured.select("event_id", "fe_source", "boost_start_date", "boost_end_date") \
        .join(d, F.col("event_id") == F.col("_d_event"), "left")
    return joined.groupBy("event_id", "fe_source", "boost_start_date", "boost_end_date").agg(
        F.sum("pixel_impressions").alias("total_pixel_impressions"),
        F.sum("email_impressions").alias("total_email_impressions"),
        F.sum("total_impressions").alias("total_impressions"),
        F.sum("unique_impressions").alias("total_unique_impressions"),
        F.sum("ticket_clicks").alias("total_ticket_clicks"),
        F.sum("rsvp_events").alias("total_rsvps"),
        F.min("date").alias("first_activity_date"),
        F.max("date").alias("last_activity_date"),
        F.count_distinct("date").alias("active_days"))
