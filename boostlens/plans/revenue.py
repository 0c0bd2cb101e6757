"""Revenue models: packages, the events they cover and how their price is split.

Data flow::

    artist catalogue, artist packages, artist bands -> int_boost_artist
    promoter links, promoter packages -> int_boost_event_package
    links, impression log, clicks -> int_boost_package_daily_activity
    promoter packages, int_boost_artist -> dim_promoter
    links, packages, event catalogue, venues, venue tiers, int_boost_artist
        -> dim_boost_package_events

Activity is aggregated to one row per (event, day) before it meets the links, so the
join and the per-package aggregate see event-days, not log rows.  Lookup bands are
broadcast (their size is fixed); the revenue split divides by per-package totals from
a hash aggregate, which stays balanced when one package covers many events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    calendar_date_as_written,
    int_via_text,
    strict_cast,
    surrogate_key,
)
from ..operators.core import allocate, band_lookup, live_rows, stack


def int_boost_artist(artists: DataFrame, artist_packages: DataFrame,
                     bands: DataFrame) -> DataFrame:
    """Artists owning an undeleted package, banded by follower count (NULL read as 0)."""
    owners = live_rows(artist_packages, "deleted").select("artist_id")
    return dim_artist(artists.join(owners, "artist_id", "left_semi"), bands)


def dim_artist(artists: DataFrame, bands: DataFrame) -> DataFrame:
    """Artists with their size band by follower count (NULL read as 0)."""
    banded = band_lookup(artists, F.coalesce(F.col("tracker_count"), F.lit(0)), bands,
                         "tracker_count_min", "tracker_count_max", ["artist_size_bucket"])
    return banded.select("artist_id", F.col("name").alias("artist_name"), "tracker_count",
                         "artist_size_bucket")


def int_boost_event_package(links: DataFrame, packages: DataFrame) -> DataFrame:
    """Undeleted promoter links of undeleted packages, with their package."""
    lk = live_rows(links, "deleted").alias("lk")
    pk = live_rows(packages, "deleted").alias("pk")
    return lk.join(pk, F.col("lk.package_id") == F.col("pk.id"), "inner").select(
        F.col("lk.id").alias("promoter_event_id"), F.col("lk.event_id"),
        F.col("lk.package_id"), F.col("lk.start_date").alias("event_boost_start_date"),
        F.col("pk.promoter_id"), F.col("pk.name").alias("package_name"),
        F.col("pk.status").alias("package_status"), F.col("pk.type").alias("package_type"),
        F.col("pk.activated_at").alias("package_activated_at"))


def package_links(promoter_links: DataFrame, artist_links: DataFrame) -> DataFrame:
    """Undeleted (package, event) links of both purchaser kinds, repeats kept."""
    promoter = live_rows(promoter_links, "deleted").select(
        "package_id", int_via_text("event_id").alias("event_id"))
    artist = live_rows(artist_links, "deleted").select("package_id", "event_id")
    return stack([promoter, artist])


def event_day_activity(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Raw impressions and clicks per (event, day), each counter 0 where a side is absent.

    Both logs are projected to counters, stacked and aggregated once, so every event-day
    seen on either side gets all four counters.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    shown = impressions.select(
        F.col("artist_event_int_id").alias("event_id"), F.col("ds").alias("activity_date"),
        zero.alias("clicks"), one.alias("impressions"), zero.alias("email_clicks"),
        F.when(F.col("impression_channel") == "email", one).otherwise(zero)
        .alias("email_impressions"))
    clicked = clicks.select(
        F.col("artist_event_int_id").alias("event_id"), F.col("ds").alias("activity_date"),
        one.alias("clicks"), zero.alias("impressions"),
        F.when(F.lower("fe_source") == "email", one).otherwise(zero).alias("email_clicks"),
        zero.alias("email_impressions"))
    counters = stack([shown, clicked]).where(F.col("event_id").isNotNull())
    return counters.groupBy("event_id", "activity_date").agg(
        *[F.sum(c).alias(c) for c in ("clicks", "impressions", "email_clicks",
                                      "email_impressions")])


def int_boost_package_daily_activity(promoter_links: DataFrame, artist_links: DataFrame,
                                     impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Clicks and impressions per package and day over the events the package covers.

    Impressions are counted before dedup, by partition date; package deleted flags and
    flight dates are not applied.  A repeated link doubles its event's sums but not the
    event count.
    """
    links = package_links(promoter_links, artist_links)
    activity = event_day_activity(impressions, clicks)
    joined = activity.join(links, "event_id", "inner").where(
        F.col("activity_date").isNotNull())
    return joined.groupBy("package_id", "activity_date").agg(
        F.count_distinct("event_id").alias("active_event_count"),
        F.sum("clicks").alias("daily_clicks"),
        F.sum("impressions").alias("daily_impressions"),
        F.sum("email_clicks").alias("daily_email_clicks"),
        F.sum("email_impressions").alias("daily_email_impressions"))


def dim_promoter(packages: DataFrame, boost_artists: DataFrame) -> DataFrame:
    """Purchasers under one hashed key: promoters of undeleted packages and boosted artists.

    A promoter is named by each package name it used, so two names repeat its key.
    """
    promoters = live_rows(packages, "deleted").select(
        F.col("promoter_id").alias("source_id"), F.col("name").alias("promoter_name")
    ).distinct().withColumn("purchaser_type", F.lit("promoter"))
    artists = boost_artists.select(
        F.col("artist_id").alias("source_id"), F.col("artist_name").alias("promoter_name")
    ).withColumn("purchaser_type", F.lit("artist"))
    both = stack([promoters, artists])
    return both.select(
        surrogate_key("purchaser_type", "source_id").alias("promoter_id"),
        "purchaser_type", "source_id", "promoter_name")


def package_event_flights(promoter_links: DataFrame, promoter_packages: DataFrame,
                          artist_links: DataFrame, artist_packages: DataFrame) -> DataFrame:
    """Undeleted links joined to undeleted packages, for both purchaser kinds, stacked.

    The flight starts on the link's start date (promoters) or activation (artists).
    """
    pl = live_rows(promoter_links, "deleted").alias("pl")
    pp = live_rows(promoter_packages, "deleted").alias("pp")
    promoter = pl.join(pp, F.col("pl.package_id") == F.col("pp.id"), "inner").select(
        F.col("pl.package_id"), int_via_text(F.col("pl.event_id")).alias("event_id"),
        F.col("pp.price").cast("decimal(10,2)").alias("price"),
        F.col("pl.start_date").cast("date").alias("flight_start_date"))
    al = live_rows(artist_links, "deleted").alias("al")
    ap = live_rows(artist_packages, "deleted").alias("ap")
    artist = al.join(ap, F.col("al.package_id") == F.col("ap.id"), "inner").select(
        F.col("al.package_id"), F.col("al.event_id"),
        strict_cast(F.col("ap.price"), "decimal(10,2)").alias("price"),
        F.col("al.activated_at").cast("date").alias("flight_start_date"))
    return stack([promoter, artist])


def dim_boost_package_events(promoter_links: DataFrame, promoter_packages: DataFrame,
                             artist_links: DataFrame, artist_packages: DataFrame,
                             events: DataFrame, venues: DataFrame, tiers: DataFrame,
                             boost_artists: DataFrame) -> DataFrame:
    """Package-to-event bridge with flight dates, venue tier and revenue split.

    Every catalogue version of an event joins; events missing from the catalogue leave
    before the split, so the others take their share.  The share is the tier price over
    the package's sum of tier prices (weighted by tier, not raw capacity); a package id
    used by both purchaser kinds shares one denominator.
    """
    flights = package_event_flights(promoter_links, promoter_packages, artist_links,
                                    artist_packages)
    catalogue = events.select(
        F.col("artist_event_int_id").alias("_ev"), "artist_id",
        int_via_text("venue_id").alias("venue_id"),
        calendar_date_as_written("starts_at").alias("flight_end_date"))
    places = venues.select(
        int_via_text("venue_id").alias("_venue"),
        F.coalesce(F.col("capacity"), F.lit(0)).alias("venue_capacity"),
        F.col("country_name").alias("country"), F.col("region_code").alias("region"),
        F.col("city_name").alias("city"))
    bridged = (flights.join(catalogue, F.col("event_id") == F.col("_ev"), "inner")
               .join(places, F.col("venue_id") == F.col("_venue"), "left"))
    tiered = band_lookup(bridged, F.coalesce(F.col("venue_capacity"), F.lit(0)), tiers,
                         "venue_capacity_min", "venue_capacity_max",
                         ["venue_size_bucket", "tier_price"])
    bands = boost_artists.select(F.col("artist_id").alias("_artist"), "artist_size_bucket")
    banded = tiered.join(bands, F.col("artist_id") == F.col("_artist"), "left")
    split = allocate(banded, "package_id", "tier_price", F.col("price"),
                     "revenue_allocation_pct", "revenue_allocated")
    return split.select(
        "package_id", "event_id", "venue_id", "venue_capacity", "revenue_allocation_pct",
        "revenue_allocated", "flight_start_date", "flight_end_date", "artist_id",
        "artist_size_bucket", "venue_size_bucket", "country", "region", "city")
