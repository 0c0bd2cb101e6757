"""Boost packages and their purchasers: what was spent, and what came in while events were promoted.

A flight is a stretch of days on which a package promotes an event.  Flights that overlap are merged
before they meet the facts, so each impression and click counts once.  Facts are reduced to one row per
event and day (and fan, where fans are counted) before that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import calendar_date_as_written, int_via_text, strict_cast, surrogate_key
from ..operators.core import allocate, band_lookup, live_rows, stack
from ..operators.ordered import merge_ranges

PACKAGE = ["purchaser_type", "package_id"]


def live_packages(promoter_packages: DataFrame, artist_packages: DataFrame) -> DataFrame:
    """Undeleted packages of both kinds with their purchaser's key and price."""
    promoter = live_rows(promoter_packages, "deleted").select(
        F.lit("promoter").alias("purchaser_type"), F.col("id").cast("int").alias("package_id"),
        F.col("promoter_id").alias("source_id"), F.col("price").cast("decimal(10,2)").alias("spend"))
    artist = live_rows(artist_packages, "deleted").select(
        F.lit("artist").alias("purchaser_type"), F.col("id").cast("int").alias("package_id"),
        F.col("artist_id").alias("source_id"), strict_cast(F.col("price"), "decimal(10,2)").alias("spend"))
    return stack([promoter, artist]).select(
        *PACKAGE, surrogate_key("purchaser_type", "source_id").alias("promoter_id"), "spend")


def live_links(packages: DataFrame, promoter_links: DataFrame, artist_links: DataFrame) -> DataFrame:
    """Undeleted links of ``packages`` to events, with the day each starts (promoters) or was activated (artists)."""
    promoter = live_rows(promoter_links, "deleted").select(
        F.lit("promoter").alias("purchaser_type"), F.col("package_id").cast("int").alias("package_id"),
        int_via_text("event_id").alias("event_id"), F.col("start_date").cast("date").alias("flight_start"))
    artist = live_rows(artist_links, "deleted").select(
        F.lit("artist").alias("purchaser_type"), F.col("package_id").cast("int").alias("package_id"),
        F.col("event_id").cast("int").alias("event_id"), F.col("activated_at").cast("date").alias("flight_start"))
    return stack([promoter, artist]).join(packages, PACKAGE)


def package_flights(packages: DataFrame, promoter_links: DataFrame, artist_links: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Live links of live packages, with a row per flight.

    A flight lasts from the day the link starts to the day written in the catalogue, once per catalogue row
    of the event.  Events without one have a NULL end.
    """
    ends = catalogue.select(F.col("artist_event_int_id").alias("_event"), calendar_date_as_written("starts_at").alias("flight_end")).distinct()
    links = live_links(packages, promoter_links, artist_links)
    return links.join(ends, F.col("event_id") == F.col("_event"), "left").select(
        *PACKAGE, "promoter_id", "event_id", "flight_start", "flight_end")


def revenue_recognition(links: DataFrame, catalogue: DataFrame, venues: DataFrame, tiers: DataFrame) -> DataFrame:
    """Each package's price by calendar month, earned evenly over the days that its events are promoted.

    The price is split over the package's links and their catalogue rows by the tier price of the venue,
    and each part over its days, from the link's start to the event.  Without a start, a part is earned on
    the day of the event; if the event came before the start, on the start.  A part without a tier has no
    revenue, which leaves the sums of others as they are.
    """
    places = venues.select(int_via_text("venue_id").alias("_venue"), "capacity")
    dated = catalogue.select(F.col("artist_event_int_id").alias("_event"), int_via_text("venue_id").alias("_at"),
                             calendar_date_as_written("starts_at").alias("_end")).join(places, F.col("_at") == F.col("_venue"), "left")
    priced = band_lookup(dated, F.coalesce("capacity", F.lit(0)), tiers, "venue_capacity_min", "venue_capacity_max", ["tier_price"])
    parts = links.join(priced, F.col("event_id") == F.col("_event")).withColumn("_package", F.struct(*PACKAGE))
    split = allocate(parts, "_package", "tier_price", "spend", "_share", "_revenue")
    first = F.coalesce("flight_start", "_end")
    spread = split.select(*PACKAGE, "_revenue", first.alias("_first"), F.greatest(first, "_end").alias("_last"))
    months = F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"), F.expr("INTERVAL 1 MONTH"))
    by_month = spread.withColumn("month", F.explode(months))
    days = F.datediff(F.least("_last", F.last_day("month")), F.greatest("_first", "month")) + 1
    return by_month.groupBy(*PACKAGE, "month").agg(
        F.sum(F.col("_revenue") * days / (F.datediff("_last", "_first") + 1)).alias("revenue"))


def activity_in_flights(flights: DataFrame, owner: list[str], impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions and clicks per ``owner`` (a package or purchaser) on days that one of its flights holds."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    days = stack([
        impressions.select(F.col("event_id").alias("_event"), F.col("impression_logged_at").cast("date").alias("_day"),
                           one.alias("impressions"), none.alias("clicks")),
        clicks.select(F.col("event_id").alias("_event"), F.col("clicked_at").cast("date").alias("_day"),
                      none.alias("impressions"), one.alias("clicks"))
    ]).groupBy("_event", "_day").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    return _in_flight(flights, owner, days).groupBy(*owner).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))


def _in_flight(flights: DataFrame, owner: list[str], days: DataFrame) -> DataFrame:
    merged = merge_ranges(flights, [*owner, "event_id"], "flight_start", "flight_end")
    return merged.join(days, (F.col("event_id") == F.col("_event")) & F.col("_day").between(F.col("flight_start"), F.col("flight_end")))


def _counts(df: DataFrame, names: list[str]) -> list:
    return [F.coalesce(F.col(n), F.lit(0).cast("long")).alias(n) if n in names else F.col(n) for n in df.columns]


def fct_boost_package(packages: DataFrame, flights: DataFrame, impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every live package with its spend, events, and the activity during its flights."""
    events = flights.groupBy(*PACKAGE).agg(F.count_distinct("event_id").alias("events"))
    joined = packages.join(events, PACKAGE, "left").join(activity_in_flights(flights, PACKAGE, impressions, clicks), PACKAGE, "left")
    return joined.select(*_counts(joined, ["events", "impressions", "clicks"]))


def promoter_campaign_report(packages: DataFrame, flights: DataFrame, impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every purchaser of a live package: spend, events, and what came in during any of its flights.

    Flights are merged over all packages of a purchaser, so nothing counts twice for it.
    """
    owner = ["promoter_id"]
    spent = packages.groupBy("promoter_id", "purchaser_type").agg(
        F.count(F.lit(1)).alias("packages"), F.sum(F.col("spend").cast("decimal(20,2)")).cast("decimal(20,2)").alias("spend"))
    events = flights.groupBy(*owner).agg(F.count_distinct("event_id").alias("events"))
    seen = impressions.where(F.col("fan_id").isNotNull()).select(
        F.col("event_id").alias("_event"), F.col("impression_logged_at").cast("date").alias("_day"), "fan_id").distinct()
    fans = _in_flight(flights, owner, seen).groupBy(*owner).agg(F.count_distinct("fan_id").alias("fans_reached"))
    joined = (spent.join(events, owner, "left").join(activity_in_flights(flights, owner, impressions, clicks), owner, "left")
              .join(fans, owner, "left"))
    return joined.select(*_counts(joined, ["events", "impressions", "clicks", "fans_reached"]))
