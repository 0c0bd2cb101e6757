"""The model graph over one set of raw tables.

``Models`` builds each model lazily, once, from the raw tables under a folder (or from
frames a caller supplies), so a job asks for the marts it needs and Catalyst sees the
whole lineage as one plan.  Given a folder of finished marts, it reads those instead of
building them again.  Nothing is cached or collected here.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from ..sources import lookups
from ..sources.raw import OPTIONAL_SOURCES, RawTables, empty_source
from ..sources.sinks import publish_view
from . import engagement, revenue, staging

# Models exposed as SQL views by ``Models.publish_views``.
VIEW_MODELS = [
    "stg_events_batch_v2", "stg_venues_batch", "stg_alacarte_artists_events",
    "stg_alacarte_artists_packages", "stg_alacarte_promoter_events",
    "stg_alacarte_promoter_packages", "stg_artist_batch", "stg_featured_events",
    "stg_featured_events_changelog", "stg_featured_events_pixel_impressions",
    "stg_featured_events_pixel_impressions_v2", "stg_featured_events_email_impressions",
    "stg_featured_events_rsvps", "stg_featured_events_ticket_clicks",
    "int_featured_event_impressions", "int_boost_artist", "int_boost_event_package",
    "int_boost_package_daily_activity", "dim_event_impression", "dim_featured_event",
    "dim_featured_events_rsvps", "dim_featured_events_ticket_clicks", "dim_promoter",
    "dim_boost_package_events", "fct_event_impression", "fct_event_click", "fct_event_daily",
    "fct_boost_event_inventory", "mart_featured_event_performance",
]

# Models that a build writes, in the order they are built; later ones read earlier ones back.
BUILD_ORDER = [
    "int_boost_artist",
    "int_boost_event_package",
    "int_boost_package_daily_activity",
    "dim_event_impression",
    "dim_featured_event",
    "dim_featured_events_rsvps",
    "dim_featured_events_ticket_clicks",
    "dim_promoter",
    "dim_boost_package_events",
    "fct_event_impression",
    "fct_event_click",
    "fct_event_daily",
    "fct_boost_event_inventory",
    "mart_featured_event_performance",
]

# Models that number their rows, for which Spark has to run jobs while it plans them.
NUMBERED = {"fct_event_click", "fct_boost_event_inventory"}


class Models:
    def __init__(self, spark: SparkSession, root: str | None = None,
                 as_of: dt.datetime | None = None,
                 overrides: dict[str, DataFrame] | None = None, with_artists: bool = False,
                 marts: str | None = None):
        """``with_artists`` also reads the artist catalogue and artist packages.  Without
        them, revenue models hold promoter purchasers only and artists have no size band.
        ``marts`` is the folder of a finished build (see ``build.latest_marts``)."""
        self.spark = spark
        self.raw = RawTables(spark, root) if root is not None else None
        self.as_of: Column = engagement.build_time(as_of)
        self._overrides = dict(overrides or {})
        self.with_artists = with_artists
        if marts:
            for name in BUILD_ORDER:
                self.use(name, spark.read.parquet(f"{marts.rstrip('/')}/{name}"))

    def use(self, name: str, built: DataFrame) -> None:
        """Reads the model ``name`` from ``built`` from now on, also where others need it."""
        self.__dict__[name] = built
        same = {"fct_event_click": "attributed_clicks", "dim_event_impression": "fact_impressions"}
        if name in same:
            self.__dict__[same[name]] = built

    def publish_views(self, names=None) -> list[str]:
        """Registers models as session temporary views under their own names, so they
        can be queried with SQL.  Views are lazy: a model is computed only when a query
        reads it.  Without ``names``, all models of finished marts are registered and, given
        raw tables, all others too but for those that number their rows, which can't be
        lazy.  Returns the names registered."""
        sources = self.raw is not None or self._overrides
        names = list(names or [n for n in VIEW_MODELS
                               if n in self.__dict__ or (sources and n not in NUMBERED)])
        for name in names:
            publish_view(getattr(self, name), name)
        return names

    def source(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if self.raw is None:
            raise KeyError(f"no frame given for {name}")
        if name in OPTIONAL_SOURCES and not self.with_artists:
            return empty_source(self.spark, name)
        return self.raw[name]

    # Lookups
    @cached_property
    def artist_bands(self) -> DataFrame:
        return self._overrides.get("artist_bands") or lookups.artist_bands(self.spark)

    @cached_property
    def venue_tiers(self) -> DataFrame:
        return self._overrides.get("venue_tiers") or lookups.venue_tiers(self.spark)

    @cached_property
    def traffic_codes(self) -> DataFrame:
        return self._overrides.get("traffic_codes") or lookups.traffic_codes(self.spark)

    # Staging
    @cached_property
    def stg_artist_batch(self) -> DataFrame:
        return staging.stg_artist_batch(self.source("artist_batch"))

    @cached_property
    def stg_events_batch_v2(self) -> DataFrame:
        return staging.stg_events_batch_v2(self.source("events_batch_v2"))

    @cached_property
    def stg_venues_batch(self) -> DataFrame:
        return staging.stg_venues_batch(self.source("venues_batch"))

    @cached_property
    def stg_alacarte_artists_events(self) -> DataFrame:
        return staging.stg_alacarte_artists_events(self.source("alacarte_artists_events"))

    @cached_property
    def stg_alacarte_artists_packages(self) -> DataFrame:
        return staging.stg_alacarte_artists_packages(self.source("alacarte_artists_packages"))

    @cached_property
    def stg_alacarte_promoter_events(self) -> DataFrame:
        return staging.stg_alacarte_promoter_events(self.source("alacarte_promoter_events"))

    @cached_property
    def stg_alacarte_promoter_packages(self) -> DataFrame:
        return staging.stg_alacarte_promoter_packages(self.source("alacarte_promoter_packages"))

    @cached_property
    def stg_featured_events(self) -> DataFrame:
        return staging.stg_featured_events(self.source("featured_events"))

    @cached_property
    def stg_featured_events_changelog(self) -> DataFrame:
        return staging.stg_featured_events_changelog(self.source("featured_events_changelog"))

    @cached_property
    def stg_featured_events_pixel_impressions(self) -> DataFrame:
        return staging.stg_featured_events_pixel_impressions(self.source("pixelactivities"))

    @cached_property
    def stg_featured_events_pixel_impressions_v2(self) -> DataFrame:
        return staging.stg_featured_events_pixel_impressions_v2(
            self.source("pixel_impressions_v2"))

    @cached_property
    def stg_featured_events_email_impressions(self) -> DataFrame:
        return staging.stg_featured_events_email_impressions(self.source("email_real_opens"))

    @cached_property
    def stg_featured_events_rsvps(self) -> DataFrame:
        return staging.stg_featured_events_rsvps(self.source("rsvps"))

    @cached_property
    def stg_featured_events_ticket_clicks(self) -> DataFrame:
        return staging.stg_featured_events_ticket_clicks(self.source("ticketclicks"))

    # Engagement
    @cached_property
    def int_featured_event_impressions(self) -> DataFrame:
        return engagement.int_featured_event_impressions(
            self.stg_featured_events_pixel_impressions,
            self.stg_featured_events_pixel_impressions_v2,
            self.stg_featured_events_email_impressions)

    @cached_property
    def dim_event_impression(self) -> DataFrame:
        return engagement.dim_event_impression(self.int_featured_event_impressions)

    @cached_property
    def fact_impressions(self) -> DataFrame:
        return engagement.fact_impressions(self.int_featured_event_impressions)

    @cached_property
    def dim_featured_events_rsvps(self) -> DataFrame:
        return engagement.dim_featured_events_rsvps(self.stg_featured_events_rsvps)

    @cached_property
    def dim_featured_events_ticket_clicks(self) -> DataFrame:
        return engagement.dim_featured_events_ticket_clicks(
            self.stg_featured_events_ticket_clicks)

    @cached_property
    def dim_featured_event(self) -> DataFrame:
        return engagement.dim_featured_event(self.stg_featured_events,
                                             self.stg_featured_events_changelog)

    @cached_property
    def fct_event_impression(self) -> DataFrame:
        return engagement.fct_event_impression(self.fact_impressions,
                                               self.dim_featured_event)

    @cached_property
    def attributed_clicks(self) -> DataFrame:
        return engagement.attributed_clicks(self.dim_featured_events_ticket_clicks,
                                            self.dim_featured_event, self.traffic_codes)

    @cached_property
    def fct_event_click(self) -> DataFrame:
        return engagement.fct_event_click(self.dim_featured_events_ticket_clicks,
                                          self.dim_featured_event, self.traffic_codes,
                                          self.as_of)

    @cached_property
    def fct_event_daily(self) -> DataFrame:
        return engagement.fct_event_daily(self.fct_event_impression, self.attributed_clicks,
                                          self.dim_featured_events_rsvps, self.as_of)

    @cached_property
    def fct_boost_event_inventory(self) -> DataFrame:
        return engagement.fct_boost_event_inventory(self.dim_featured_event,
                                                    self.fct_event_impression, self.as_of)

    @cached_property
    def mart_featured_event_performance(self) -> DataFrame:
        return engagement.mart_featured_event_performance(self.dim_featured_event,
                                                          self.fct_event_daily)

    # Revenue
    @cached_property
    def int_boost_artist(self) -> DataFrame:
        return revenue.int_boost_artist(self.stg_artist_batch,
                                        self.stg_alacarte_artists_packages, self.artist_bands)

    @cached_property
    def dim_artist(self) -> DataFrame:
        return revenue.dim_artist(self.stg_artist_batch, self.artist_bands)

    @cached_property
    def int_boost_event_package(self) -> DataFrame:
        return revenue.int_boost_event_package(self.stg_alacarte_promoter_events,
                                               self.stg_alacarte_promoter_packages)

    @cached_property
    def int_boost_package_daily_activity(self) -> DataFrame:
        return revenue.int_boost_package_daily_activity(
            self.stg_alacarte_promoter_events, self.stg_alacarte_artists_events,
            self.int_featured_event_impressions, self.stg_featured_events_ticket_clicks)

    @cached_property
    def dim_promoter(self) -> DataFrame:
        return revenue.dim_promoter(self.stg_alacarte_promoter_packages, self.int_boost_artist)

    @cached_property
    def dim_boost_package_events(self) -> DataFrame:
        return revenue.dim_boost_package_events(
            self.stg_alacarte_promoter_events, self.stg_alacarte_promoter_packages,
            self.stg_alacarte_artists_events, self.stg_alacarte_artists_packages,
            self.stg_events_batch_v2, self.stg_venues_batch, self.venue_tiers,
            self.int_boost_artist)
