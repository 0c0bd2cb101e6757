"""Daily event KPIs kept up to date as partition dates arrive, without a full rebuild.

Beside the KPIs, a folder holds what they are made of: the winning impression and RSVP of every nonce and
all clicks, each stored by the day it counts for.  New rows are compared with the stored winners.  Where a
nonce has a better row, the day of the old one and that of the new one are affected.  Only affected days are
written again, and in them only the KPIs of affected events are computed anew.

What a load affects is written down before anything changes, so a load that stopped midway is finished by
running it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import path_exists
from ..sources.raw import RawTables
from ..sources.sinks import stored
from . import engagement
from .models import Models

LOGS = ["pixelactivities", "pixel_impressions_v2", "email_real_opens", "ticketclicks", "rsvps"]
CLICK_COLUMNS = ["artist_event_int_id", "ds", "fe_source", "click_datetime", "user_id", "came_from", "utm_medium", "utm_campaign"]
KEYS = ["event_id", "artist_id", "date"]


def partition_dates(raw: RawTables) -> list[dt.date]:
    """The partition dates of the five logs, in order."""
    days = [raw[name].select(F.substring(F.col("ds").cast("string"), 1, 10).cast("date").alias("ds")).distinct() for name in LOGS]
    found = days[0]
    for more in days[1:]:
        found = found.union(more)
    return sorted(r.ds for r in found.distinct().collect() if r.ds)


def rows_between(raw: RawTables, first: dt.date | None, before: dt.date | None) -> dict[str, DataFrame]:
    """The five logs' rows with a partition date from ``first`` on and earlier than ``before``.

    Partition dates are text that starts ``yyyy-MM-dd``, or dates, so they can be compared as they are and
    the test reaches the scan.
    """
    def part(df: DataFrame) -> DataFrame:
        if first:
            df = df.where(F.col("ds") >= F.lit(first.isoformat()))
        return df.where(F.col("ds") < F.lit(before.isoformat())) if before else df
    return {name: part(raw[name]) for name in LOGS}


class DailyKpis:
    """The stored KPIs under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        stored_schema = StructType(list(schema.fields)).add("present", "boolean")
        return self.spark.read.schema(stored_schema).parquet(path).where("present").select(*schema.names)

    def _replace(self, name: str, df: DataFrame, day: str, days: Sequence[dt.date]) -> None:
        """Replaces ``days`` of a table by ``df``.

        Each day also gets a row that readers leave out, so a day that lost all its rows is replaced too.
        """
        if not days:
            return
        listed = self.spark.createDataFrame([(d,) for d in days], f"{day} date").withColumn("present", F.lit(False))
        rows = stored(df.withColumn("present", F.lit(True)).unionByName(listed, allowMissingColumns=True), f"replaced_{name}")
        (rows.hint("rebalance", day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(day).parquet(f"{self.folder}/{name}"))

    def _better(self, name: str, new: DataFrame, priority: list[str]) -> DataFrame:
        """New rows that beat the stored one of their nonce, with the event and day of that one."""
        old = self._read(name, new.schema).select(
            "nonce", F.struct(*priority).alias("_old"), F.col("artist_event_int_id").alias("_old_event"), F.col("day").alias("_old_day"))
        joined = new.join(old, "nonce", "left")
        return stored(joined.where(F.col("_old").isNull() | (F.struct(*priority) > F.col("_old"))).drop("_old"), f"better_{name}")

    def _take(self, name: str, better: DataFrame) -> None:
        days = _days(_places(better))
        new = better.drop("_old_event", "_old_day")
        rest = self._read(name, new.schema).where(F.col("day").isin(days)).join(new.select("nonce"), "nonce", "left_anti")
        self._replace(name, rest.select(*new.columns).unionByName(new), "day", days)

    def load(self, models: Models, label: str) -> None:
        """Brings the KPIs up to date with the log rows of ``models``.

        ``label`` names the load.  Loading the same rows again changes nothing.
        """
        shown_day = F.coalesce("impression_logged_at", F.col("ds").cast("timestamp_ntz")).cast("date")
        impressions = self._better("impressions", models.fact_impressions.withColumn("day", shown_day), engagement.FACT_IMPRESSION_PRIORITY)
        rsvps = self._better("rsvps", models.dim_featured_events_rsvps.withColumn("day", F.col("ds")), engagement.RSVP_PRIORITY)
        clicks = stored(models.dim_featured_events_ticket_clicks.select(*CLICK_COLUMNS).withColumn(
            "day", F.col("click_datetime").cast("date")), "new_clicks")
        places = _places(impressions).union(_places(rsvps)).union(clicks.select("artist_event_int_id", "day")).distinct()
        places.toDF("event_id", "day").write.mode("append").parquet(f"{self.folder}/affected/{label}")

        self._take("impressions", impressions)
        self._take("rsvps", rsvps)
        click_days = _days(clicks.select("artist_event_int_id", "day"))
        loaded = clicks.select("ds").distinct()
        others = self._read("clicks", clicks.schema).where(F.col("day").isin(click_days)).join(loaded, "ds", "left_anti")
        self._replace("clicks", others.select(*clicks.columns).unionByName(clicks), "day", click_days)
        self._compute(models, self.spark.read.schema("event_id int, day date").parquet(f"{self.folder}/affected/{label}").distinct(),
                      impressions.drop("_old_event", "_old_day").schema, rsvps.drop("_old_event", "_old_day").schema, clicks.schema)

    def _compute(self, models: Models, affected: DataFrame, impressions: StructType, rsvps: StructType, clicks: StructType) -> None:
        days = _days(affected)
        places = affected.select(F.col("event_id").alias("artist_event_int_id"), "day")

        def rows(name: str, schema: StructType) -> DataFrame:
            return self._read(name, schema).where(F.col("day").isin(days)).join(places, ["artist_event_int_id", "day"], "left_semi")

        featured = models.dim_featured_event
        new = engagement.fct_event_daily(
            engagement.fct_event_impression(rows("impressions", impressions), featured),
            engagement.attributed_clicks(rows("clicks", clicks), featured, models.traffic_codes), rows("rsvps", rsvps), models.as_of)
        old = self._read("daily", new.schema).where(F.col("date").isin(days))
        # A row whose KPIs come out the same stays as it was, its build time included.
        kpis = F.struct(*(c for c in new.columns if c != "updated_at"))
        before = old.select(kpis.alias("_kpis"), F.col("updated_at").alias("_since"))
        new = (new.join(before, kpis.eqNullSafe(F.col("_kpis")), "left").withColumn("updated_at", F.coalesce("_since", "updated_at"))
               .select(*new.columns))
        rest = old.join(affected.toDF("event_id", "date"), ["event_id", "date"], "left_anti").select(*new.columns)
        self._replace("daily", rest.unionByName(new), "date", days)

    def read(self, schema: StructType) -> DataFrame:
        return self._read("daily", schema)


def _places(better: DataFrame) -> DataFrame:
    """Events and days that better rows came to, and those they were taken from."""
    return better.select("artist_event_int_id", "day").union(
        better.where(F.col("_old_day").isNotNull()).select("_old_event", "_old_day"))


def _days(places: DataFrame) -> list[dt.date]:
    """The different days of event-days; there are as many as the calendar has."""
    return [r.day for r in places.select("day").distinct().collect()]


def event_daily_after(spark: SparkSession, raw: RawTables, folder: str, start: dt.date,
                      dates: Sequence[Sequence[dt.date]] | None = None, as_of: Column | None = None) -> DataFrame:
    """Stores the KPIs over rows before ``start``, then loads each later group of ``dates`` (one date each by default)."""
    kpis = DailyKpis(spark, folder)

    def models(first: dt.date | None, before: dt.date) -> Models:
        others = {name: raw[name] for name in ("featured_events", "featured_events_changelog")}
        return Models(spark, overrides=rows_between(raw, first, before) | others)

    if not path_exists(spark, f"{kpis.folder}/daily"):
        kpis.load(models(None, start), "start")
    for group in dates or [[d] for d in partition_dates(raw) if d >= start]:
        kpis.load(models(min(group), max(group) + dt.timedelta(days=1)), f"{min(group)}_{max(group)}")
    return kpis.read(models(None, start).fct_event_daily.schema)
