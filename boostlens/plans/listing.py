"""The listing of upcoming events with its history, kept current from the daily event feed.

Each load takes in one folder date and writes one new folder: the latest word on every event known so
far with the range it is listed under (``known``), and the ranges that ended on that date (``closed``).
Nothing stored is changed, so a load that stopped midway leaves no trace in the history and is run again.
The history is all closed ranges and the open ones of the last load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import date_prefix
from ..session import find_files
from . import staging

SCHEMA = """event_id string, word struct<changed_at: timestamp_ntz, event_date: timestamp_ntz, event_status: string, venue_id: string>,
    listed struct<valid_from: date, venue_id: string, event_date: timestamp_ntz>, load int, day date, part string"""


def finished_loads(spark: SparkSession, folder: str) -> list[tuple[int, dt.date]]:
    """Number and date of each load that was written in full, in order."""
    marks = [path.split("/")[-3:-1] for path in find_files(spark, f"{folder}/load=*/day=*/_SUCCESS")]
    return sorted((int(load.split("=")[1]), dt.date.fromisoformat(day.split("=")[1])) for load, day in marks)


def _stored(spark: SparkSession, folder: str, loads: list[tuple[int, dt.date]]) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).option("basePath", folder).parquet(*[f"{folder}/load={n}/day={day}" for n, day in loads])


def update_listing(lines: DataFrame, folder: str, day: dt.date) -> None:
    """Takes the feed's ``lines`` of the folder date ``day`` into the listing stored in ``folder``.

    The word on an event that was changed last counts, so lines sent again change nothing.  Lines that
    reach an older date late take effect on the last date loaded.
    """
    spark = lines.sparkSession
    loads = finished_loads(spark, folder)
    last, last_day = loads[-1] if loads else (0, day)
    day = max(day, last_day)
    known = _stored(spark, folder, loads[-1:]).where("part = 'known'").select("event_id", "word", "listed")
    news = staging.stg_events(staging.parse_event_feed(lines)).select("event_id", F.struct(
        F.coalesce("updated_at", "created_at").alias("changed_at"), "event_date", "event_status", "venue_id").alias("word"))
    events = known.unionByName(news, allowMissingColumns=True).groupBy("event_id").agg(F.max("word").alias("word"), F.max("listed").alias("was"))
    upcoming = F.coalesce(F.col("word.event_status") == "upcoming", F.lit(False))
    same = (upcoming & F.col("was").isNotNull() & F.col("was.venue_id").eqNullSafe(F.col("word.venue_id"))
            & F.col("was.event_date").eqNullSafe(F.col("word.event_date")))
    now = F.struct(F.lit(day).alias("valid_from"), "word.venue_id", "word.event_date")
    ended = F.when(~same & (F.col("was.valid_from") < F.lit(day)), F.col("was"))
    rows = events.select("event_id", F.inline(F.array(
        F.struct("word", F.when(same, F.col("was")).when(upcoming, now).alias("listed"), F.lit("known").alias("part")),
        F.struct(F.lit(None).alias("word"), ended.alias("listed"), F.lit("closed").alias("part")))))
    used = [int(p.rsplit("=", 1)[1]) for p in find_files(spark, f"{folder}/load=*")]
    (rows.where("part = 'known' OR listed IS NOT NULL").write.partitionBy("part")
     .parquet(f"{folder}/load={max([last, *used]) + 1}/day={day}"))


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stretch of days on which an event was listed with the same venue and date."""
    loads = finished_loads(spark, folder)
    closed = F.col("part") == "closed"
    current = F.col("load") == (loads[-1][0] if loads else 0)
    return _stored(spark, folder, loads).where((closed | current) & F.col("listed").isNotNull()).select(
        "event_id", "listed.venue_id", "listed.event_date", "listed.valid_from", F.when(closed, F.col("day")).alias("valid_to"))


def load_feed(feed: DataFrame, folder: str) -> DataFrame:
    """Takes in the feed's folder dates after the last one loaded, one at a time, and returns the history."""
    spark = feed.sparkSession
    loads = finished_loads(spark, folder)
    dates = [r.ds for r in feed.select(date_prefix("ds").alias("ds")).distinct().collect()]
    for day in sorted(d for d in dates if not loads or d > loads[-1][1]):
        # Folder dates are text that starts yyyy-MM-dd, so the test reaches the scan.
        update_listing(feed.where(F.col("ds").startswith(day.isoformat())), folder, day)
    return listing_history(spark, folder)
