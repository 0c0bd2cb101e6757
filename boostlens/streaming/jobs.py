"""Streaming versions of the impression and RSVP dedups, the daily raw counts and the
click attribution.

Dedup and counts are stateful aggregations in update mode: the state holds one row per
key (the best row so far, or the running counters), with no watermark, so a late row for
a key already seen still updates it and no key is dropped for arriving late.  Each
trigger's changed keys are appended as a batch of their own.  Progress and state live in the query's
checkpoint folder, so a restarted query resumes where it stopped.  At scale, run with
the RocksDB state store (see ``session.recommended_conf``): state then grows on local
disk, not on the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.core import best_per_key, require_keys
from ..plans import engagement, staging
from ..plans.models import Models
from ..session import work_dir
from ..sources.sinks import write_table
from .sinks import write_batch
from .sources import impression_stream, read_stream


def deduplicated_impressions(spark: SparkSession, root: str) -> DataFrame:
    keyed = require_keys(impression_stream(spark, root), ["nonce", "artist_event_int_id"])
    return best_per_key(keyed, "nonce", engagement.IMPRESSION_PRIORITY,
                        engagement.IMPRESSION_COLUMNS)


def deduplicated_rsvps(spark: SparkSession, root: str) -> DataFrame:
    staged = staging.stg_featured_events_rsvps(read_stream(spark, root, "rsvps"))
    keyed = require_keys(staged, ["nonce", "artist_event_int_id"])
    return best_per_key(keyed, "nonce", engagement.RSVP_PRIORITY, engagement.RSVP_COLUMNS)


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running raw impression counts per event and partition date, by channel."""
    log = impression_stream(spark, root).where(
        F.col("artist_event_int_id").isNotNull() & F.col("ds").isNotNull())
    channel = F.col("impression_channel")
    return log.groupBy("artist_event_int_id", "ds").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(channel == "pixel").cast("long").alias("pixel"),
        F.count_if(channel == "pixel_v2").cast("long").alias("pixel_v2"),
        F.count_if(channel == "email").cast("long").alias("email"))


def attributed_click_stream(spark: SparkSession, root: str) -> DataFrame:
    """Clicks as they arrive, joined to the featured-event dimension built once from its
    tables and attributed by the batch rules."""
    models = Models(spark, root)
    featured = f"{work_dir(spark, 'click_stream_events')}/dim_featured_event"
    write_table(models.dim_featured_event, featured)
    clicks = engagement.dim_featured_events_ticket_clicks(
        staging.stg_featured_events_ticket_clicks(read_stream(spark, root, "ticketclicks")))
    return engagement.attributed_clicks(clicks, spark.read.parquet(featured),
                                        models.traffic_codes)


def _triggered(writer, available_now: bool, interval: str | None):
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True) if available_now else writer


def start_upsert(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                 name: str | None = None, interval: str | None = None) -> StreamingQuery:
    """Runs an update-mode stream into the table of batches at ``table``.

    With ``available_now`` the query processes what is present and stops; otherwise it
    runs continuously, every ``interval`` (such as ``"5 minutes"``) when given.
    """
    writer = (stream.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch(df, table, batch_id)))
    if name:
        writer = writer.queryName(name)
    return _triggered(writer, available_now, interval).start()


def start_append(stream: DataFrame, table: str, checkpoint: str,
                 available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Runs an append-mode stream into a Parquet folder (exactly once via its log)."""
    writer = (stream.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _triggered(writer, available_now, interval).start()
