"""Raw activity logs read as streams of appended files, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import engagement, staging
from ..session import is_directory
from ..sources.raw import raw_schema, source_path


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw log as a stream of appended Parquet files.

    A log kept as a folder is streamed as that folder; a log kept as one file is
    streamed from its parent folder, filtered to that file name.
    """
    reader = spark.readStream.schema(raw_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source_path(root, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(root)


def impression_stream(spark: SparkSession, root: str) -> DataFrame:
    """The merged impression log (pixel, pixel v2, e-mail) as one stream."""
    return engagement.int_featured_event_impressions(
        staging.stg_featured_events_pixel_impressions(
            read_stream(spark, root, "pixelactivities")),
        staging.stg_featured_events_pixel_impressions_v2(
            read_stream(spark, root, "pixel_impressions_v2")),
        staging.stg_featured_events_email_impressions(
            read_stream(spark, root, "email_real_opens")))
