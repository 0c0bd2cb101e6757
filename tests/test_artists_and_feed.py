"""Artist models and the event feed, over whole tables and over made-up rows."""

from __future__ import annotations

import duckdb

from boostlens import jobs
from boostlens.plans import staging

from .conftest import assert_same_rows, data_dir

BANDED_ARTISTS = """
SELECT CAST(id AS INTEGER) AS artist_id, name AS artist_name, CAST(tracker_count AS INTEGER) AS tracker_count,
       CASE WHEN coalesce(tracker_count, 0) BETWEEN 0 AND 999 THEN '<1K' WHEN tracker_count BETWEEN 1000 AND 9999 THEN '1K-10K'
            WHEN tracker_count BETWEEN 10000 AND 99999 THEN '10K-100K' WHEN tracker_count BETWEEN 100000 AND 999999 THEN '100K-1M'
            WHEN tracker_count BETWEEN 1000000 AND 999999999 THEN '1M+' END AS artist_size_bucket
FROM artist_batch"""


def _artists():
    con = duckdb.connect()
    for t in ("artist_batch", "alacarte_artists_packages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir('sf0.01')}/{t}.parquet')")
    return con


def test_artists_and_their_bands(spark):
    con = _artists()
    assert_same_rows(jobs.dim_artist(spark, data_dir("sf0.01")), con, BANDED_ARTISTS)
    assert_same_rows(jobs.int_boost_artist(spark, data_dir("sf0.01")), con, BANDED_ARTISTS + """
        WHERE id IN (SELECT artist_id FROM alacarte_artists_packages WHERE deleted = 0)""")
    assert jobs.stg_artist_batch(spark, data_dir("sf0.01")).count() == len(con.sql("FROM artist_batch").fetchall())
    assert jobs.stg_alacarte_artists_packages(spark, data_dir("sf0.01")).count() == len(
        con.sql("FROM alacarte_artists_packages").fetchall())


def test_event_feed_lines(spark):
    # Made-up lines, some broken on purpose.
    good = '{"event_id": "1", "artist_id": "2", "event_date": "2026-03-04T20:00:00.5", "event_status": "%s", "x": 1}'
    lines = [good % "upcoming", good % "Upcoming", good % "past" + "}", (good % "past")[:-4], good.replace("2026-03-04T", "soon"),
             '{"event_id": "1", "artist_id": "2", "Event_Date": "2026-03-04"}', "", None, "[]", "null"]
    feed = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = staging.stg_events(staging.parse_event_feed(feed)).collect()
    assert [(r.event_status, r.is_valid_status, r.event_month, r.event_year) for r in rows] == [
        ("upcoming", True, "2026-03", 2026), ("Upcoming", False, "2026-03", 2026)]
    assert jobs.stg_events(spark, data_dir("sf0.01")).count() > 0
