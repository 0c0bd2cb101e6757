"""Reach over time, exposure, visits, lift, monthly revenue, build changes and the event listing."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from boostlens import jobs
from boostlens.operators.quality import compare_columns
from boostlens.plans import audience, audience_sql, listing, packages, staging
from boostlens.sources.lookups import venue_tiers
from boostlens.sources.raw import read_source

from .conftest import assert_same_rows, data_dir, duck_for, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (jobs.rolling_event_reach, audience_sql.ROLLING_EVENT_REACH_SQL),
    (jobs.exposure_frequency, audience_sql.EXPOSURE_FREQUENCY_SQL),
    (jobs.fan_sessions, audience_sql.FAN_SESSIONS_SQL),
    (jobs.boost_lift, audience_sql.BOOST_LIFT_SQL),
    (jobs.revenue_recognition, audience_sql.REVENUE_RECOGNITION_SQL),
    (jobs.compare_build_columns, audience_sql.COMPARE_BUILD_COLUMNS_SQL)])
def test_job_matches_reference_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)), duck_for(scale), sql)


def test_a_visit_lasts_over_exactly_thirty_minutes(spark):
    seen = spark.sql("""SELECT 1 AS user_id, 5 AS artist_event_int_id, at AS impression_logged_at FROM VALUES
        (timestamp_ntz'2026-05-01 23:50:00'), (timestamp_ntz'2026-05-02 00:20:00'), (timestamp_ntz'2026-05-02 00:50:00.000001') AS t(at)""")
    clicks = seen.where("false").withColumnRenamed("impression_logged_at", "click_datetime")
    answers = seen.where("false").withColumnRenamed("impression_logged_at", "rsvp_timestamp").withColumn("nonce", F.lit("n"))
    found = audience.fan_sessions(seen, clicks, answers).orderBy("session_start").collect()
    assert [(r.session_start.minute, r.session_end.minute, r.impressions) for r in found] == [(50, 20, 2), (50, 50, 1)]


def test_reach_counts_a_returning_fan_once(spark):
    seen = spark.sql("""SELECT 5 AS event_id, fan AS fan_id, CAST(day AS timestamp_ntz) AS impression_logged_at FROM VALUES
        (1, '2026-05-01'), (1, '2026-05-03'), (1, '2026-05-03'), (null, '2026-05-02'), (2, '2026-05-06'), (2, null) AS t(fan, day)""")
    found = audience.rolling_event_reach(seen, [3]).orderBy("date").collect()
    assert [tuple(r)[2:] for r in found] == [(1, 1), (2, 1), (4, 1), (3, 1), (2, 1), (1, 1)]


def test_revenue_without_start_after_the_event_and_without_tier(spark):
    links = spark.sql("""SELECT * FROM VALUES ('promoter', 1, 5, 90, null), ('promoter', 1, 6, 90, date'2026-06-30'), ('promoter', 1, 7, 90, date'2026-05-31'),
        ('artist', 1, 7, 10, date'2026-05-31'), ('artist', 2, 8, 10, null) AS t(purchaser_type, package_id, event_id, spend, flight_start)""")
    catalogue = spark.sql("""SELECT * FROM VALUES (5, '1', '2026-05-10T20:00:00'), (6, '1', '2026-05-10T20:00:00'), (7, '1', '2026-06-01T20:00:00'),
        (8, '2', '2026-06-01T20:00:00') AS t(artist_event_int_id, venue_id, starts_at)""")
    venues = spark.sql("SELECT * FROM VALUES ('1', 100), ('2', -1) AS t(venue_id, capacity)")
    found = packages.revenue_recognition(links, catalogue, venues, venue_tiers(spark)).collect()
    assert {(r.purchaser_type, r.package_id, r.month.month): r.revenue for r in found} == {
        ("promoter", 1, 5): 45.0, ("promoter", 1, 6): 45.0, ("artist", 1, 5): 5.0, ("artist", 1, 6): 5.0, ("artist", 2, 6): None}


def test_changed_columns_of_two_builds(spark):
    old = spark.sql("SELECT * FROM VALUES (1, 'a', 1.0, 0), (null, 'b', null, 0), (3, 'c', 3.0, 0) AS t(id, name, share, built)")
    new = spark.sql("SELECT * FROM VALUES (1, 'a', 2.0, 1), (null, 'b', null, 1), (4, 'd', 3.0, 1), (5, 'e', 3.0, 1) AS t(id, name, share, built)")
    assert rows_of_spark(compare_columns(old, new, ["id"], ["built"])) == [("name", 2, 0, 1, 2), ("share", 1, 1, 1, 2)]
    assert rows_of_spark(compare_columns(old.where("false"), new, ["id"], ["built", "share"])) == [("name", 0, 0, 0, 4)]


def listed_by_hand(lines, dates):
    """The listing's history from staged lines, by looking at all lines up to each date anew."""
    def rank(row):
        values = (row.updated_at or row.created_at, row.event_date, row.event_status, row.venue_id)
        return [(v is not None, v.encode() if isinstance(v, str) else v or 0) for v in values]

    rows, before = {}, {}
    for day in dates:
        latest = {}
        for r in (r for r in lines if r.ds <= day):
            if r.event_id not in latest or rank(r) > rank(latest[r.event_id]):
                latest[r.event_id] = r
        now = {e: (r.venue_id, r.event_date) for e, r in latest.items() if r.event_status == "upcoming"}
        for event in set(now) | set(before):
            if before.get(event) != now.get(event):
                if event in before:
                    rows[event][-1][-1] = day
                if event in now:
                    rows.setdefault(event, []).append([event, *now[event], day, None])
        before = now
    return sorted((tuple(r) for stretches in rows.values() for r in stretches), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_listing_equals_looking_at_all_lines_anew(spark, scale):
    feed = read_source(spark, data_dir(scale), "event_feed")
    dates = sorted({r.ds[:10] for r in feed.select("ds").collect()})
    lines = []
    for day in dates:
        staged = staging.stg_events(staging.parse_event_feed(feed.where(F.col("ds").startswith(day))))
        lines += staged.withColumn("ds", F.lit(day).cast("date")).collect()
    expected = listed_by_hand(lines, [dt.date.fromisoformat(d) for d in dates])
    folder = tempfile.mkdtemp(prefix="listing-") + "/history"
    history = listing.load_feed(feed, folder)
    assert expected and rows_of_spark(history) == expected
    listing.update_listing(feed.where(F.col("ds").startswith(dates[3])), folder, dt.date.fromisoformat(dates[3]))
    assert rows_of_spark(listing.load_feed(feed, folder)) == expected


def test_moved_vanished_and_returned_events(spark):
    # Feed lines made up for the test.
    def line(event, changed, status="upcoming", venue="1"):
        return json.dumps({"event_id": event, "artist_id": "1", "venue_id": venue, "event_date": "2026-07-01T20:00:00",
                           "event_status": status, "updated_at": f"2026-05-0{changed}T00:00:00"})

    days = {1: [line("a", 1), line("b", 1)], 2: [line("a", 2, venue="2"), line("b", 2, "cancelled")], 3: [line("b", 3), line("a", 1)], 4: ["broken"]}
    feed = spark.createDataFrame([(text, f"2026-05-0{d}") for d, texts in days.items() for text in texts], "line string, ds string")
    found = listing.load_feed(feed, tempfile.mkdtemp(prefix="listing-") + "/history")
    assert sorted((r.event_id, r.venue_id, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.collect()) == [
        ("a", "1", 1, 2), ("a", "2", 2, None), ("b", "1", 1, 2), ("b", "1", 3, None)]
    nothing = listing.load_feed(feed.where("false"), tempfile.mkdtemp(prefix="listing-") + "/history")
    assert nothing.count() == 0
