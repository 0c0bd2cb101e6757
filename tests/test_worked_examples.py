"""Two hand-worked scenarios with known answers (dates in 2024)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boostlens.functions.columns import surrogate_key
from boostlens.plans.models import Models

from .fixtures import app_pixel, email_open, pixel, raw_frame

D = dt.date
T = dt.datetime
AS_OF = T(2024, 2, 1, 0, 0, 0)


@pytest.fixture(scope="module")
def example(spark):
    """Engagement logs around three featured events and four packages."""
    f = {}
    f["featured_events"] = raw_frame(spark, "featured_events", [
        {"event_id": "1", "artist_id": "10", "boost_start_date": "2024-01-02",
         "boost_end_date": "2024-01-03", "fe_source": "promoter_boost"},
        {"event_id": "2", "artist_id": "20", "boost_start_date": "2024-01-05",
         "fe_source": "promoter_boost"},
        {"event_id": "3", "artist_id": "30", "fe_source": "artist_boost"},
    ])
    f["featured_events_changelog"] = raw_frame(spark, "featured_events_changelog", [])
    f["pixelactivities"] = raw_frame(spark, "pixelactivities", [
        pixel("n1", "1", "2024-01-01", "100"),
        pixel("n1", "1", "2024-01-02", "100", "IOS_FAN_APP"),
        pixel("n2", "1", "2024-01-01", "101"),
        pixel("n3", "1", "2024-01-09", "100", time=None),
        pixel(None, "1", "2024-01-02", "100"),
        pixel("n4", "3", "2024-01-02", "100"),
    ])
    f["pixel_impressions_v2"] = raw_frame(spark, "pixel_impressions_v2", [
        app_pixel("n5", ["1", "2"], "2024-01-02", "android_fan_app"),
        app_pixel("n6", ["1", "99"], "2024-01-02"),
    ])
    f["email_real_opens"] = raw_frame(spark, "email_real_opens", [
        email_open("n7", ["1"], "2024-01-02", "102", "REAL_OPEN", 1),
        email_open("n8", ["1"], "2024-01-02", "102", "open", 2),
        email_open("n9", [], "2024-01-02", "102", "real_open", 3),
    ])
    click = {"artist_event_int_id": "1", "ticket_seller_url": "https://tickets.example/1"}
    f["ticketclicks"] = raw_frame(spark, "ticketclicks", [
        {**click, "ds": "2024-01-02", "click_datetime": "2024-01-02T10:00:00",
         "user_id": "102", "fe_source": "Email"},
        {**click, "ds": "2024-01-02", "click_datetime": "2024-01-02T10:00:00",
         "user_id": "102", "fe_source": "Email"},
        {**click, "ds": "2024-01-02", "click_datetime": "2024-01-02T11:00:00",
         "user_id": "100", "fe_source": "web", "json": '{"utm_medium":"ios"}',
         "came_from": "242"},
        {**click, "ds": "2024-01-04", "click_datetime": "2024-01-04T09:00:00",
         "user_id": "100", "fe_source": "web", "came_from": "1"},
    ])
    rsvp = {"user_id": "100", "action": "rsvp", "status": "going"}
    f["rsvps"] = raw_frame(spark, "rsvps", [
        {**rsvp, "nonce": "r1", "artist_event_int_id": "1", "ds": "2024-01-01",
         "timestamp": "2024-01-01T12:00:00"},
        {**rsvp, "nonce": "r1", "artist_event_int_id": "1", "ds": "2024-01-02",
         "timestamp": "2024-01-02T12:00:00"},
        {**rsvp, "nonce": "r2", "artist_event_int_id": "2", "ds": "2024-01-03",
         "timestamp": "2024-01-03T12:00:00"},
    ])
    epoch = 1704067200  # 2024-01-01 00:00:00 UTC
    f["alacarte_promoter_packages"] = raw_frame(spark, "alacarte_promoter_packages", [
        {"id": "7", "promoter_id": "70", "name": "Spring", "price": Decimal("300.00"), "deleted": False,
         "status": "active", "type": "standard", "created_at": epoch, "updated_at": epoch},
        {"id": "8", "promoter_id": "80", "name": "Tour", "price": Decimal("100.00"), "deleted": False,
         "status": "active", "type": "standard", "created_at": epoch, "updated_at": epoch},
    ])
    f["alacarte_promoter_events"] = raw_frame(spark, "alacarte_promoter_events", [
        {"id": str(i), "package_id": pkg, "event_id": ev, "deleted": False,
         "start_date": epoch, "created_at": epoch, "updated_at": epoch}
        for i, (pkg, ev) in enumerate([("7", "1"), ("7", "2"), ("8", "3")], start=1)
    ])
    f["alacarte_artists_events"] = raw_frame(spark, "alacarte_artists_events", [
        {"id": 1, "event_id": 4, "package_id": 8, "deleted": 0, "activated_at": epoch,
         "created_at": epoch, "updated_at": epoch},
    ])
    f["alacarte_artists_packages"] = raw_frame(spark, "alacarte_artists_packages", [
        {"id": 8, "artist_id": 40, "deleted": 0, "price": "400"},
    ])
    f["artist_batch"] = raw_frame(spark, "artist_batch", [])
    f["events_batch_v2"] = raw_frame(spark, "events_batch_v2", [
        {"event_id": f"v{e}", "artist_event_int_id": e, "artist_id": 10 * e,
         "venue_id": str(v), "starts_at": "2024-02-01T23:30:00-07:00"}
        for e, v in [(1, 11), (2, 12), (3, 13), (4, 14)]
    ])
    f["venues_batch"] = raw_frame(spark, "venues_batch", [
        {"id": "11", "name": "Hall A", "capacity": 499, "country_name": "Utopia"},
        {"id": "12", "name": "Hall B", "capacity": 500, "country_name": "Utopia"},
        {"id": "14", "name": "Hall D", "capacity": 1500, "country_name": "Utopia"},
    ])
    return Models(spark, as_of=AS_OF, overrides=f)


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_impression_fact(example):
    got = rows(example.fct_event_impression)
    assert got == sorted([
        ("n1", 1, 10, 100, "app_ios", "organic", T(2024, 1, 2, 12)),
        ("n3", 1, 10, 100, "web", "organic", T(2024, 1, 9)),
        ("n5", 2, 20, None, "app_android", "boosted", T(2024, 1, 2, 12)),
        ("n7", 1, 10, 102, "email", "boosted", T(2024, 1, 2, 12)),
    ])


def test_click_fact(example):
    got = rows(example.fct_event_click, ["click_id", "surface", "placement_type",
                                          "traffic_source_category", "updated_at"])
    assert got == [
        (1, "email", "boosted", "unknown", AS_OF),
        (2, "email", "boosted", "unknown", AS_OF),
        (3, "app_ios", "other", "artist_property", AS_OF),
        (4, "other", "organic", "platform_owned", AS_OF),
    ]


def test_daily_fact(example):
    cols = ["event_id", "date", "pixel_impressions", "email_impressions", "total_impressions",
            "unique_users_impression", "ticket_clicks", "unique_users_click", "email_clicks",
            "rsvp_events", "boost_ctr_email"]
    assert rows(example.fct_event_daily, cols) == [
        (1, D(2024, 1, 2), 1, 1, 2, 2, 3, 2, 2, 1, 2.0),
        (1, D(2024, 1, 9), 1, 0, 1, 1, 0, 0, 0, 0, 0.0),
        (2, D(2024, 1, 2), 1, 0, 1, 0, 0, 0, 0, 0, 0.0),
    ]


def test_flagship_mart(example):
    cols = ["event_id", "total_impressions", "total_ticket_clicks", "total_rsvps",
            "first_activity_date", "last_activity_date", "active_days"]
    got = {r[0]: r[1:] for r in rows(example.mart_featured_event_performance, cols)}
    assert got == {
        1: (3, 3, 1, D(2024, 1, 2), D(2024, 1, 9), 2),
        2: (1, 0, 0, D(2024, 1, 2), D(2024, 1, 2), 1),
        3: (None, None, None, None, None, 0),
    }


def test_inventory(example):
    cols = ["event_id", "lifetime_impressions", "lifetime_unique_users", "size_quintile",
            "size_bucket"]
    assert rows(example.fct_boost_event_inventory, cols) == [
        (1, 3, 2, 3, "xs"), (2, 1, 0, 2, "xs"), (3, 0, 0, 1, "no_activity")]


def test_revenue_bridge(example):
    cols = ["package_id", "event_id", "venue_capacity", "venue_size_bucket",
            "revenue_allocation_pct", "revenue_allocated"]
    got = [(p, e, c, b, round(s, 6), round(r, 6))
           for p, e, c, b, s, r in rows(example.dim_boost_package_events, cols)]
    assert sorted(got, key=repr) == sorted([
        (7, 1, 499, "under500", round(1 / 3, 6), 100.0),
        (7, 2, 500, "under1500", round(2 / 3, 6), 200.0),
        (8, 3, None, "under500", 0.25, 25.0),
        (8, 4, 1500, "under2500", 0.75, 300.0),
    ], key=repr)
    ends = {r[0] for r in example.dim_boost_package_events.select("flight_end_date").collect()}
    assert ends == {D(2024, 2, 1)}


def test_package_daily_activity(example):
    assert rows(example.int_boost_package_daily_activity) == [
        (7, D(2024, 1, 1), 1, 0, 2, 0, 0),
        (7, D(2024, 1, 2), 2, 3, 6, 2, 1),
        (7, D(2024, 1, 4), 1, 1, 0, 0, 0),
        (7, D(2024, 1, 9), 1, 0, 1, 0, 0),
        (8, D(2024, 1, 2), 1, 0, 1, 0, 0),
    ]


def test_purchaser_keys(spark):
    df = spark.createDataFrame([("artist", 7), ("promoter", 7), ("artist", None)],
                               "t string, id int")
    got = [r[0] for r in df.select(surrogate_key("t", "id")).collect()]
    assert got == ["7D3911DD6ED466D1B64A86D920AD0916", "A749165D91B31A1638EC3E5BD46B0C80",
                   "938195994974A34F4574FA142CAE5624"]


def test_dedup_is_idempotent(example):
    from boostlens.plans.engagement import dim_event_impression
    once = example.dim_event_impression
    twice = dim_event_impression(once)
    assert rows(once) == rows(twice)
    assert once.groupBy("nonce").count().where(F.col("count") > 1).count() == 0


def test_boosted_artists_and_their_keys(spark):
    """Artists with an undeleted package, banded by followers (NULL read as 0)."""
    counts = [None, 0, 999, 1000, 9999, 10000, 99999, 100000, 999999, 1000000, -1]
    artists = raw_frame(spark, "artist_batch", [
        {"id": i, "name": f"Artist {i}", "tracker_count": c} for i, c in enumerate(counts)]
        + [{"id": 99, "name": "No package", "tracker_count": 5}])
    packages = raw_frame(spark, "alacarte_artists_packages", [
        {"id": 100 + i, "artist_id": i, "deleted": 0, "price": "10"} for i in range(11)]
        + [{"id": 200, "artist_id": 99, "deleted": 1, "price": "10"},
           {"id": 201, "artist_id": 0, "deleted": None, "price": "10"}])
    m = Models(spark, overrides={
        "artist_batch": artists, "alacarte_artists_packages": packages,
        "alacarte_promoter_packages": raw_frame(spark, "alacarte_promoter_packages", [])})
    got = sorted((r.artist_id, r.artist_size_bucket) for r in m.int_boost_artist.collect())
    assert got == [(0, "<1K"), (1, "<1K"), (2, "<1K"), (3, "1K-10K"), (4, "1K-10K"),
                   (5, "10K-100K"), (6, "10K-100K"), (7, "100K-1M"), (8, "100K-1M"),
                   (9, "1M+"), (10, None)]
    keys = {r.source_id: r.promoter_id for r in m.dim_promoter.collect()}
    assert keys[7] == "7D3911DD6ED466D1B64A86D920AD0916"
    assert {r.purchaser_type for r in m.dim_promoter.collect()} == {"artist"}
