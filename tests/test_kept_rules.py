"""Rules of the original warehouse that are kept on purpose, each on built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from boostlens.plans.engagement import click_placement, click_surface
from boostlens.plans.models import Models

from .fixtures import app_pixel, pixel, raw_frame


def _models(spark, featured, pixels=(), app=()):
    return Models(spark, overrides={
        "featured_events": raw_frame(spark, "featured_events", featured),
        "featured_events_changelog": raw_frame(spark, "featured_events_changelog", []),
        "pixelactivities": raw_frame(spark, "pixelactivities", list(pixels)),
        "pixel_impressions_v2": raw_frame(spark, "pixel_impressions_v2", list(app)),
        "email_real_opens": raw_frame(spark, "email_real_opens", []),
        "ticketclicks": raw_frame(spark, "ticketclicks", []),
        "rsvps": raw_frame(spark, "rsvps", []),
    })


def test_start_with_time_of_day_excludes_its_own_day(spark):
    m = _models(spark, [{"event_id": "1", "artist_id": "9",
                         "boost_start_date": "2024-01-02 10:00:00",
                         "boost_end_date": "2024-01-05"}],
                pixels=[pixel("a", "1", "2024-01-02"), pixel("b", "1", "2024-01-03")])
    assert [r.nonce for r in m.fct_event_impression.collect()] == ["b"]


def test_repeated_featured_row_multiplies_facts(spark):
    row = {"event_id": "1", "artist_id": "9", "boost_start_date": "2024-01-01"}
    m = _models(spark, [row, row], pixels=[pixel("a", "1", "2024-01-02", "100")])
    assert m.fct_event_impression.count() == 2
    mart = m.mart_featured_event_performance.collect()
    assert len(mart) == 1 and mart[0].total_impressions == 4
    daily = m.fct_event_daily.first()
    assert (daily.total_impressions, daily.unique_impressions) == (2, 1)


def test_empty_id_element_reads_as_null(spark):
    m = _models(spark, [], app=[app_pixel("a", ["5", ""], "2024-01-02"),
                                app_pixel("b", [None], "2024-01-02")])
    ids = sorted((r.artist_event_int_id is None, r.artist_event_int_id) for r in
                 m.stg_featured_events_pixel_impressions_v2.collect())
    assert ids == [(False, 5), (True, None), (True, None)]


def test_campaign_pattern_underscore_is_a_wildcard(spark):
    campaigns = ["feature_event", "feature-event", "FEATURE_EVENT_may", "featured_event",
                 "spring_feature_event_push", None]
    df = spark.createDataFrame([(c,) for c in campaigns], "c string")
    got = [r[0] for r in df.select(click_placement(F.lit("web"), F.lit("web"), F.col("c")))
           .collect()]
    assert got == ["boosted", "boosted", "boosted", "other", "boosted", "other"]


def test_click_surface_matches_substrings(spark):
    df = spark.createDataFrame([("web", "kiosk"), ("EMAIL", "web"), (None, "Android"),
                                ("web", None), ("web", "webview")], "s string, m string")
    got = [r[0] for r in df.select(click_surface(F.col("s"), F.col("m"))).collect()]
    assert got == ["app_ios", "email", "app_android", "other", "web"]
