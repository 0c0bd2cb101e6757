"""Sources and sinks: declared-schema reads, lookups, JSON feeds, views, strict casts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from boostlens.functions.columns import (
    epoch_to_timestamp,
    int_via_text,
    json_scalar,
    strict_cast,
    text_timestamp,
)
from boostlens.operators.core import classify, conform
from boostlens.plans.staging import EVENT_FEED_SCHEMA, stg_events
from boostlens.sources import lookups
from boostlens.sources.raw import read_json_source, read_source
from boostlens.sources.sinks import publish_view

from .conftest import data_dir


def test_optional_source_is_empty_with_declared_schema(spark, tmp_path):
    df = read_source(spark, str(tmp_path), "artist_batch")
    assert df.count() == 0
    assert df.schema["tracker_count"].dataType.typeName() == "long"


def test_lookups_are_typed_constants(spark):
    tiers = lookups.venue_tiers(spark)
    assert [f.dataType.simpleString() for f in tiers.schema.fields] == [
        "int", "int", "string", "double"]
    assert tiers.count() == 5
    assert lookups.traffic_codes(spark).count() == 16
    plan = tiers._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan


def test_read_seed_from_csv(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "bands.csv")
    with open(path, "w") as fh:
        fh.write("tracker_count_min,tracker_count_max,artist_size_bucket\n0,999,<1K\n")
    df = lookups.read_seed(spark, path, lookups.ARTIST_BANDS_SCHEMA)
    assert [tuple(r) for r in df.collect()] == [(0, 999, "<1K")]


def test_event_feed_staging(spark):
    # Made-up event feed rows, including rows without keys and unlisted statuses.
    rows = [
        {"event_id": "e1", "artist_id": "a1", "venue_id": "v1", "event_date": "2024-03-05 20:00:00",
         "event_status": "upcoming", "ticket_url": "https://tickets.example/e1"},
        {"event_id": "e2", "artist_id": "a1", "event_date": "2024-12-31T21:00:00",
         "event_status": "sold_out"},
        {"event_id": "e3", "artist_id": "a2", "event_date": "2025-01-01 10:00:00"},
        {"event_id": None, "artist_id": "a2", "event_date": "2025-01-01 10:00:00"},
        {"event_id": "e5", "artist_id": None, "event_date": "2025-01-01 10:00:00"},
        {"event_id": "e6", "artist_id": "a3", "event_date": None, "event_status": "past"},
    ]
    folder = tempfile.mkdtemp(prefix="feed-")
    with open(os.path.join(folder, "events.json"), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in rows))
    raw = read_json_source(spark, folder, EVENT_FEED_SCHEMA)
    got = sorted(tuple(r) for r in stg_events(raw).select(
        "event_id", "event_date_only", "event_month", "event_year", "is_valid_status").collect())
    assert got == [("e1", dt.date(2024, 3, 5), "2024-03", 2024, True),
                   ("e2", dt.date(2024, 12, 31), "2024-12", 2024, False),
                   ("e3", dt.date(2025, 1, 1), "2025-01", 2025, False)]


def test_publish_view(spark):
    publish_view(spark.createDataFrame([(1,)], "x int"), "tiny_view")
    assert spark.sql("SELECT sum(x) FROM tiny_view").first()[0] == 1


def test_strict_casts_fail_on_bad_text(spark):
    bad = spark.createDataFrame([("7",), ("seven",)], "s string")
    with pytest.raises(Exception, match="does not cast"):
        bad.select(int_via_text("s")).collect()
    ok = spark.createDataFrame([("7",), (None,)], "s string")
    assert [r[0] for r in ok.select(int_via_text("s")).collect()] == [7, None]
    big = spark.createDataFrame([(3_000_000_000,)], "n long")
    with pytest.raises(Exception, match="does not cast"):
        big.select(strict_cast("n", "int")).collect()


def test_times_ignore_session_zone(spark):
    df = spark.createDataFrame([(1775229413, "2026-04-03T15:16:53.264")], "e long, t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            row = df.select(epoch_to_timestamp("e"), text_timestamp("t")).first()
            assert row[0] == dt.datetime(2026, 4, 3, 15, 16, 53)
            assert row[1] == dt.datetime(2026, 4, 3, 15, 16, 53, 264000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_json_scalars(spark):
    # Made-up click payloads, including broken and nested ones.
    payloads = ['{"utm_medium":"web","utm_campaign":"x"}', '{"utm_medium":{"v":"ios"}}',
                '{"utm_medium":["a"]}', '{"utm_medium":null}', '{"utm_medium": "web", "utm_ca',
                None, '{"other":1}', '{"utm_medium":true}']
    df = spark.createDataFrame([(p,) for p in payloads], "j string")
    got = [r[0] for r in df.select(json_scalar("j", "utm_medium")).collect()]
    assert got == ["web", None, None, None, None, None, None, "true"]


def test_conform_and_classify(spark):
    df = spark.createDataFrame([("1", "IOS"), ("2", None)], "id string, m string")
    out = conform(df, [("id", "id", "int"), ("m", "m", None),
                       ("flag", F.lit(None).cast("boolean"), None)])
    assert out.schema.simpleString() == "struct<id:int,m:string,flag:boolean>"
    label = classify([(F.lower("m") == "ios", "app_ios")], "web")
    assert [r[0] for r in out.select(label).collect()] == ["app_ios", "web"]


def test_models_as_sql_views(spark):
    from boostlens.plans.models import Models
    spark.sparkContext.setJobGroup("views", "registering views")
    names = Models(spark, data_dir("sf0.001")).publish_views()
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("views")
    assert "fct_event_daily" in names
    total = spark.sql("SELECT sum(total_impressions) FROM fct_event_daily").first()[0]
    facts = spark.sql("SELECT count(*) FROM fct_event_impression").first()[0]
    assert total == facts > 0


def test_strict_casts_do_not_depend_on_ansi_mode(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        bad = spark.createDataFrame([("x1",)], "s string")
        with pytest.raises(Exception, match="does not cast"):
            bad.select(int_via_text("s")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
