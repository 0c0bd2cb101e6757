"""Times that do not depend on the session's zone, JSON scalars, and small table helpers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boostlens.functions.columns import json_scalar
from boostlens.operators import core
from boostlens.operators.quality import source_freshness
from boostlens.plans.engagement import build_time


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_times_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        log = spark.sql("SELECT timestamp_ntz'2026-06-01 00:00:00' AS t")
        age = source_freshness({"log": (log, F.col("t"))}, dt.datetime(2026, 6, 2, 12)).first()
        assert (age.age_hours, age.status) == (36.0, "warn")
        stamp = spark.range(1).select(build_time(dt.datetime(2026, 6, 2)).cast("string")).first()[0]
        assert stamp == "2026-06-02 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(("payload", "value"), [
    ('{"utm_medium":"web"}', "web"), ('{"a":1,"a":2,"utm_medium":"ios"}', "ios"), ('{"utm_medium":5.0}', "5.0"),
    ('{"utm_medium":"{x}"}', "{x}"), ('{"utm_medium":"web"} trailing', None), ('{"utm_medium":"web"}}', None),
    ("{'utm_medium':'web'}", None), ('{"a":1,"a":2,"utm_medium":{"v":"ios"}}', None), ('{"utm_medium":[1]}', None),
    ('{"utm_medium":null}', None), ('{"utm_medium":"we', None), ('{"utm_medium":"a"},{"utm_medium":"b"}', None), ("", None), (None, None)])
def test_json_scalar(spark, payload, value):
    # The payloads are made up, most of them broken on purpose.
    df = spark.createDataFrame([(payload,)], "j string")
    assert df.select(json_scalar("j", "utm_medium")).first()[0] == value


def test_table_helpers(spark):
    df = spark.sql("""SELECT * FROM VALUES (1, date'2026-01-01', array(1, 2)), (1, date'2026-01-03', array()),
                      (2, date'2026-01-01', null), (1, date'2026-01-03', array(3)) AS t(k, d, ids)""")
    assert [r.id for r in core.explode_ids(df, "ids", "id").orderBy("id").collect()] == [1, 2, 3]
    assert core.distinct_rows(df, ["k", "d"]).count() == 3
    spans = {r.k: (r.first_activity_date.day, r.last_activity_date.day, r.active_days)
             for r in core.activity_span(df, ["k"], "d").collect()}
    assert spans == {1: (1, 3, 2), 2: (1, 1, 1)}
    assert core.key_spine([df, df.where("k = 2")], ["k"]).count() == 2
    latest = core.top_per_key(df.select("k", "d").distinct(), ["k"], [F.col("d").desc()]).collect()
    assert {(r.k, r.d.day) for r in latest} == {(1, 3), (2, 1)}
