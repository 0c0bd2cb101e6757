"""Model results do not depend on the session time zone or on the partition count."""

from __future__ import annotations

import pytest

from boostlens import jobs

from .conftest import data_dir

MODELS = ["fct_event_impression", "mart_featured_event_performance", "dim_boost_package_events",
          "late_arrival_report", "hourly_event_impressions"]


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", MODELS)
def test_same_rows_under_other_zone_and_partitions(spark, name):
    base = _bag(getattr(jobs, name)(spark, data_dir("sf0.001")))
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _bag(getattr(jobs, name)(spark, data_dir("sf0.001"))) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
