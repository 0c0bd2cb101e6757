"""Daily KPIs updated date by date, clicks credited to impressions, and what packages brought."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from boostlens import jobs
from boostlens.operators.ordered import carry_last, merge_ranges
from boostlens.plans import engagement, engagement_sql, incremental, packages, packages_sql
from boostlens.plans.models import Models
from boostlens.sources.raw import RawTables

from .conftest import assert_same_rows, data_dir, duck_for, rows_of_spark

START = dt.date(2026, 5, 30)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (jobs.click_last_impression, engagement_sql.CLICK_LAST_IMPRESSION_SQL),
    (jobs.fct_boost_package, packages_sql.FCT_BOOST_PACKAGE_SQL),
    (jobs.promoter_campaign_report, packages_sql.PROMOTER_CAMPAIGN_REPORT_SQL)])
def test_job_matches_reference_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)), duck_for(scale), sql)


def test_updated_kpis_equal_a_full_build(spark, monkeypatch):
    full = rows_of_spark(Models(spark, data_dir("odd")).fct_event_daily, ["updated_at"])
    raw, folder = RawTables(spark, data_dir("odd")), tempfile.mkdtemp(prefix="kpis-") + "/t"
    later = [d for d in incremental.partition_dates(raw) if d >= START]
    assert len(later) >= 2

    def load(dates=None, into=folder):
        return rows_of_spark(incremental.event_daily_after(spark, raw, into, START, dates))

    before = load([[dt.date(2030, 1, 1)]])

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(incremental.DailyKpis, "_compute", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            load()
    after = load()  # finishes the load that stopped
    assert [r[:-1] for r in after] == [r for r in full]
    # Days that the new rows don't touch stay as stored, their build time included.
    assert len(set(before) & set(after)) > len(after) / 2 and set(before) != set(after)
    assert load([[later[0]], [later[-1]]]) == after
    assert [r[:-1] for r in load([later], tempfile.mkdtemp(prefix="kpis-") + "/t")] == full


def test_last_value_is_carried_over_blocks(spark):
    # One key fills all blocks; its only early value reaches rows in each of them.
    df = spark.range(5000).select(F.lit(1).alias("k"), F.col("id").alias("at"))
    found = carry_last(df, ["k", "at"], F.when(F.col("at").isin(3, 4000), F.col("at")), "last")
    assert found.where("last is null").count() == 3
    assert found.where("last = 3").count() == 3997 and found.where("last = 4000").count() == 1000


def test_clicks_take_the_greatest_nonce_of_the_latest_time(spark):
    impressions = spark.sql("""SELECT * FROM VALUES
        ('a', 1, 7, timestamp_ntz'2026-05-01 10:00:00'), ('b', 1, 7, timestamp_ntz'2026-05-01 10:00:00'), ('z', 1, 8, timestamp_ntz'2026-05-01 11:00:00'),
        ('c', 1, 7, timestamp_ntz'2026-05-01 12:00:00.5'), ('d', 1, null, timestamp_ntz'2026-05-01 10:30:00')
        AS t(nonce, event_id, fan_id, impression_logged_at)""").withColumns({"surface": F.lit("web"), "placement_type": F.lit("organic")})
    clicks = spark.sql("""SELECT * FROM VALUES (1L, 1, 7, timestamp_ntz'2026-05-01 11:00:00.25'), (2L, 1, 7, timestamp_ntz'2026-05-01 12:00:00.5'),
        (3L, 1, 7, timestamp_ntz'2026-05-01 09:00:00'), (4L, 1, null, timestamp_ntz'2026-05-01 12:00:00'), (5L, 2, 7, timestamp_ntz'2026-05-01 12:00:00')
        AS t(click_id, event_id, fan_id, clicked_at)""")
    found = engagement.click_last_impression(clicks, impressions).orderBy("click_id").collect()
    assert [(r.impression_nonce, r.seconds_since_impression) for r in found] == [
        ("b", 3600.25), ("c", 0.0), (None, None), (None, None), (None, None)]


def test_overlapping_flights_and_equal_ids_of_both_kinds(spark):
    flights = spark.sql("""SELECT * FROM VALUES
        ('promoter', 1, 'P', 5, date'2026-05-01', date'2026-05-03'), ('promoter', 1, 'P', 5, date'2026-05-02', date'2026-05-06'),
        ('promoter', 1, 'P', 5, date'2026-05-09', date'2026-05-08'), ('promoter', 2, 'P', 5, date'2026-05-03', date'2026-05-04'),
        ('artist', 1, 'A', 5, date'2026-05-06', date'2026-05-06'), ('artist', 1, 'A', 6, null, date'2026-05-06')
        AS t(purchaser_type, package_id, promoter_id, event_id, flight_start, flight_end)""")
    merged = merge_ranges(flights, ["purchaser_type", "package_id"], "flight_start", "flight_end")
    assert sorted(r.flight_end.day for r in merged.collect()) == [4, 6, 6]
    shown = spark.sql("""SELECT 5 AS event_id, id AS fan_id, timestamp_ntz'2026-05-01 12:00:00' + make_dt_interval(id) AS impression_logged_at
        FROM (SELECT explode(sequence(0, 9)) AS id)""")
    clicks = shown.select("event_id", F.col("impression_logged_at").alias("clicked_at"))
    live = spark.sql("""SELECT * FROM VALUES ('promoter', 1, 'P', 10.00), ('promoter', 2, 'P', null), ('artist', 1, 'A', null), ('artist', 3, 'N', 1.50)
        AS t(purchaser_type, package_id, promoter_id, spend)""")
    by_package = {tuple(r[:2]): tuple(r[4:]) for r in packages.fct_boost_package(live, flights, shown, clicks).collect()}
    assert by_package == {("promoter", 1): (1, 6, 6), ("promoter", 2): (1, 2, 2), ("artist", 1): (2, 1, 1), ("artist", 3): (0, 0, 0)}
    report = {r.promoter_id: tuple(r[2:]) for r in packages.promoter_campaign_report(live, flights, shown, clicks).collect()}
    assert {k: (v[0], v[1] and float(v[1]), *v[2:]) for k, v in report.items()} == {
        "P": (2, 10.0, 1, 6, 6, 6), "A": (1, None, 2, 1, 1, 1), "N": (1, 1.5, 0, 0, 0, 0)}


def test_campaign_report_outlives_its_sources(spark):
    root = tempfile.mkdtemp(prefix="campaign-")
    for name in jobs.REPORT_SOURCES:
        shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", root)
    first = rows_of_spark(jobs.promoter_campaign_report(spark, root, "short_lived"))
    shutil.rmtree(root)
    assert first and rows_of_spark(jobs.campaign_report(spark, "short_lived")) == first
