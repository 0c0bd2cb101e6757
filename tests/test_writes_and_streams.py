"""Laws of the writers, the data tests and the streams: partition pruning, incremental
replacement, reruns, and stream restarts without lost or doubled rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boostlens import jobs
from boostlens.plans import build, reports
from boostlens.plans.models import Models
from boostlens.plans.quality_marts import ALL_RULES
from boostlens.sources import sinks
from boostlens.sources.raw import read_source
from boostlens.streaming import jobs as streams
from boostlens.streaming import sinks as upserts
from boostlens.streaming.sinks import read_table

from .conftest import data_dir


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_partitioned_write_prunes(spark):
    path = tempfile.mkdtemp(prefix="parts-")
    counts = jobs.write_partitioned_impressions(spark, data_dir("sf0.01"), path=path)
    fact = Models(spark, data_dir("sf0.01")).fct_event_impression
    assert counts.agg(F.sum("rows")).first()[0] == fact.count()
    day = counts.orderBy("impression_date").first()
    one = spark.read.parquet(path).where(F.col("impression_date") == day.impression_date)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(impression_date" in plan
    assert one.count() == day.rows
    back = spark.read.parquet(path).drop("impression_date")
    assert _bag(back.select(*fact.columns)) == _bag(fact)


def test_incremental_load_replaces_only_new_dates(spark):
    path = tempfile.mkdtemp(prefix="clicks-")
    start = dt.date(2026, 5, 20)
    first = _bag(jobs.incremental_click_load(spark, data_dir("sf0.01"), start=start,
                                             path=path))
    old_dirs = sorted(d for d in os.listdir(path) if d.startswith("ds=") and d < f"ds={start}")
    stamps = {d: sorted(os.path.getmtime(os.path.join(path, d, f))
                        for f in os.listdir(os.path.join(path, d))) for d in old_dirs}
    clicks = Models(spark, data_dir("sf0.01")).dim_featured_events_ticket_clicks
    sinks.write_incremental(clicks, path, "ds", start)
    again = spark.read.schema(clicks.schema).parquet(path).select(*jobs.CLICK_DIM_COLUMNS)
    assert first == _bag(clicks) == _bag(again)
    for d in old_dirs:
        assert sorted(os.path.getmtime(os.path.join(path, d, f))
                      for f in os.listdir(os.path.join(path, d))) == stamps[d]


def test_nightly_build_rerun_gives_same_marts(spark):
    out = tempfile.mkdtemp(prefix="marts-")
    as_of = dt.datetime(2026, 6, 2)
    first = _bag(jobs.nightly_mart_build(spark, data_dir("sf0.001"), out, as_of))
    finished = build.latest_marts(spark, out)
    for name in build.BUILD_ORDER:
        assert os.path.isdir(os.path.join(finished, name))
    # A run that stopped partway is not published, so nothing reads it.
    os.makedirs(os.path.join(out, "runs", "9999-stopped", "fct_event_daily"))
    assert build.latest_marts(spark, out) == finished
    second = _bag(jobs.nightly_mart_build(spark, data_dir("sf0.001"), out, as_of))
    assert first == second
    assert build.latest_marts(spark, out) not in (finished, os.path.join(out, "runs", "9999-stopped"))
    stamps = spark.read.parquet(f"{finished}/fct_event_click").select("updated_at")
    assert [r[0] for r in stamps.distinct().collect()] == [as_of]


def test_finished_marts_serve_reports_checks_and_sql(spark):
    out, root = tempfile.mkdtemp(prefix="marts-"), data_dir("sf0.001")
    jobs.nightly_mart_build(spark, root, out)
    finished = build.latest_marts(spark, out)
    built = Models(spark, marts=finished)
    plan = built.fct_event_impression._jdf.queryExecution().executedPlan().toString()
    assert "runs/" in plan and "pixelactivities" not in plan
    assert _bag(reports.approx_event_reach(built.fct_event_impression)) == _bag(
        jobs.approx_event_reach(spark, root))
    assert "fct_event_click" in built.publish_views()
    assert _bag(jobs.check_unique_marts(spark, root, marts_dir=finished)) == _bag(
        jobs.check_unique_marts(spark, root))
    spark.sql("CREATE DATABASE IF NOT EXISTS finished_marts")
    build.register_marts(spark, finished, "finished_marts")
    assert spark.table("finished_marts.dim_event_impression").count() == built.dim_event_impression.count()


def test_sources_and_tables_in_the_catalog(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS raw_tables")
    events = read_source(spark, data_dir("sf0.001"), "featured_events")
    sinks.write_table(events, "catalog:raw_tables.featured_events")
    back = read_source(spark, "catalog:raw_tables", "featured_events")
    assert back.schema == events.schema and _bag(back) == _bag(events)
    assert read_source(spark, "catalog:raw_tables", "artist_batch").count() == 0


def test_quality_report_covers_every_test(spark):
    from boostlens.operators.quality import DataQualityError, DataQualityWarning
    out = tempfile.mkdtemp(prefix="quality-")
    with pytest.warns(DataQualityWarning):
        report = jobs.mart_quality_tests(spark, data_dir("sf0.01"), out_dir=out)
    assert os.listdir(os.path.join(out, "failures"))
    with pytest.raises(DataQualityError):
        jobs.mart_quality_tests(spark, data_dir("sf0.001"), strict=True)
    got = {(r.test, r.model, r.column_name): (r.failures, r.status) for r in report.collect()}
    assert len(got) == len(ALL_RULES) == 49
    assert sum(1 for t, *_ in got if t == "not_null") == 33
    # Failures expected on ordinary data.
    assert got[("accepted_values", "fct_event_click", "placement_type")][0] >= 1
    assert got[("not_null", "dim_boost_package_events", "artist_size_bucket")][1] == "fail"
    assert got[("unique", "dim_promoter", "promoter_id")][1] == "fail"
    assert got[("unique", "dim_event_impression", "nonce")] == (0, "pass")
    for (_, _, _), (n, status) in got.items():
        assert status == ("pass" if n == 0 else "fail")


def _copy_table_in_two(src: str, dst: str, name: str) -> tuple[str, str]:
    """Splits one raw table into two files of a new folder: a first and a late part."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    half = table.num_rows // 2
    folder = os.path.join(dst, f"{name}.parquet")
    os.makedirs(folder)
    first = os.path.join(folder, "part-0.parquet")
    pq.write_table(table.slice(0, half), first)
    return folder, table.slice(half)


def test_stream_dedup_restarts_without_loss_or_doubles(spark):
    root = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-out-")
    late = {}
    for name in ("pixelactivities", "pixel_impressions_v2", "email_real_opens"):
        folder, rest = _copy_table_in_two(data_dir("sf0.01"), root, name)
        late[name] = (folder, rest)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")

    def run():
        q = streams.start_upsert(streams.deduplicated_impressions(spark, root), table, ckpt)
        q.awaitTermination()

    run()
    for folder, rest in late.values():
        pq.write_table(rest, os.path.join(folder, "part-1.parquet"))
    run()
    run()
    got = read_table(spark, table, jobs.dim_event_impression(spark, root).schema, ["nonce"])
    expected = jobs.dim_event_impression(spark, data_dir("sf0.01"))
    assert _bag(got) == _bag(expected)


def test_stream_click_attribution_appends_once(spark):
    root = tempfile.mkdtemp(prefix="click-src-")
    folder, rest = _copy_table_in_two(data_dir("sf0.01"), root, "ticketclicks")
    for name in ("featured_events", "featured_events_changelog"):
        shutil.copy(os.path.join(data_dir("sf0.01"), f"{name}.parquet"), root)
    work = tempfile.mkdtemp(prefix="click-out-")
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    stream = streams.attributed_click_stream(spark, root)
    streams.start_append(stream, table, ckpt).awaitTermination()
    pq.write_table(rest, os.path.join(folder, "part-1.parquet"))
    streams.start_append(streams.attributed_click_stream(spark, root), table,
                         ckpt).awaitTermination()
    got = spark.read.schema(stream.schema).parquet(table)
    expected = Models(spark, data_dir("sf0.01")).attributed_clicks
    assert _bag(got) == _bag(expected)


def test_failing_tests_store_their_violations(spark):
    from boostlens.plans.quality_marts import run_tests
    out = tempfile.mkdtemp(prefix="tests-")
    marts = build.build_marts(spark, Models(spark, data_dir("sf0.01")), f"{out}/marts")
    report = run_tests(spark, marts, ALL_RULES, failures_path=f"{out}/failures")
    stored = set(os.listdir(f"{out}/failures"))
    for r in report.collect():
        slug = f"{r.test}__{r.model}__{r.column_name}"
        assert (slug in stored) == (r.status == "fail")
    promoter_keys = spark.read.parquet(f"{out}/failures/unique__dim_promoter__promoter_id")
    assert promoter_keys.where("rows > 1").count() == promoter_keys.count() > 0


def _run_split_stream(spark, tables, make_stream, keys):
    """Streams the first half of each table, then the late half, then nothing new."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-out-")
    late = [_copy_table_in_two(data_dir("sf0.01"), root, name) for name in tables]
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    for step in range(3):
        if step == 1:
            for folder, rest in late:
                pq.write_table(rest, os.path.join(folder, "part-1.parquet"))
        stream = make_stream(spark, root)
        streams.start_upsert(stream, table, ckpt).awaitTermination()
    return read_table(spark, table, stream.schema, keys)


def test_stream_counts_update_earlier_dates(spark, duck):
    from boostlens.plans.reports_sql import STREAMING_DAILY_EVENT_COUNTS_SQL

    from .conftest import rows_of_duck, rows_of_spark
    got = _run_split_stream(spark, ("pixelactivities", "pixel_impressions_v2",
                                    "email_real_opens"),
                            streams.daily_event_counts, ["artist_event_int_id", "ds"])
    expected, cols = rows_of_duck(duck, STREAMING_DAILY_EVENT_COUNTS_SQL)
    assert rows_of_spark(got.select(*cols)) == expected


def test_stream_rsvp_dedup_restarts(spark):
    got = _run_split_stream(spark, ("rsvps",), streams.deduplicated_rsvps, ["nonce"])
    expected = jobs.dim_featured_events_rsvps(spark, data_dir("sf0.01"))
    assert _bag(got.select(*expected.columns)) == _bag(expected)


def test_command_line_exit_codes(spark):
    from boostlens.__main__ import main
    root = data_dir("sf0.001")
    assert main(["freshness", "--root", root, "--as-of", "2026-06-02T12:00:00"]) == 0
    assert main(["freshness", "--root", root, "--as-of", "2026-06-09T12:00:00"]) == 1
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["test", "--root", root, "--out", out]) == 1
    assert os.listdir(os.path.join(out, "failures"))
    marts = os.path.join(out, "built")
    assert main(["build", "--root", root, "--out", marts, "--as-of", "2026-06-02T00:00"]) == 0
    assert sorted(os.listdir(build.latest_marts(spark, marts))) == sorted(build.BUILD_ORDER)


def _keyed(spark, first, last, value):
    return spark.createDataFrame([(k, value) for k in range(first, last)], "k long, v string")


def test_a_replayed_batch_replaces_itself(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "table")
    schema = _keyed(spark, 0, 1, "a").schema
    assert read_table(spark, table, schema, ["k"]).count() == 0
    upserts.write_batch(_keyed(spark, 0, 100, "b"), table, 0)
    upserts.write_batch(_keyed(spark, 50, 60, "c"), table, 1)  # stopped midway, then replayed whole
    for _ in range(2):
        upserts.write_batch(_keyed(spark, 50, 120, "a"), table, 1)
        expected = _keyed(spark, 0, 50, "b").union(_keyed(spark, 50, 120, "a"))
        assert _bag(read_table(spark, table, schema, ["k"])) == _bag(expected)


def test_a_compacted_table_goes_on(spark):
    folder = tempfile.mkdtemp(prefix="upsert-")
    old, new = os.path.join(folder, "old"), os.path.join(folder, "new")
    schema = _keyed(spark, 0, 1, "a").schema
    for batch, value in enumerate("cab"):
        upserts.write_batch(_keyed(spark, 10 * batch, 50, value), old, batch)
    upserts.compact(spark, old, new, schema, ["k"])
    assert spark.read.parquet(new).count() == 50
    assert _bag(read_table(spark, new, schema, ["k"])) == _bag(read_table(spark, old, schema, ["k"]))
    upserts.write_batch(_keyed(spark, 0, 50, "d"), new, 3)
    assert _bag(read_table(spark, new, schema, ["k"])) == _bag(_keyed(spark, 0, 50, "d"))
