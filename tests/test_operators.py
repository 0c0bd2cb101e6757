"""Properties of the numbering, tiling, allocation and history operators."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from boostlens.operators.core import allocate, quantile_buckets, sequence_ids
from boostlens.operators.history import scd2_history
from boostlens.operators.macros import cents_to_dollars, union_tables
from boostlens.operators.quality import Rule, compare_tables, measure, write_and_count
from boostlens.plans import build
from boostlens.plans.models import Models
from boostlens.plans.quality_marts import ALL_RULES

from .conftest import data_dir

keys = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)),
                          st.one_of(st.none(), st.integers(0, 3))), max_size=60)


@settings(max_examples=8, deadline=None)
@given(keys)
def test_sequence_ids_are_gapless_and_ordered(spark, data):
    df = spark.createDataFrame(data, "a int, b int")
    out = sequence_ids(df, ["a", "b"], "id", partitions=4).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1, len(data) + 1))
    ranked = sorted(out, key=lambda r: r.id)
    # NULLs sort last, as in the models.
    as_key = [((r.a is None, r.a), (r.b is None, r.b)) for r in ranked]
    assert as_key == sorted(as_key)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=40))
def test_quantile_buckets_match_ntile(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v int")
    ours = quantile_buckets(df, ["v", "k"], 5, "tile", partitions=3)
    theirs = df.withColumn("tile", F.ntile(5).over(Window.orderBy("v", "k")))
    assert sorted(ours.select("k", "tile").collect()) == sorted(
        theirs.select("k", "tile").collect())


def test_allocate_shares_sum_to_one(spark):
    df = spark.createDataFrame(
        [(1, 50.0, 300.0), (1, 100.0, 300.0), (2, None, 10.0), (3, 0.0, 5.0), (3, 0.0, 5.0)],
        "p int, w double, amount double")
    out = {(r.p, r.w): (r.s, r.r) for r in
           allocate(df, "p", "w", F.col("amount"), "s", "r").collect()}
    assert abs(out[(1, 50.0)][0] - 1 / 3) < 1e-12 and abs(out[(1, 100.0)][1] - 200.0) < 1e-9
    assert out[(2, None)] == (None, None)
    assert out[(3, 0.0)] == (None, None)


def test_scd2_history_ranges(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 7)]
    df = spark.createDataFrame([
        (1, "a", t[0]), (1, "a", t[1]), (1, None, t[2]), (1, "b", t[3]), (1, "B", t[3]),
        (1, "b", t[4]), (2, None, t[0]), (None, "x", t[0]), (3, "z", None)],
        "e int, s string, ts timestamp_ntz")
    got = sorted((tuple(r) for r in scd2_history(df, "e", "ts", "s").collect()), key=repr)
    assert got == sorted([
        (1, None, t[2], t[3], False),
        (1, "a", t[0], t[2], False),
        (1, "b", t[3], None, True),
        (2, None, t[0], None, True),
    ], key=repr)


def test_compare_tables_round_trip(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, None), (2, None), (4, "d")], "k int, v string")
    diff = compare_tables(old, new)
    got = sorted(tuple(r) for r in diff.collect())
    assert got == [("new_only", 2, None, 1), ("new_only", 4, "d", 1),
                   ("old_only", 1, "a", 1), ("old_only", 3, "c", 1)]
    rebuilt = old
    for side, k, v, n in got:
        rows = spark.createDataFrame([(k, v)] * n, "k int, v string")
        rebuilt = rebuilt.unionByName(rows) if side == "new_only" else rebuilt.exceptAll(rows)
    assert sorted(rebuilt.collect()) == sorted(new.collect())


def test_cents_to_dollars_rounds_half_up(spark):
    df = spark.createDataFrame([(12345,), (5,), (None,)], "c long")
    got = [r.c for r in cents_to_dollars(df, ["c"]).collect()]
    assert [None if g is None else str(g) for g in got] == ["123.45", "0.05", None]
    halves = spark.createDataFrame([(1,)], "c long")
    assert str(cents_to_dollars(halves, ["c"], places=1).first().c) == "0.0"
    assert str(cents_to_dollars(spark.createDataFrame([(5,)], "c long"), ["c"], 1).first().c) == "0.1"


def test_union_tables_by_position(spark):
    a = spark.createDataFrame([(1, "x", "drop")], "k int, v string, junk string")
    b = spark.createDataFrame([(2, "y")], "id int, label string")
    got = sorted(tuple(r) for r in union_tables([a, b], exclude=["junk"]).collect())
    assert got == [(1, "x"), (2, "y")]


def test_helper_jobs_over_whole_tables(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from boostlens import jobs
    from boostlens.plans.models import Models

    root = data_dir("sf0.01")
    m = Models(spark, root)
    prices = {r.id: r.price for r in m.stg_alacarte_promoter_packages.collect()}
    converted = {r.id: r.price for r in jobs.cents_to_dollars(spark, root).collect()}
    assert converted.keys() == prices.keys()
    for k, cents in prices.items():
        expected = None if cents is None else (cents / Decimal(100)).quantize(
            Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert converted[k] == expected
    stacked = jobs.union_tables(spark, root)
    parts = [m.stg_featured_events_pixel_impressions, m.stg_featured_events_pixel_impressions_v2,
             m.stg_featured_events_email_impressions]
    assert stacked.count() == sum(p.count() for p in parts)
    assert stacked.columns == ["artist_event_int_id", "ds", "fe_source", "nonce", "user_id",
                               "user_agent"]


def test_failures_counted_while_writing(spark, tmp_path):
    rules = [Rule("not_null", "t", "a"), Rule("expression", "t", "b", predicate="b > 0"), Rule("unique", "t", "a")]
    rows = spark.createDataFrame([(None, 1), (1, 0), (1, -1), (2, None)], "a int, b int")
    for name, df in {"rows": rows, "none": rows.where("b > 9")}.items():
        path = str(tmp_path / name)
        found = write_and_count(df, rules, lambda frame, path=path: frame.write.parquet(path))
        written = spark.read.parquet(path)
        assert found == dict(measure(rules[:2], {"t": written}))
        assert measure(rules, {"t": written}, known=found) == measure(rules, {"t": written})


def test_build_counts_failures_as_the_report_does(spark, tmp_path):
    failures = {}
    marts = build.build_marts(spark, Models(spark, data_dir("sf0.001")), str(tmp_path), names=["dim_featured_events_ticket_clicks", "dim_event_impression"],
                              rules=ALL_RULES, failures=failures)
    assert {r.model for r in failures} == set(marts) and failures == dict(measure(list(failures), marts))
