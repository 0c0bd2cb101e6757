"""Source mixing, shards and the pipeline's stages."""

from __future__ import annotations

import re

import pytest

from boostlens.llm.mixing import mix
from boostlens.llm.sharding import load_map, plan_map, shard_records
from boostlens.session import work_dir

from .frames import documents, odd_documents, words


def expected_targets(sizes, weights=(5, 2, 1)):
    """Targets by sharing the excess again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in free)
        target = {s: min(t, 3 * sizes[s]) for s, t in target.items()}
        free = {s for s in free if target[s] < 3 * sizes[s]}
    return target


def test_mix_meets_targets(spark):
    docs = documents(spark, [words(5 + (i * 7) % 60, i) for i in range(300)] + [words(2000, 5)])
    rows = mix(docs).collect()
    sizes, taken = {}, {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) and 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
    for source, target in expected_targets(sizes).items():
        assert {round(r.target, 6) for r in rows if r.source == source} == {round(target, 6)}
        assert abs(taken[source] - target) <= 0.01 * target + 5
    again = {(r.doc_id, r.copies) for r in mix(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.copies) for r in rows}


def test_small_source_stops_at_three_copies(spark):
    docs = spark.createDataFrame([(1, "a b c", "a")] + [(i, words(50, i), "b") for i in range(2, 40)], "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in mix(docs).collect()}
    assert (rows[1].target, rows[1].copies) == (9.0, 3)


def test_mix_of_odd_rows(spark):
    rows = mix(odd_documents(spark)).collect()
    assert len(rows) == 10 and {r.copies for r in rows if not r["size"]} == {1}
    assert mix(odd_documents(spark).limit(0)).count() == 0
    assert mix(odd_documents(spark).where("doc_id in (1, 2)")).count() == 2


def test_shards_are_near_equal_and_gapless(spark):
    docs = documents(spark, [words(20 + i % 50, i) for i in range(2000)])
    folder = work_dir(spark, "test_map")
    rows = shard_records(docs, folder, 7).collect()
    sizes, slots = {}, {}
    for r in rows:
        assert r["size"] == len(r.text.encode()) + 8
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())

    before = {r.doc_id: r.shard for r in rows}
    grown = {r.doc_id: r.shard for r in shard_records(docs, folder, 8, version=2).collect()}
    moved = [i for i in before if before[i] != grown[i]]
    assert len(moved) < 0.2 * len(before)
    assert load_map(spark, folder, 1).count() == load_map(spark, folder, 2).count() == 4096


def test_removed_shard_is_emptied():
    sizes = {s: 10 + s % 3 for s in range(64)}
    first = plan_map(sizes, 4, 64)
    fewer = plan_map(sizes, 3, 64, first)
    assert set(fewer.values()) == {0, 1, 2}
    assert all(fewer[s] == shard for s, shard in first.items() if shard < 3)


def test_shards_of_odd_rows(spark):
    rows = shard_records(odd_documents(spark), work_dir(spark, "test_map"), 3).collect()
    assert len(rows) == len({(r.shard, r.slot) for r in rows}) == 10
    assert shard_records(odd_documents(spark).limit(0), work_dir(spark, "test_map"), 3).count() == 0


@pytest.mark.parametrize("rows", ["texts", "odd", "none"])
def test_pipeline_stages_keep_the_columns(spark, tmp_path, rows):
    import corpus_pipeline

    docs = documents(spark, [words(60, i) for i in range(40)] + [words(60, 1)]) if rows == "texts" else odd_documents(spark)
    docs = docs.limit(0) if rows == "none" else docs
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words(60, 3))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    now = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path))
        assert now.columns == docs.columns, name
    result = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in result.collect()}
    if rows == "texts":
        assert 3 not in ids and 40 not in ids and len(ids) > 20
