"""Exact, near and passage duplicates against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from boostlens.llm import repeated_text
from boostlens.llm.exact_index import mark_duplicates, split_directory
from boostlens.llm.jaccard_join import keep_one_of_each, similar_documents
from boostlens.llm.repeated_text import (
    LENGTH,
    anchored_runs,
    anchored_texts,
    find_repeats,
    repeated_starts,
    summarise_repeats,
    transform_shard,
)

from .frames import documents, odd_documents, words


def edited(text: str, changes: int) -> str:
    parts = text.split(" ")
    for i in range(changes):
        parts[(i * 37 + 11) % len(parts)] = f"edit{i}"
    return " ".join(parts)


@pytest.fixture(scope="module")
def texts():
    base = [words(150, s) for s in range(12)]
    passage = words(60, 99)
    return [*base, base[0], base[0].upper(), *(edited(base[1], n) for n in (1, 2, 3, 5, 9)), base[2] + " " + passage,
            base[3] + "\n" + passage, passage + base[4], "ab " * 400, "x" * 450, "é" * 150 + base[5], "é" * 150]


def shingle_set(text):
    w = [x for x in re.split(r"[^\w]+|_", (text or "").lower()) if x]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected_links(texts):
    sets = [shingle_set(t) for t in texts]
    return [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]


def expected_repeats(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + LENGTH] for b in raw for i in range(len(b) - LENGTH + 1))
    out = []
    for b in raw:
        covered = np.zeros(len(b), bool)
        for i in range(len(b) - LENGTH + 1):
            if seen[b[i:i + LENGTH]] > 1:
                covered[i:i + LENGTH] = True
        starts = int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        kept = bytes(np.frombuffer(b, np.uint8)[~covered])
        out.append((len(b), int(covered.sum()), starts, hashlib.sha256(kept).hexdigest()))
    return out


def test_links_match_all_pairs(spark, texts):
    found = {r.doc_id: r for r in similar_documents(documents(spark, texts)).collect()}
    assert [found[i].n_links for i in range(len(texts))] == expected_links(texts)
    assert {found[i].class_id for i in (0, 12, 13)} == {0}
    assert [found[i].kept for i in (0, 12, 13)] == [True, False, False]


def test_one_of_each_class_stays_with_its_columns(spark, texts):
    df = documents(spark, texts)
    kept = keep_one_of_each(df)
    assert kept.schema == df.schema
    ids = {r.doc_id for r in kept.collect()}
    assert 0 in ids and not ids & {12, 13, 14, 15}
    assert {2, 3, 4, 5} <= ids


def test_near_duplicates_of_odd_rows(spark):
    rows = similar_documents(odd_documents(spark)).collect()
    assert len(rows) == 10
    assert {r.n_links for r in rows if r.doc_id in (1, 2, 3)} == {0}
    assert {r.class_id for r in rows if r.doc_id in (4, 5)} == {4}
    assert sorted(r.doc_id or 0 for r in keep_one_of_each(odd_documents(spark)).collect()) == [0, 0, 1, 2, 3, 4, 6, 7]
    assert similar_documents(odd_documents(spark).limit(0)).count() == 0


def test_repeated_strings_match_brute_force(spark, texts):
    found = {r.doc_id: tuple(r)[1:5] for r in summarise_repeats(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected_repeats(texts)


def test_repeats_of_odd_rows(spark):
    df = odd_documents(spark)
    found = summarise_repeats(df).collect()
    long = next(r for r in found if r.doc_id == 4)
    assert len(found) == 10 and (long.n_removed, long.n_spans) == (long.n_bytes, 1)
    assert {r.n_removed for r in found if r.doc_id in (1, 2, 3, 6)} == {0}
    assert summarise_repeats(df.limit(0)).count() == 0


def test_spans_and_kept_bytes_make_up_the_text(spark, texts):
    by_digest = {hashlib.md5(t.encode()).digest(): t.encode() for t in texts}
    rows = find_repeats(documents(spark, texts)).collect()
    assert rows
    for r in rows:
        text, at, kept = by_digest[bytes(r.digest)], 0, b""
        for span in r.spans:
            kept, at = kept + text[at:span.start], span.end
        assert kept + text[at:] == bytes(r.kept)


def test_merge_of_shards_finds_strings_across_and_within(texts):
    a, b = (words(200, 5) + words(100, 6)).encode(), (words(80, 7) + words(100, 6) + words(100, 6)).encode()
    shards = [np.frombuffer(t + b"\xff", np.uint8) for t in (a, b)]
    starts = [np.arange(len(t) - LENGTH + 1) for t in (a, b)]
    seen = Counter(t[i:i + LENGTH] for t in (a, b) for i in range(len(t) - LENGTH + 1))
    found = repeated_starts(shards, starts)
    assert [f.tolist() for f in found] == [[i for i in s if seen[t[i:i + LENGTH]] > 1] for t, s in zip((a, b), starts, strict=True)]


def test_strings_repeated_in_one_shard_stay_out_of_the_merge(monkeypatch):
    shards = [np.frombuffer((words(100, s) * 2).encode() + b"\xff", np.uint8) for s in (5, 6)]
    starts = [np.arange(len(t) - LENGTH) for t in shards]
    sorted_rows, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda a, **options: sorted_rows.append(len(a)) or argsort(a, **options))
    found = repeated_starts(shards, starts)
    assert all(len(f) > LENGTH for f in found)
    assert len(sorted_rows) < LENGTH // 4


def test_shards_are_sorted_by_their_next_200_characters():
    text = (words(90, 5) + words(60, 6) + words(90, 5) + "ab" * 150).encode() + b"\xff"
    order, rank = transform_shard(np.frombuffer(text, np.uint8))
    # The end counts as less than any character that follows.
    strings = [text[i:i + LENGTH] for i in range(len(text))]
    assert [strings[i] for i in order] == sorted(strings)
    assert len(set(zip(rank.tolist(), strings, strict=True))) == len(set(rank.tolist())) == len(set(strings))


def test_tiles_of_one_anchor_are_merged_apart(spark, monkeypatch):
    # 199 shared bytes give the texts common anchors, but no common string of 200 bytes.
    monkeypatch.setattr(repeated_text, "TILE", 4)
    shared = words(100, 1)[:LENGTH - 1]
    docs = documents(spark, [f"{words(60, 10 + i)}{i}{shared}{i}{words(60, 50 + i)}" for i in range(10)]).coalesce(1)
    assert summarise_repeats(docs).where("n_removed > 0").count() == 0


def test_every_string_has_one_anchor():
    text = words(300, 8).encode()
    _, first, last = anchored_runs(text)
    assert first[0] == 0 and last[-1] == len(text) - LENGTH and (first[1:] == last[:-1] + 1).all()


def test_anchors_of_several_texts_are_those_of_each():
    texts = [words(n, n).encode() for n in (300, 60, 3, 90, 1)] + [b"x" * LENGTH]
    owner, *found = anchored_texts(texts)
    for i, text in enumerate(texts):
        assert [c[owner == i].tolist() for c in found] == [c.tolist() for c in anchored_runs(text)]


def test_exact_duplicates(spark, texts):
    found = {r.doc_id: r for r in mark_duplicates(documents(spark, texts)).collect()}
    assert (found[0].keep_id, found[0].group_size, found[0].kept, found[13].kept) == (13, 3, False, True)
    folded = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in texts]
    for i, t in enumerate(folded):
        assert found[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
        assert (found[i].group_size, found[i].keep_id) == (folded.count(t), max(j for j, u in enumerate(folded) if u == t))


def test_exact_duplicates_of_odd_rows(spark):
    rows = mark_duplicates(odd_documents(spark)).collect()
    assert len(rows) == 10
    assert {(r.keep_id, r.group_size) for r in rows if r.doc_id in (1, 2)} == {(2, 3)}
    assert [r.kept for r in rows if r.doc_id == 7] == [True, True]
    assert mark_duplicates(odd_documents(spark).limit(0)).count() == 0


def test_directory_splits_only_overfull_buckets():
    directory = split_directory({0: 9, 1: 1, 6: 2, 7: 2}, capacity=4, max_depth=3)
    assert len(directory) == 8
    assert directory[4:] == [directory[4]] * 4 and directory[0] != directory[1] and directory[2] == directory[3]
    assert split_directory({}, 4, 3) == [0]
