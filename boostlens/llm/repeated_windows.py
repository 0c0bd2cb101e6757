"""Words covered by 13-word windows that an earlier document has too.

Windows are dealt out by minimisers: of all runs of four words in a window, the one with the
lowest hash.  Equal windows have equal minimisers.  Neighbouring windows mostly share theirs, so
they travel together, as one packed string of words, to the task that holds all windows of that
minimiser.  Sorting brings equal windows together there, and each learns the smallest document key
that has it.

Only minimisers that occur in several documents matter, so they are counted first and nothing else
is packed.  Of equal texts, only the one with the smallest key is searched.  Where very many texts
share a minimiser, their windows travel one by one, and equal ones are combined before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.core import join_dimension
from ..sources.sinks import stored
from .words import Words, in_chunks, split_words

WINDOW, MINIMISER = 13, 4
MAX_TOGETHER = 16384
BUCKET_BYTES = 1 << 22
FACTOR = 0x9E3779B97F4A7C15


def _run_hashes(values: np.ndarray, length: int, factor: int = FACTOR) -> np.ndarray:
    """A hash of every run of ``length`` values."""
    n = max(0, len(values) - length + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(length):
        hashes = hashes * np.uint64(factor) + values[i:i + n]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def window_starts(words: Words) -> np.ndarray:
    """The numbers of the words at which a window starts that ends in the same text."""
    left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(words.ids))
    return np.flatnonzero(left >= WINDOW)


def minimisers(words: Words, starts: np.ndarray) -> np.ndarray:
    """The lowest hash of the four-word runs in each window, in 48 bits, which is enough to deal windows out."""
    if not len(starts):
        return np.zeros(0, np.int64)
    of_word = pd.util.hash_array(np.array(words.distinct.to_pylist(), object), categorize=False)
    hashed = _run_hashes(of_word[words.ids], MINIMISER)
    lowest, width, wanted = hashed, 1, WINDOW - MINIMISER + 1
    while 2 * width <= wanted:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < wanted:
        lowest = np.minimum(lowest[:width - wanted], lowest[wanted - width:])
    return (lowest[starts] >> np.uint64(16)).astype(np.int64)


def _lists(values: np.ndarray, sizes: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values, pa.int64()))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in in_chunks(batches, "text"):
        words = split_words(texts)
        starts = window_starts(words)
        found = minimisers(words, starts)
        cuts = np.searchsorted(starts, words.bounds)
        each = [np.unique(found[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        spans = words.places[words.bounds]
        digests = [hashlib.sha256(words.packed[a:max(a, b - 1)]).digest() for a, b in zip(spans[:-1], spans[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [rows["key"], rows["text_hash"], pa.array(digests, pa.binary()), pa.array(np.diff(words.bounds)),
             _lists(np.concatenate(each), [len(e) for e in each])], ["key", "text_hash", "digest", "n_words", "minimisers"])


def _packed(column: str, together: bool):
    """Packs the windows whose minimisers are listed in ``column``: neighbours ``together``, or one by one."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in in_chunks(batches, "text"):
            words = split_words(texts)
            starts = window_starts(words)
            found = minimisers(words, starts)
            of_text = np.searchsorted(words.bounds, starts, "right") - 1
            listed, wanted = rows[column], np.zeros(len(starts), bool)
            for i, (a, b) in enumerate(zip(*(np.searchsorted(of_text, np.arange(len(texts)), s) for s in ("left", "right")), strict=True)):
                wanted[a:b] = np.isin(found[a:b], listed[i].values.to_numpy())
            starts, found, of_text = starts[wanted], found[wanted], of_text[wanted]
            if not len(starts):
                continue
            new = np.ones(len(starts) + 1, bool)
            if together:
                new[1:-1] = (found[1:] != found[:-1]) | (np.diff(starts) > 1)
            first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
            a, b = words.places[starts[first]], words.places[starts[last] + WINDOW] - 1
            owner = pa.array(of_text[first])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[first]), pa.array([words.packed[i:j] for i, j in zip(a.tolist(), b.tolist(), strict=True)], pa.binary()),
                 rows["digest"].take(owner), rows["key"].take(owner), pa.array(starts[first] - words.bounds[of_text[first]])],
                ["minimiser", "packed", "digest", "key", "start"])
    return pack


PACKED = "minimiser long, packed binary, digest binary, key long, start long"


def equal_windows(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts windows so that equal ones follow each other.

    Returns their order and where each group of equal windows begins.  Windows are sorted by a hash and
    neighbours compared word by word; should different ones share a hash, another hash is taken.
    """
    factor = FACTOR
    while True:
        hashed = _run_hashes(ids.astype(np.uint64) + np.uint64(1), WINDOW, factor)[starts]
        order = np.argsort(hashed)
        same = np.flatnonzero(hashed[order][1:] == hashed[order][:-1])
        one, other = starts[order[same]], starts[order[same + 1]]
        if all((ids[one + i] == ids[other + i]).all() for i in range(WINDOW)):
            new = np.ones(len(order), bool)
            new[same + 1] = False
            return order, np.flatnonzero(new)
        factor = (factor * 0xD6E8FEB86659FD93 + 2) % 2**64


def _known_windows(packed: list[bytes], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that a string with a smaller key has too: number of the string, first and last window."""
    words = split_words(packed)
    starts = window_starts(words)
    owner = np.searchsorted(words.bounds, starts, "right") - 1
    order, groups = equal_windows(words.ids, starts)
    smallest = np.minimum.reduceat(keys[owner[order]], groups)
    known = np.zeros(len(starts), bool)
    known[order] = np.repeat(smallest, np.diff([*groups, len(order)])) < keys[owner[order]]
    found, owner = starts[known], owner[known]
    new = np.ones(len(found) + 1, bool)
    new[1:-1] = (np.diff(found) > 1) | (np.diff(owner) > 0)
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    return owner[first], found[first] - words.bounds[owner[first]], found[last] - words.bounds[owner[first]]


def _sorted_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the strings of each minimiser.  Neighbouring minimisers are sorted in one go, up to a size."""
    def compare(rows: pa.Table):
        string, first, last = _known_windows(rows["packed"].to_pylist(), rows["key"].to_numpy())
        start = rows["start"].to_numpy()[string]
        return pa.RecordBatch.from_arrays(
            [rows["digest"].take(pa.array(string)).combine_chunks(), pa.array(start + first), pa.array(start + last)],
            ["digest", "first", "last"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch["minimiser"].to_numpy()
        if waiting and sum(b.nbytes for b in waiting) > BUCKET_BYTES:
            ends = np.flatnonzero(np.concatenate([[waiting[-1]["minimiser"][-1].as_py()], values[:-1]]) != values)
            if len(ends):
                yield compare(pa.Table.from_batches([*waiting, batch.slice(0, ends[-1])]))
                waiting, batch = [], batch.slice(ends[-1])
        if len(batch):
            waiting.append(batch)
    if waiting:
        yield compare(pa.Table.from_batches(waiting))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for digest, text, runs in zip(*(batch[c].to_pylist() for c in ("digest", "text", "runs")), strict=True):
            words = text.encode().split()
            covered = np.zeros(len(words) + 1, np.int64)
            for run in runs:
                covered[run["first"]] += 1
                covered[run["last"] + WINDOW] -= 1
            inside = np.cumsum(covered) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], inside]))).reshape(-1, 2).tolist()
            kept = b" ".join(w for w, gone in zip(words, inside.tolist(), strict=False) if not gone)
            rows.append((digest, [{"start": a, "end": b} for a, b in edges], kept.decode()))
        if rows:
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.binary(), spans, pa.string()), strict=True)],
                ["digest", "spans", "kept"])


def drop_repeated_windows(df: DataFrame, key: str = "doc_id", text: str = "text",
                          max_together: int = MAX_TOGETHER) -> DataFrame:
    """Every row's text without the words of 13-word windows that a row with a smaller key has too.

    Words are stretches without white space.  Returns the key, ``n_words``, ``spans`` (the ranges of
    words removed), ``n_removed``, ``kept`` (the other words, joined by one space; null where nothing is
    removed) and ``kept_sha256``.  Keys are whole numbers.  Rows of equal keys take nothing from each
    other.  A row without a key neither loses words nor takes any.  Null texts have no words.

    ``max_together`` is the number of texts per minimiser above which windows are combined one by one.
    """
    docs = df.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    measured = stored(docs.mapInArrow(
        _measure, "key long, text_hash long, digest binary, n_words long, minimisers array<long>"), "measured_texts")
    keyed = measured.where(F.col("key").isNotNull())
    marks = keyed.select("key", F.explode("minimisers").alias("minimiser"))
    shared = marks.groupBy("minimiser").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    few = F.col("texts") <= max_together
    wanted = marks.join(shared, "minimiser").groupBy(F.col("key").alias("_key")).agg(
        F.collect_set(F.when(few, F.col("minimiser"))).alias("few"), F.collect_set(F.when(~few, F.col("minimiser"))).alias("many"))
    firsts = keyed.groupBy("digest").agg(F.min(F.struct("key", "text_hash")).alias("first"))
    searched = firsts.join(wanted, F.col("first.key") == F.col("_key")).drop("_key")
    candidates = stored(docs.join(searched, (F.col("key") == F.col("first.key")) & (F.col("text_hash") == F.col("first.text_hash")))
                        .select("digest", "key", "text", "few", "many"), "texts_with_known_windows")

    together = candidates.mapInArrow(_packed("few", True), PACKED).repartition("minimiser").sortWithinPartitions(
        "minimiser").mapInArrow(_sorted_buckets, "digest binary, first long, last long")
    alone = candidates.where(F.size("many") > 0).mapInArrow(_packed("many", False), PACKED)
    smallest = alone.groupBy(F.col("packed").alias("window")).agg(F.min("key").alias("smallest"), F.max("key").alias("greatest")).where(
        "smallest < greatest")
    one_by_one = join_dimension(alone, smallest, "packed", "window", ["digest"]).where("smallest < key").select(
        "digest", F.col("start").alias("first"), F.col("start").alias("last"))
    runs = together.unionByName(one_by_one).groupBy("digest").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    cut = candidates.select("digest", "text").dropDuplicates(["digest"]).join(runs, "digest").mapInArrow(
        _cut, "digest binary, spans array<struct<start: long, end: long>>, kept string")

    found = firsts.join(cut, "digest", "left").select(F.col("digest").alias("_digest"), F.col("first.key").alias("first_key"), "spans", "kept")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")))
    copy = (F.col("key") > F.col("first_key")) & (F.col("n_words") >= WINDOW)
    known = F.col("key").isNotNull()
    spans = F.when(copy, whole).when(known & F.col("spans").isNotNull(), F.col("spans")).otherwise(F.slice(whole, 1, 0))
    kept = F.when(copy, F.lit("")).when(known, F.col("kept"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return (measured.join(found, F.col("digest") == F.col("_digest"), "left")
            .select("key", "n_words", "digest", spans.alias("removed"), kept.alias("kept"))
            .select(F.col("key").alias(key), "n_words", F.col("removed").alias("spans"), removed.alias("n_removed"), "kept",
                    F.coalesce(F.sha2("kept", 256), F.lower(F.hex("digest"))).alias("kept_sha256")))
