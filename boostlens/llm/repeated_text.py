"""Bytes covered by long strings that occur more than once in a corpus.

Repeated strings are found by merging Burrows-Wheeler transforms.  Each shard of text is sorted
once.  Shards are then merged by refining their interleaving: every round puts further characters
in front of the strings compared so far, through the transforms, and keeps rows together only
while their strings agree.  What is still together after 200 characters is repeated.  No round
sorts suffixes; it deals rows out by the characters before them.

So that each merge stays small, text is first dealt out by anchors.  The anchor of a 200-byte
string is the 64-byte string in it with the lowest hash.  Equal strings have equal anchors, so only
text around anchors that occur again is merged, anchor by anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stored
from .common import TILES_LIMIT, in_tiles

LENGTH, ANCHOR = 200, 64
PART, BLOCK_BYTES = 1 << 22, 1 << 16
SHARD_BYTES, MERGE_BYTES = 1 << 18, 1 << 21
TILE = 16384
PLACE_BITS = 21  # of a position in a shard
END = 255  # does not occur in UTF-8

_random = np.random.default_rng(20240301)
BYTE_VALUES = _random.integers(0, 2**64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
_grown = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(name: str, n: int) -> np.ndarray:
    """Powers of the base (or its inverse) modulo 2^64, computed once per process."""
    if len(_grown[name]) < n:
        base = BASE if name == "up" else pow(BASE, -1, 2**64)
        factors = np.full(max(n, 2 * len(_grown[name])), base, np.uint64)
        factors[0] = 1
        _grown[name] = np.cumprod(factors)
    return _grown[name][:n]


def anchored_runs(text: bytes, length: int = LENGTH, size: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of ``length`` bytes in a text, as runs of neighbours that share one.

    Returns the anchors' hashes, and the first and last start of the strings of each run.
    """
    hashes, firsts, lasts = [], [], []
    for at in range(0, max(0, len(text) - length + 1), PART):
        part = np.frombuffer(text, np.uint8)[at:at + PART + length - 1]
        values = BYTE_VALUES.take(part, mode="clip")
        values *= _powers("up", len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        hashed = sums[size:] - sums[:-size]
        hashed *= _powers("down", len(hashed))
        hashed ^= hashed >> np.uint64(31)
        hashed *= np.uint64(0xD6E8FEB86659FD93)
        lowest = hashed & ~np.uint64(2 * PART - 1)
        lowest |= np.arange(len(hashed), dtype=np.uint64)
        width, wanted = 1, length - size + 1
        while 2 * width <= wanted:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        if width < wanted:
            lowest = np.minimum(lowest[:width - wanted], lowest[wanted - width:])
        starts = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
        hashes.append(hashed[(lowest[starts] & np.uint64(2 * PART - 1)).astype(np.int64)].astype(np.int64))
        firsts.append(starts + at)
        lasts.append(np.concatenate([starts[1:], [len(lowest)]]) - 1 + at)
    if not hashes:
        return (np.zeros(0, np.int64),) * 3
    return np.concatenate(hashes), np.concatenate(firsts), np.concatenate(lasts)


def transform_shard(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A shard's suffixes in order of their first 200 characters, and a number for each position that
    only suffixes with the same 200 characters share.

    Each round compares twice as many characters, and only sorts suffixes that were equal so far.  A
    sorted number holds what is compared and, in its last 21 bits, the position.
    """
    n = len(text)
    if n >> PLACE_BITS:
        raise ValueError(f"a shard of {n} bytes is too long")
    padded = np.concatenate([text, np.full(8, END, np.uint8)])
    depth = 5
    keys = (np.ndarray(n, ">u8", padded, strides=(1,)).astype(np.uint64) >> np.uint64(24)).astype(np.int64)
    equal = places = np.arange(n)
    order, rank = np.empty(n, np.int64), np.empty(n, np.int64)
    while True:
        keys = (keys << PLACE_BITS) | equal
        keys.sort()
        equal = keys & ((1 << PLACE_BITS) - 1)
        order[places] = equal
        keys >>= PLACE_BITS
        new = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=new[1:-1])
        rank[equal] = np.maximum.accumulate(places * new[:-1])
        together = ~(new[:-1] & new[1:])
        places, equal = places[together], equal[together]
        if depth == LENGTH or not len(equal):
            return order.astype(np.int32), rank.astype(np.int32)
        step = min(depth, LENGTH - depth)
        later = equal + step
        keys = (rank[equal] << PLACE_BITS) | np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0)
        depth += step


def repeated_starts(shards: list[np.ndarray], starts: list[np.ndarray]) -> list[np.ndarray]:
    """Which of the given starts in each shard begin a 200-byte string that starts elsewhere too.

    The order of a shard's suffixes tells which strings it repeats itself.  One row for each different
    string then goes into the merge of the shards' transforms.  Rows begin behind the last character
    of each string, in one interval, and each round splits intervals by the two characters before.
    Intervals with rows of a single shard are settled and left out of later rounds.
    """
    orders, ranks, repeated, befores, rows_before, rows, offset = [], [], [], [], [], [], 0
    for text, begin in zip(shards, starts, strict=True):
        order, rank = transform_shard(text)
        row = np.empty(len(text), np.int64)
        row[order] = np.arange(len(text))
        string = rank[begin]
        one = np.zeros(len(text), np.int64)
        one[string] = begin
        rows.append(row[begin[one[string] == begin] + LENGTH] + offset)
        repeated.append(np.bincount(string, minlength=len(text)) > 1)
        orders.append(order)
        ranks.append(rank)
        befores.append(((np.roll(text, 2).astype(np.uint16) << 8) | np.roll(text, 1))[order])
        rows_before.append((row[order - 2] + offset).astype(np.int32))
        offset += len(text)
    before, previous, merged = np.concatenate(befores), np.concatenate(rows_before), np.concatenate(rows)
    shard, interval = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows]), np.zeros(len(merged), np.int32)
    for _ in range(LENGTH // 2):
        characters = before[merged]
        dealt = np.argsort(characters, kind="stable")
        characters, interval, merged, shard = characters[dealt], interval[dealt], previous[merged[dealt]], shard[dealt]
        new = np.ones(len(merged) + 1, bool)
        new[1:-1] = (characters[1:] != characters[:-1]) | (interval[1:] != interval[:-1])
        edges = np.flatnonzero(new)
        sizes = np.diff(edges)
        # Rows of an interval stay in the order of their shards.
        several = shard[edges[:-1]] != shard[edges[1:] - 1]
        together = np.repeat(several, sizes)
        interval = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[together]
        merged, shard = merged[together], shard[together]
        if not len(merged):
            break
    ends = np.cumsum([0, *map(len, shards)])
    for i, (order, rank) in enumerate(zip(orders, ranks, strict=True)):
        repeated[i][rank[order[merged[shard == i] - ends[i]]]] = True
    return [begin[again[rank[begin]]] for begin, again, rank in zip(starts, repeated, ranks, strict=True)]


def anchored_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of several texts at once: each run's text, anchor, and first and last start in that text."""
    begins = np.cumsum([0, *map(len, texts)])
    anchor, first, last = anchored_runs(b"".join(texts))
    # Strings that cross from one text into the next are left out.  They are too many for a run to span them all.
    text = np.searchsorted(begins, last, "right") - 1
    first, last = np.maximum(first - begins[text], 0), np.minimum(last, begins[text + 1] - LENGTH) - begins[text]
    inside = first <= last
    return text[inside], anchor[inside], first[inside], last[inside]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows with about as much text as the processor's cache can hold, and their texts."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        begins = np.cumsum([0, *map(len, texts)])
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(begins, begins[at] + BLOCK_BYTES, "right")) - 1)
            yield batch.slice(at, end - at), texts[at:end]
            at = end


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, texts in _blocks(batches):
        text, anchor, _, _ = anchored_texts(texts)
        order = np.lexsort((anchor, text))
        text, anchor = text[order], anchor[order]
        new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])]))
        yield pa.RecordBatch.from_arrays([block["digest"].take(pa.array(text[new])), pa.array(anchor[new]),
                                          pa.array(np.diff(new, append=len(text)))], ["digest", "anchor", "times"])


def _shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, list[bytes]]]:
    """Every run whose anchor occurs again: its text's row, repeated for each run, its anchor, start and bytes."""
    for block, texts in _blocks(batches):
        text, anchor, first, last = anchored_texts(texts)
        # An anchor that occurs again is listed with every text that has it.
        shared = np.isin(anchor, block["anchors"].flatten().to_numpy())
        text, anchor, first, last = text[shared], anchor[shared], first[shared], last[shared]
        pieces = [texts[i][a:b] for i, a, b in zip(text.tolist(), first.tolist(), (last + LENGTH).tolist(), strict=True)]
        yield block.select([c for c in block.schema.names if c not in ("text", "anchors")]).take(pa.array(text)), anchor, first, pieces


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, anchor, _, pieces in _shared_runs(batches):
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(pieces, pa.binary()), rows["copies"]], ["anchor", "piece", "times"])


def _merge(pieces: list[bytes], times: list[int]) -> Iterator[pa.RecordBatch]:
    """Digest and repeated spans of starts of the pieces.  A piece that occurs twice is repeated whole."""
    lengths, twice = np.array([len(p) + 1 for p in pieces]), np.array(times) > 1
    shard = np.cumsum(lengths) // SHARD_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(pieces)]
    texts, starts, places, owners = [], [], [], []
    for a, b in pairwise(cuts):
        texts.append(np.frombuffer(b"\xff".join([*pieces[a:b], b""]), np.uint8))
        places.append(np.cumsum(lengths[a:b]) - lengths[a:b])
        counts = lengths[a:b] - LENGTH
        owners.append(np.repeat(np.arange(b - a), counts))
        starts.append(np.arange(counts.sum()) + np.repeat(places[-1] - np.cumsum(counts) + counts, counts))
    for a, b, found, begin, place, owner in zip(cuts[:-1], cuts[1:], repeated_starts(texts, starts), starts, places, owners, strict=True):
        again = twice[a:b][owner]
        again[np.searchsorted(begin, found)] = True
        begin, owner = begin[again], owner[again]
        if len(begin):
            # Starts of different pieces are never neighbours.
            gaps = np.flatnonzero(np.diff(begin) > 1)
            firsts, lasts = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(begin) - 1]])
            owner = owner[firsts]
            digests = pa.array([hashlib.md5(p).digest() for p in pieces[a:b]], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [digests.take(pa.array(owner)), pa.array((begin[firsts] - place[owner]).astype(np.int32)),
                 pa.array((begin[lasts] - place[owner]).astype(np.int32))], ["piece", "first", "last"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of pieces.  Neighbouring anchors are merged in one go, up to a size."""
    at, pieces, counts, size = None, [], [], 0
    for batch in batches:
        for anchor, tiles, piece, times in zip(
                *(batch[c].to_pylist() for c in ("anchor", "tiles", "piece", "times")), strict=True):
            # Only pieces of one anchor and tile pair need to meet, so a merge may end between groups.  It must
            # end between tile pairs of one anchor: they share pieces, which would match themselves.
            if at and (anchor, tiles) != at and (size > MERGE_BYTES or anchor == at[0]):
                yield from _merge(pieces, counts)
                pieces, counts, size = [], [], 0
            at = (anchor, tiles)
            pieces.append(piece)
            counts.append(times)
            size += len(piece)
    if pieces:
        yield from _merge(pieces, counts)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _, first, pieces in _shared_runs(batches):
        digests = pa.array([hashlib.md5(piece).digest() for piece in pieces], pa.binary())
        yield pa.RecordBatch.from_arrays([rows["digest"], pa.array(first), digests], ["digest", "start", "piece"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for digest, text, runs in zip(*(batch[c].to_pylist() for c in ("digest", "text", "runs")), strict=True):
            covered = np.zeros(len(text) + 1, np.int64)
            for run in runs:
                covered[run["first"]] += 1
                covered[run["last"] + LENGTH] -= 1
            edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(covered) > 0])))
            spans = edges.reshape(-1, 2).tolist()
            kept, at = [], 0
            for start, end in spans:
                kept.append(text[at:start])
                at = end
            kept = b"".join([*kept, text[at:]])
            rows.append((digest, [{"start": a, "end": b} for a, b in spans], kept))
        if rows:
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.binary(), spans_type, pa.binary()), strict=True)],
                ["digest", "spans", "kept"])


def text_bytes(df: DataFrame, text: str) -> DataFrame:
    """Adds ``_bytes`` (UTF-8, none for null) and their digest, which tells texts apart."""
    content = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    return df.withColumn("_bytes", content).withColumn("_digest", F.unhex(F.md5("_bytes")))


def find_repeats(df: DataFrame, text: str = "text") -> DataFrame:
    """``digest, spans, kept`` for every different text with repeated strings.

    ``spans`` are the byte ranges covered by 200-byte strings that start anywhere else too, in the
    same text or another row; ``kept`` are the bytes outside.  Matches never cross texts.
    """
    texts = text_bytes(df.select(F.col(text).alias("_text")), "_text").select(
        F.col("_digest").alias("digest"), F.col("_bytes").alias("text")).where(F.length("text") >= LENGTH)
    anchors = stored(texts.mapInArrow(_anchors, "digest binary, anchor long, times long"), "text_anchors")
    again = anchors.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")
    shared = anchors.join(again, "anchor", "left_semi").groupBy("digest").agg(F.collect_set("anchor").alias("anchors"))
    different = texts.groupBy("digest").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    candidates = stored(different.join(shared, "digest"), "texts_with_repeats")

    pieces = stored(candidates.mapInArrow(_pieces, "anchor long, piece binary, times long").groupBy(
        "anchor", "piece").agg(F.sum("times").alias("times")), "repeat_candidates")
    large = stored(pieces.groupBy(F.col("anchor").alias("large_anchor")).agg(F.count(F.lit(1)).alias("members"))
                   .where(F.col("members") > TILE), "large_anchors")
    dealt = in_tiles(pieces.join(large, F.col("anchor") == F.col("large_anchor"), "left"), "anchor", "piece",
                     F.coalesce("members", F.lit(1)), TILE)
    repeated = dealt.select("anchor", "tiles", "piece", "times").mapInArrow(_merged, "piece binary, first int, last int")
    runs = candidates.mapInArrow(_occurrences, "digest binary, start long, piece binary").join(
        repeated, "piece").groupBy("digest").agg(F.collect_set(F.struct(
            (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))).alias("runs"))
    return candidates.select("digest", "text").join(runs, "digest").mapInArrow(
        _cut, "digest binary, spans array<struct<start: long, end: long>>, kept binary")


def summarise_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What removing all repeated strings leaves of every row's text.

    Returns the key, ``n_bytes`` (UTF-8 bytes of the text), ``n_removed``, ``n_spans`` (removed
    ranges) and ``kept_sha256`` of the remaining bytes.  Null texts count as empty, and texts under
    200 bytes lose nothing.  Of repeated rows each loses everything that is long enough.  An empty
    table gives no rows.
    """
    found = find_repeats(df, text).select(
        F.col("digest").alias("_found"), F.size("spans").cast("long").alias("spans"),
        F.length("kept").cast("long").alias("left"), F.sha2("kept", 256).alias("kept"))
    rows = text_bytes(df.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text").select(
        "_key", "_digest", F.length("_bytes").cast("long").alias("n_bytes"), F.sha2("_bytes", 256).alias("whole"))
    zero = F.lit(0).cast("long")
    return rows.join(found, F.col("_digest") == F.col("_found"), "left").select(
        F.col("_key").alias(key), "n_bytes", (F.col("n_bytes") - F.coalesce("left", "n_bytes")).alias("n_removed"),
        F.coalesce("spans", zero).alias("n_spans"), F.coalesce("kept", "whole").alias("kept_sha256"))
