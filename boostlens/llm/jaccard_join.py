"""Near-duplicate texts by Jaccard similarity of their five-word shingles.

Texts that share a band of MinHash values are candidates.  Their other MinHash values are
compared a few at a time.  After each step, the matches so far give a posterior for the pair's
similarity, and the pair is dropped once it is too unlikely to reach the threshold.  What
remains is verified on the full shingle sets.

Texts with the same shingles are one text from the start, and large groups are worked off in
tiles, so neither copies nor near-copies are ever written out pair by pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.sinks import stored
from .common import TILES_LIMIT, document_id, in_tiles
from .components import connected

SHINGLE = 5
THRESHOLD = 0.8
HASHES, BAND, STEP = 128, 4, 16
TOLERANCE = 1e-4
TILE = 2048
SHINGLES_AT_ONCE = 4096

_random = np.random.default_rng(20240229)
FACTORS = _random.integers(0, 2**64, HASHES, dtype=np.uint64) | np.uint64(1)
SHIFTS = _random.integers(0, 2**64, HASHES, dtype=np.uint64)
PLACES = _random.integers(0, 2**64, SHINGLE, dtype=np.uint64) | np.uint64(1)


def word_hashes(text: Column) -> Column:
    """A hash of every word of the lower-cased text, in order."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(words: np.ndarray) -> np.ndarray:
    """The sorted set of five-word shingles, as hashes; a shorter text is one shingle."""
    if not len(words):
        return words.astype(np.uint64)
    words = words.astype(np.uint64)
    n = max(1, len(words) - SHINGLE + 1)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(PLACES[:len(words)]):
        total += (words[i:i + n] ^ (words[i:i + n] >> np.uint64(29))) * factor
    return np.unique(total ^ (total >> np.uint64(32)))


def min_hashes(found: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, 2**64 - 1, np.uint64)
    for at in range(0, len(found), SHINGLES_AT_ONCE):
        part = found[at:at + SHINGLES_AT_ONCE]
        np.minimum(least, (FACTORS[:, None] * part + SHIFTS[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """For each comparison step, the matches below which a pair is dropped.

    With a uniform prior, the chance that the similarity is at least t after m matches in n
    values is that of at most m successes in n + 1 trials of chance t.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        likely, m = 0.0, -1
        while likely < tolerance:
            m += 1
            likely += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("words")
        values, ends = words.values.to_numpy(zero_copy_only=False), words.offsets.to_numpy()
        same, minima = [], []
        for start, end in zip(ends[:-1], ends[1:], strict=True):
            found = shingles(values[start:end])
            same.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            minima.append(min_hashes(found).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("document"), pa.array(same, pa.binary()), pa.array(minima, pa.binary())],
            ["key", "document", "same", "minima"])


def _groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[tuple, list[list]]]:
    """Rows that follow one another with equal ``columns[:2]``, as lists per further column."""
    at, rows = None, []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() if c != "words" else _arrays(batch.column(c))
                         for c in columns), strict=True):
            if row[:2] != at:
                if rows:
                    yield at, [list(c) for c in zip(*rows, strict=True)]
                at, rows = row[:2], []
            rows.append(row[2:])
    if rows:
        yield at, [list(c) for c in zip(*rows, strict=True)]


def _arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[start:end].copy() for start, end in zip(ends[:-1], ends[1:], strict=True))


def spanning_links(minima: np.ndarray, needed: list[int]) -> Iterator[tuple[int, int]]:
    """Links that connect all rows which some chain of surviving pairs connects.

    Each row is compared with the rows not reached yet, so a group of near-copies costs one
    pass, not one comparison per pair.
    """
    waiting = np.arange(len(minima))
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            row = reached.pop()
            alive, matches = waiting, np.zeros(len(waiting), int)
            for step, least in enumerate(needed):
                part = slice(step * STEP, (step + 1) * STEP)
                matches = matches + (minima[alive, part] == minima[row, part]).sum(axis=1)
                kept = matches >= least
                alive, matches = alive[kept], matches[kept]
            yield from ((row, other) for other in alive)
            reached.extend(alive)
            waiting = np.setdiff1d(waiting, alive, assume_unique=True)


def _candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    needed, out = least_matches(), []
    for _, (same, minima) in _groups(batches, ["band", "tiles", "same", "minima"]):
        table = np.frombuffer(b"".join(minima), np.uint32).reshape(len(minima), HASHES)
        out += [(same[a], same[b]) for a, b in spanning_links(table, needed)]
        if len(out) > 10_000:
            yield _link_batch(out)
            out = []
    if out:
        yield _link_batch(out)


def _link_batch(links: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*links, strict=True)], ["a", "b"])


def similar_pairs(sets: list[np.ndarray], threshold: float = THRESHOLD) -> np.ndarray:
    """Which of the shingle sets are similar, as a square of booleans without the diagonal."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[place] > 1
    place, owner = np.unique(place[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, SHINGLES_AT_ONCE):
        start, end = np.searchsorted(place, [first, first + SHINGLES_AT_ONCE])
        has = np.zeros((len(sets), min(SHINGLES_AT_ONCE, int(place[end - 1]) - first + 1)), np.float32)
        has[owner[start:end], place[start:end] - first] = 1
        common += has @ has.T
    similar = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-4
    np.fill_diagonal(similar, False)
    return similar


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text of a tile: how many texts and documents are similar, and the smallest text
    reached by links within the tile."""
    for (_, tiles), (same, tile, copies, words) in _groups(
            batches, ["block", "tiles", "same", "tile", "copies", "words"]):
        _, once = np.unique(np.array([s.hex() for s in same]), return_index=True)
        same, tile, copies = ([c[i] for i in once] for c in (same, tile, copies))
        similar = similar_pairs([shingles(words[i]) for i in once])
        low, high = tiles // TILES_LIMIT, tiles % TILES_LIMIT
        if low != high:
            of = np.array(tile)
            similar &= of[:, None] != of[None, :]
        first = np.arange(len(same))
        while True:
            lowest = np.minimum(first, np.where(similar, first[None, :], len(same)).min(axis=1))
            lowest = lowest[lowest]
            if (lowest == first).all():
                break
            first = lowest
        yield pa.RecordBatch.from_arrays(
            [pa.array(same, pa.binary()), pa.array([same[i] for i in first], pa.binary()),
             pa.array(similar.sum(axis=1), pa.int64()), pa.array(similar @ np.array(copies), pa.int64())],
            ["same", "leader", "texts", "documents"])


def similar_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its class of similar documents and its number of links.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at
    least 0.8; words are compared in lower case.  A class is what links connect.  Returns one row
    per input row: the key, ``text_hash``, ``class_id`` (smallest key in the class), ``class_size``,
    ``n_links`` (other documents linked to this one, copies included), ``n_similar_texts``
    (different texts among them) and ``kept`` (true for one document of each class, that of the
    smallest key).

    Texts of under five words are one shingle.  Null texts and those without words have no links
    and are classes of their own.  Rows without a key get the class of their text; if no row of it
    has a key, the class is null.  Repeated rows link to each other and are kept together.  An empty table gives no rows.

    Bands of four values miss a pair at the threshold once in 20 million, and pruning one in
    10,000 at most; closer pairs less.
    """
    keyed = stored(df.select(F.col(key).alias("key"), document_id(F.col(key), F.col(text)).alias("document"),
                             word_hashes(F.col(text)).alias("words"))
                   .mapInArrow(_summaries, f"key {dict(df.dtypes)[key]}, document string, same binary, minima binary"),
                   "text_summaries")
    texts = stored(keyed.where("same is not null").groupBy("same").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(F.isnull("key").alias("keyless"), "key", "document")).alias("first"), F.first("minima").alias("minima")), "distinct_texts")

    bands = texts.select("same", F.explode(F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)), lambda i: F.xxhash64(
        i, F.substring("minima", i * 4 * BAND + 1, F.lit(4 * BAND))))).alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = bands.join(shared, "band").join(texts.select("same", "minima"), "same")
    candidates = in_tiles(members, "band", "same", F.col("members"), TILE).select("band", "tiles", "same", "minima").mapInArrow(
        _candidate_links, "a binary, b binary")
    near = connected(candidates)

    blocks = near.unionByName(near.select(F.col("root").alias("node"), "root").distinct())
    sizes = blocks.groupBy(F.col("root").alias("block")).agg(F.count(F.lit(1)).alias("members"))
    wanted = blocks.join(sizes, F.col("root") == F.col("block")).join(
        texts.select("same", "copies", F.col("first.document").alias("example")), F.col("node") == F.col("same")).select(
        "block", "members", "same", "copies", "example")
    examples = df.select(document_id(F.col(key), F.col(text)).alias("example"), F.col(text).alias("_text")).join(
        wanted, "example")
    verified = stored(in_tiles(examples, "block", "same", F.col("members"), TILE).select(
        "block", "tiles", "same", "tile", "copies", word_hashes(F.col("_text")).alias("words")).mapInArrow(
        _verified, "same binary, leader binary, texts long, documents long"), "verified_links")

    classes = connected(verified.select(F.col("same").alias("a"), F.col("leader").alias("b")))
    links = verified.groupBy(F.col("same").alias("linked")).agg(
        F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
    members = (texts.select("same", "copies", "first").join(classes, F.col("same") == F.col("node"), "left")
               .join(links, F.col("same") == F.col("linked"), "left")
               .withColumn("root", F.coalesce("root", "same")))
    totals = members.groupBy(F.col("root").alias("class")).agg(
        F.min("first").alias("class_first"), F.sum("copies").alias("class_size"))
    found = members.join(totals, F.col("root") == F.col("class")).select(
        F.col("same").alias("_same"), "class_first", "class_size",
        (F.coalesce("documents", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("texts", F.lit(0).cast("long")).alias("n_similar_texts"))
    zero, alone = F.lit(0).cast("long"), F.col("same").isNull()
    return keyed.join(found, F.col("same") == F.col("_same"), "left").select(
        F.col("key").alias(key), "document",
        F.when(alone, F.col("key")).otherwise(F.col("class_first.key")).alias("class_id"),
        F.coalesce("class_size", F.lit(1).cast("long")).alias("class_size"),
        F.coalesce("n_links", zero).alias("n_links"), F.coalesce("n_similar_texts", zero).alias("n_similar_texts"),
        (alone | (F.col("document") == F.col("class_first.document"))).alias("kept"))


def keep_one_of_each(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one document of each class of similar documents; columns are unchanged.

    Rows that repeat both key and text are one document and stay once.
    """
    kept = similar_documents(df, key, text).where("kept").select(F.col("document").alias("_document")).distinct()
    row = df.select(F.struct("*").alias("_row"), document_id(F.col(key), F.col(text)).alias("_document"))
    once = row.join(kept, "_document", "left_semi").withColumn(
        "_turn", F.row_number().over(Window.partitionBy("_document").orderBy(F.lit(0))))
    return once.where("_turn = 1").select("_row.*")
