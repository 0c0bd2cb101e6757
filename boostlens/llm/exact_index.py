"""Exact duplicates through an extendible-hash index on shared files.

A directory maps the leading bits of a text's hash to a bucket.  A bucket that would hold
too many texts is split on its next bit, which doubles the directory when needed.  Each
bucket is one key range with one owner task, which chains texts of equal hash, compares
their bytes and writes the bucket's entries to shared files.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENTRY_SCHEMA = "bucket int, hash long, chain int, text_sha256 string, keep_id long, copies long"


def split_directory(load: Mapping[int, int], capacity: int, max_depth: int) -> list[int]:
    """The bucket number of every directory cell.

    ``load`` counts texts by their ``max_depth`` leading hash bits.  The directory has a
    power of two of cells; cells that share a bucket are neighbours.  Buckets of texts
    that agree on all ``max_depth`` bits stay whole, however many they hold.
    """
    total = [0]
    for prefix in range(1 << max_depth):
        total.append(total[-1] + load.get(prefix, 0))
    directory, depth = [0], 0
    buckets, unchecked = [(0, 0)], [0]
    while unchecked:
        b = unchecked.pop()
        own_depth, prefix = buckets[b]
        width = 1 << (max_depth - own_depth)
        held = total[(prefix + 1) * width] - total[prefix * width]
        if held <= capacity or own_depth == max_depth:
            continue
        if own_depth == depth:
            directory = [cell for cell in directory for _ in range(2)]
            depth += 1
        buckets[b] = (own_depth + 1, 2 * prefix)
        buckets.append((own_depth + 1, 2 * prefix + 1))
        new, cells = len(buckets) - 1, 1 << (depth - own_depth - 1)
        start = (2 * prefix + 1) * cells
        directory[start:start + cells] = [new] * cells
        unchecked += [b, new]
    return directory


def _distinct_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text of a batch, so that a hot text is not sent row by row."""
    for batch in batches:
        if batch.num_rows:
            t = pa.Table.from_batches([batch]).group_by(["bucket", "hash", "text_sha256", "content"]).aggregate(
                [("id", "max"), ("id", "count", pc.CountOptions(mode="all"))])
            yield from t.select(["bucket", "hash", "text_sha256", "content", "id_max", "id_count"]).rename_columns(
                ["bucket", "hash", "text_sha256", "content", "keep_id", "copies"]).combine_chunks().to_batches()


def _own_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of rows sorted by hash: texts of one hash form a chain."""
    names = [f.split()[0] for f in ENTRY_SCHEMA.split(", ")]
    types = [pa.int32(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
    at, chain, out = None, [], []

    def entries():
        return [(*at, i, sha, keep, copies) for i, (_, sha, keep, copies) in enumerate(chain)]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    for batch in batches:
        for bucket, hashed, sha, content, keep, copies in zip(
                *(batch.column(c).to_pylist() for c in
                  ("bucket", "hash", "text_sha256", "content", "keep_id", "copies")), strict=True):
            if (bucket, hashed) != at:
                out += entries()
                at, chain = (bucket, hashed), []
            for link in chain:
                if link[0] == content:
                    link[2] = max((x for x in (link[2], keep) if x is not None), default=None)
                    link[3] += copies
                    break
            else:
                chain.append([content, sha, keep, copies])
        if out:
            yield batch_of(out)
            out = []
    if chain:
        yield batch_of(entries())


def with_text_keys(df: DataFrame, text: str) -> DataFrame:
    """Adds ``_content`` (the text with A-Z lower-cased, null as empty), its 64-bit hash
    and its SHA-256."""
    content = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return df.withColumn("_content", content).withColumns(
        {"_hash": F.xxhash64("_content"), "_sha": F.sha2(F.col("_content"), 256)})


def build_index(df: DataFrame, key: str, text: str, capacity: int = 8192,
                max_depth: int = 14) -> DataFrame:
    """The index entries of all texts, written to shared files.

    Each entry is one distinct text: its bucket, hash, place in the chain of texts with that
    hash, SHA-256, largest key and number of rows.  Split decisions need one count for each
    hash prefix, at most ``2 ** max_depth`` rows on the driver; a bucket still above
    ``capacity`` at that depth is sorted on disk by its owner like any other.
    """
    keyed = with_text_keys(df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("_text")), "_text")
    prefix = F.shiftrightunsigned("_hash", 64 - max_depth)
    load = {int(r[0]): r[1] for r in keyed.select("_hash").distinct().groupBy(prefix).count().collect()}
    directory = split_directory(load, capacity, max_depth)
    depth = len(directory).bit_length() - 1
    cells = df.sparkSession.createDataFrame(list(enumerate(directory)), "cell long, bucket int")
    cell = F.shiftrightunsigned("_hash", 64 - depth) if depth else F.lit(0)
    rows = (keyed.withColumn("cell", cell.cast("long")).join(F.broadcast(cells), "cell")
            .select("bucket", F.col("_hash").alias("hash"), F.col("_sha").alias("text_sha256"),
                    F.col("_content").alias("content"), "id"))
    local = rows.mapInArrow(
        _distinct_in_batch,
        "bucket int, hash long, text_sha256 string, content string, keep_id long, copies long")
    owned = local.repartitionById(max(directory) + 1, F.col("bucket")).sortWithinPartitions("bucket", "hash")
    return stored(owned.mapInArrow(_own_bucket, ENTRY_SCHEMA), "text_index")


def mark_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``df`` looked up in the index of all its texts.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  Returns one
    row per input row: the key, ``keep_id`` (largest key among equal texts), ``group_size``,
    ``kept`` and ``text_sha256``.  Rows that repeat the winning key are the same record and
    are all kept; a row without a key is kept only if no equal text has one.  An empty table
    gives no rows.
    """
    entries = build_index(df, key, text)
    keyed = with_text_keys(df.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text")
    found = keyed.join(entries, (F.col("_hash") == F.col("hash")) & (F.col("_sha") == F.col("text_sha256")))
    return found.select(
        F.col("_key").alias(key), "keep_id", F.col("copies").alias("group_size"),
        F.col("_key").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
