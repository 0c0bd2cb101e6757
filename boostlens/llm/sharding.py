"""Shards of near-equal size through fixed virtual slots.

Records are hashed into thousands of slots that never change.  What changes is a small
map from slots to shards: it is planned from the bytes in each slot, stored under a
version number, and edited when data or shard counts change, so that rebalancing moves a
few slots instead of every record.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOTS = 4096
RECORD_OVERHEAD = 8
MAP_SCHEMA = "virtual_slot int, shard int, first_position long, rows long, bytes long"


def with_slots(df: DataFrame, key: str, text: str, slots: int = SLOTS) -> DataFrame:
    """Adds ``size``, ``text_crc32`` and ``virtual_slot``.

    ``size`` is the text's UTF-8 bytes plus 8.  A null text has no bytes and the checksum
    of the empty text.  Rows without a key are hashed by their text's checksum, so that
    they spread over the slots.
    """
    content = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    crc = F.crc32(content)
    slot = F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), crc.cast("string"))),
                  F.lit(slots)).cast("int")
    return df.withColumns({"size": F.octet_length(content).cast("long") + RECORD_OVERHEAD,
                           "text_crc32": crc, "virtual_slot": slot})


def plan_map(sizes: Mapping[int, int], shards: int, slots: int = SLOTS,
             previous: Mapping[int, int] | None = None, tolerance: float = 0.01) -> dict[int, int]:
    """The shard of every slot, near-equal in bytes.

    Without a ``previous`` map, the largest slot left goes to the lightest shard each
    time.  With one, slots stay where they are, except those of shards that no longer
    exist and those moved to bring the heaviest and lightest shard within ``tolerance`` of
    the mean load.
    """
    placed = {s: shard for s, shard in (previous or {}).items() if shard < shards}
    load = [0] * shards
    for s, shard in placed.items():
        load[shard] += sizes.get(s, 0)
    lightest = [(b, shard) for shard, b in enumerate(load)]
    heapq.heapify(lightest)
    for s in sorted(set(range(slots)) - set(placed), key=lambda s: (-sizes.get(s, 0), s)):
        b, shard = heapq.heappop(lightest)
        placed[s] = shard
        load[shard] = b + sizes.get(s, 0)
        heapq.heappush(lightest, (load[shard], shard))
    while previous:
        high, low = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[high] - load[low]
        if gap * shards <= tolerance * sum(load):
            break
        fitting = [s for s, shard in placed.items() if shard == high and 0 < 2 * sizes.get(s, 0) <= gap]
        if not fitting:
            break
        moved = max(fitting, key=lambda s: (sizes[s], -s))
        placed[moved] = low
        load[high] -= sizes[moved]
        load[low] += sizes[moved]
    return placed


def save_map(spark: SparkSession, folder: str, version: int, placed: Mapping[int, int],
             contents: Sequence[tuple[int, int, int]]) -> DataFrame:
    """Stores one version of the map with each slot's rows, bytes and first position.

    ``contents`` lists (slot, rows, bytes).  Existing versions are never overwritten.
    """
    known = {s: (n, b) for s, n, b in contents}
    rows, position = [], {}
    for s, shard in sorted(placed.items()):
        n, b = known.get(s, (0, 0))
        rows.append((s, shard, position.get(shard, 0), n, b))
        position[shard] = position.get(shard, 0) + n
    path = f"{folder}/version={version:06d}"
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(path)
    return load_map(spark, folder, version)


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version:06d}")


def shard_records(df: DataFrame, map_folder: str, shards: int, key: str = "doc_id",
                  text: str = "text", version: int = 1, slots: int = SLOTS) -> DataFrame:
    """Adds each row's shard and place, and stores the slot map as ``version``.

    If the folder holds the version before, that map is edited; otherwise a new one is
    planned.  New columns: ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` (from 0)
    and ``slot``, the row's place in its shard (0, 1, 2, ... without gaps).  Columns of the
    same names in ``df`` are replaced.  Null texts count as empty.  Repeated rows share a
    virtual slot and each take a place.  An empty table gives no rows and a map of empty slots.

    Only the totals per virtual slot reach the driver, and only the map is broadcast; both
    have ``slots`` rows whatever the size of the data.
    """
    spark = df.sparkSession
    slotted = with_slots(df, key, text, slots)
    contents = [tuple(r) for r in slotted.groupBy("virtual_slot").agg(
        F.count(F.lit(1)), F.sum("size")).collect()]
    before = None
    if version > 1:
        before = {r.virtual_slot: r.shard for r in load_map(spark, map_folder, version - 1).collect()}
    placed = plan_map({s: b for s, _, b in contents}, shards, slots, before)
    stored_map = save_map(spark, map_folder, version, placed, contents).select(
        F.col("virtual_slot").alias("_map_slot"), F.col("shard").alias("_map_shard"),
        F.col("first_position").alias("_map_first"))
    place = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy(F.col(key), "text_crc32", "size"))
    return (slotted.withColumn("_place", place - 1)
            .join(F.broadcast(stored_map), F.col("virtual_slot") == F.col("_map_slot"))
            .withColumn("shard", F.col("_map_shard"))
            .withColumn("slot", F.col("_map_first") + F.col("_place"))
            .drop("_map_slot", "_map_shard", "_map_first", "_place"))
