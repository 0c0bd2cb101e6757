"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import stored

TILES_LIMIT = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_order_blocks(df: DataFrame, order: Sequence[Column], block: str) -> DataFrame:
    """``df`` with ``block``: every row of a block sorts before the rows of later blocks.

    Rows are range-partitioned on ``order``, so columns that tell rows apart let a run of
    equal leading values spread over several blocks.  The blocks are stored, since range
    bounds come from a sample and a recomputed block could differ.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.repartitionByRange(n, *order).withColumn(block, F.spark_partition_id()),
                  "ordered_blocks")


def by_block(df: DataFrame, block: str) -> DataFrame:
    """One partition per block, for window functions that run within blocks."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(n, F.col(block))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` refers to it.

    Spark merges neighbouring projections, and would otherwise repeat ``value`` for every
    element of a higher-order function in ``body``.
    """
    return F.transform(F.array(value), body)[0]


def document_id(key: Column, text: Column) -> Column:
    """Tells documents apart by key and text, also where keys are null or repeated."""
    return F.concat_ws(":", key.cast("string"), F.xxhash64(text).cast("string"))


def in_tiles(df: DataFrame, group: str, member: str, members: Column, tile_rows: int) -> DataFrame:
    """Deals groups out in tiles of bounded size, so that every two members meet in some tile.

    A group of up to ``tile_rows`` ``members`` is one tile.  In larger ones each member is sent to as
    many tiles as the group has parts.  Adds ``tile`` (the row's own part) and ``tiles`` (the pair
    of parts, as ``low * TILES_LIMIT + high``), and sorts partitions by group and ``tiles``.
    """
    dealt = df.withColumn("_parts", F.greatest(F.lit(1), F.ceil(members / tile_rows))).withColumn(
        "tile", F.pmod(F.xxhash64(member), "_parts")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    return (dealt.withColumn("tiles", F.least("tile", "_other") * TILES_LIMIT + F.greatest("tile", "_other"))
            .drop("_parts", "_other").repartition(group, "tiles").sortWithinPartitions(group, "tiles"))
