"""Operators that look back in a global order, with keys of any size spread over tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stored


def carry_last(df: DataFrame, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the last non-NULL ``value`` up to and including each row, in ``order`` (NULLs first).

    Rows are dealt out in blocks of one global order, so a key with very many rows fills several
    blocks.  Each block looks back on its own; what it starts with comes from the blocks before it,
    of which only one row each is needed.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(df.withColumn(name, value).repartitionByRange(n, *order).withColumn("_block", F.spark_partition_id()),
                    "ordered_rows")
    up_to_here = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ends = blocks.where(F.col(name).isNotNull()).groupBy("_block").agg(F.max_by(name, F.struct(*order)).alias("_end"))
    blocks_before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.select("_block").distinct().join(ends, "_block", "left")
              .select("_block", F.last("_end", ignorenulls=True).over(blocks_before).alias("_start")))
    return (blocks.withColumn(name, F.last(name, ignorenulls=True).over(up_to_here)).join(F.broadcast(starts), "_block")
            .withColumn(name, F.coalesce(name, "_start")).drop("_block", "_start"))


def merge_ranges(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Overlapping ranges of each key joined into disjoint ones; both ends belong to a range.

    Ranges with a NULL end or that end before they start are left out.
    """
    valid = df.where(F.col(start) <= F.col(end)).select(*keys, start, end).distinct()
    in_order = Window.partitionBy(*keys).orderBy(start, end)
    earlier = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = valid.withColumn("_new", F.when(F.col(start) <= earlier, 0).otherwise(1))
    numbered = opened.withColumn("_range", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_range").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_range")
