"""Streaming results kept as plain Parquet, one folder per micro-batch.

Each micro-batch carries the new current row of every key it changed and is written as it is, under
its batch id.  A batch that is replayed replaces its own folder, so nothing counts twice.  Readers take
each key's row of the latest batch.  ``compact`` writes those rows to a new table, with which the same
stream can go on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import path_exists

BATCH = "batch"


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def _latest(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    rows = spark.read.schema(StructType(list(schema.fields)).add(BATCH, "long")).parquet(path)
    others = [c for c in schema.names if c not in keys]
    best = rows.groupBy(*keys).agg(F.max(F.struct(BATCH, *others)).alias("_row"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in [*schema.names, BATCH]])


def read_table(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The current rows; none before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _latest(spark, path, schema, keys).drop(BATCH)


def compact(spark: SparkSession, path: str, into: str, schema: StructType, keys: Sequence[str]) -> None:
    """Writes the current rows of ``path`` to the new table ``into``, each under the batch it came with."""
    _latest(spark, path, schema, keys).hint("rebalance", BATCH).write.partitionBy(BATCH).parquet(into)
