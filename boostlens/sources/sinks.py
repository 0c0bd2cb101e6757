"""Writing models: temporary views, full replacement, partitioned and incremental loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .catalog import catalog_table


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Exposes a model to SQL in this session without storing it."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replaces a table in full (Snappy Parquet by default).

    ``path`` is a folder, or ``catalog:schema.table`` for a table of the session's catalog.
    """
    writer, table = df.write.mode("overwrite").format(fmt), catalog_table(path)
    if table:
        writer.saveAsTable(table)
    else:
        writer.save(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps, and retries after a lost executor, read the files instead of repeating
    the work.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str],
                      fmt: str = "parquet") -> None:
    """Replaces the folder with ``df`` partitioned by ``cols``.

    Rows are rebalanced on the partition columns first so each task writes few files,
    while adaptive execution splits a partition value that holds a large share of the
    rows; readers that filter on the partition columns list only the matching folders.
    """
    (df.hint("rebalance", *cols).write.mode("overwrite")
     .partitionBy(*cols).format(fmt).save(path))


def write_incremental(df: DataFrame, path: str, date_col: str, start,
                      fmt: str = "parquet") -> None:
    """Loads the rows with ``date_col >= start`` and replaces exactly those date
    partitions of the table at ``path``, leaving older partitions untouched.

    Running the same load twice gives the same table.
    """
    new = df.where(F.col(date_col) >= F.lit(start))
    (new.hint("rebalance", date_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).format(fmt).save(path))
