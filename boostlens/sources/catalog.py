"""Names of catalog tables where a folder is expected otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

CATALOG_PREFIX = "catalog:"


def catalog_table(location: str) -> str | None:
    """The table or schema that ``catalog:...`` names, or None for a path."""
    return location.removeprefix(CATALOG_PREFIX) if location.startswith(CATALOG_PREFIX) else None


def register_sources(spark: SparkSession, root: str, schema: str, names: Sequence[str]) -> str:
    """Makes raw tables of a folder readable as ``schema.<name>``; returns the location to read them by."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM parquet.`{root.rstrip('/')}/{name}.parquet`")
    return f"{CATALOG_PREFIX}{schema}"
