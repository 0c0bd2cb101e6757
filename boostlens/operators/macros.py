"""Reusable column and table helpers that models may call."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cents_to_dollars(df: DataFrame, cols: Sequence[str], places: int = 2) -> DataFrame:
    """Money columns held in cents, converted to dollars and rounded (halves up)."""
    hundred = F.lit(Decimal("100.0"))
    return df.withColumns({
        c: F.round(F.col(c).cast("decimal(38,4)") / hundred, places).cast(f"decimal(38,{places})")
        for c in cols})


def union_tables(frames: Sequence[DataFrame], exclude: Sequence[str] = ()) -> DataFrame:
    """Bag union of any number of tables by column position, without the named columns."""
    dropped = [f.drop(*[c for c in exclude if c in f.columns]) for f in frames]
    return reduce(DataFrame.union, dropped)
