"""Type-2 history: validity ranges of a tracked attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .core import sequence_ids


def scd2_history(df: DataFrame, key: str, ts: str, attr: str) -> DataFrame:
    """Validity ranges of ``attr`` per ``key``, ordered by ``ts``.

    Versions with a NULL key or time are dropped; versions sharing a key and time count
    as one holding the greatest value (NULL only when all are NULL).  A range starts at
    the first version and wherever the value differs from the previous version's (NULL
    is a value).  ``valid_to`` is the next range's start, NULL for the current range.

    No step groups rows by key, so one key holding a large share of the history does not
    land in one task: versions are collapsed by a map-side combined aggregate, numbered
    1..N in (key, time) order by range partitioning, and each version meets its
    predecessor (and each range its successor) through an equi-join on those unique
    numbers.
    """
    versions = (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
                .groupBy(key, ts).agg(F.max(attr).alias(attr)))
    numbered = sequence_ids(versions, [key, ts], "_n")
    before = numbered.select((F.col("_n") + 1).alias("_n"), F.col(key).alias("_prev_key"),
                             F.col(attr).alias("_prev_value"))
    paired = numbered.join(before, "_n", "left")
    starts = paired.where(
        F.col("_prev_key").isNull() | (F.col("_prev_key") != F.col(key))
        | ~F.col(attr).eqNullSafe(F.col("_prev_value"))
    ).select(key, ts, attr)
    ranges = sequence_ids(starts, [key, ts], "_m")
    after = ranges.select((F.col("_m") - 1).alias("_m"), F.col(key).alias("_next_key"),
                          F.col(ts).alias("_next_start"))
    bounded = ranges.join(after, "_m", "left")
    valid_to = F.when(F.col("_next_key") == F.col(key), F.col("_next_start"))
    return bounded.select(key, attr, F.col(ts).alias("valid_from"), valid_to.alias("valid_to"),
                          valid_to.isNull().alias("is_current"))
