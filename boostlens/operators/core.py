"""Table operators the models are made of.

Design notes for large inputs:

* ``best_per_key`` keeps one row per key with a grouped struct maximum, combined
  map-side, so a hot key is cut to one row per map task before it is shuffled.
  ``top_per_key`` does the same for orders a struct cannot express, as a window group
  limit on both sides of the shuffle.
* ``sequence_ids`` numbers rows 1..N in a global order without a single-partition
  window: rows are range-partitioned on the sort key plus a tie column (so even a run of
  equal keys spreads over tasks), sorted within partitions, materialised once with a
  reliable checkpoint, and offset by the sizes of the earlier partitions.  Only those
  per-partition sizes, one row per partition, are broadcast.
* ``allocate`` divides by group totals from a hash aggregate joined back, rather than
  a window over the whole group, so a package covering a third of all rows is
  pre-aggregated map-side instead of landing in one task.
* ``join_dimension`` deals the rows of each key out over several groups, so a hot key
  is spread over tasks and Spark may split it further.
* Lookups are joined without hints: Spark broadcasts them while they are known to be small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import int_via_text, strict_cast
from ..session import checkpoint_root

ColumnLike = Column | str

# Groups over which ``join_dimension`` deals the rows of one key.
KEY_GROUPS = 8


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _asc(c: ColumnLike) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


# Filters -----------------------------------------------------------------------------

def live_rows(df: DataFrame, flag: str) -> DataFrame:
    """Soft-delete filter: keeps rows whose flag is false (boolean) or 0 (integer).

    A NULL flag drops the row.
    """
    dtype = df.schema[flag].dataType.typeName()
    test = ~F.col(flag) if dtype == "boolean" else F.col(flag) == 0
    return df.where(test)


def require_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drops rows where any of the key columns is NULL."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


# Projection and labelling ----------------------------------------------------------------

def conform(df: DataFrame, columns: Sequence[tuple[str, ColumnLike, str | None]]) -> DataFrame:
    """One projection that selects, renames and strictly casts.

    ``columns`` holds ``(output name, source column or expression, type or None)``; a
    ``None`` type passes the value through unchanged (nested columns included), and an
    expression such as ``F.lit(None)`` adds a constant or a typed NULL.
    """
    out = []
    for name, source, to in columns:
        c = _col(source)
        out.append((strict_cast(c, to) if to else c).alias(name))
    return df.select(*out)


def normalize_ids(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Casts id columns to int by way of text, so numeric and text ids both work; text
    that is not an integer fails the job."""
    return df.withColumns({c: int_via_text(c) for c in cols})


def classify(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """First-match labelling: the label of the first true condition, else ``default``.

    A NULL condition does not match.
    """
    expr = None
    for condition, label in rules:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(
            condition, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


# Lookups -----------------------------------------------------------------------------

def band_lookup(df: DataFrame, value: ColumnLike, bands: DataFrame, lo: str, hi: str,
                keep: Sequence[str]) -> DataFrame:
    """Left range join to bands whose inclusive ``[lo, hi]`` holds ``value``.

    Overlapping bands would repeat a row; the shipped bands do not overlap.
    """
    b = bands.select(lo, hi, *keep).alias("_band")
    v = _col(value)
    joined = df.join(b, v.between(F.col(f"_band.{lo}"), F.col(f"_band.{hi}")), "left")
    return joined.drop(F.col(f"_band.{lo}"), F.col(f"_band.{hi}"))


def code_lookup(df: DataFrame, code: str, mapping: DataFrame, label: str,
                if_null: str, if_missing: str) -> DataFrame:
    """Labels a code from a lookup, with separate defaults for NULL and unlisted codes."""
    m = mapping.select(F.col(code).alias("_code"), F.col(label).alias("_label"))
    joined = df.join(m, F.col(code) == F.col("_code"), "left")
    labelled = F.when(F.col(code).isNull(), F.lit(if_null)).otherwise(
        F.coalesce(F.col("_label"), F.lit(if_missing)))
    return joined.withColumn(label, labelled).drop("_code", "_label")


def join_dimension(log: DataFrame, dimension: DataFrame, key: str, dimension_key: str,
                   spread: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins a log to a much smaller table on a key that a single value may dominate.

    Log rows are dealt out by their ``spread`` columns, and each group meets its own copy of
    the dimension.  A later grouping by the key then starts from partial aggregates instead
    of the join's partitioning, which also lets adaptive execution split a group that is
    still too large.  All columns of both sides are kept; their names must differ.
    """
    dealt = log.withColumn("_group", F.pmod(F.xxhash64(*spread), F.lit(KEY_GROUPS)).cast("int"))
    copies = dimension.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(KEY_GROUPS - 1))))
    same = (F.col(key) == F.col(dimension_key)) & (F.col("_group") == F.col("_copy"))
    return dealt.join(copies, same, how).drop("_group", "_copy")


# Ranking and numbering -----------------------------------------------------------------

def best_per_key(df: DataFrame, key: str, priority: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """Per key, the whole row that is greatest in ``priority`` order (NULLs lowest).

    A grouped maximum over a struct: partial maxima are taken map-side, so a key holding
    a large share of the rows is reduced to one row per task before the shuffle.  It
    works unchanged on a stream, where the state keeps one row per key.  Equivalent to
    ranking by ``priority`` descending with NULLs last and keeping the first row.
    """
    best = df.groupBy(key).agg(F.max(F.struct(*priority)).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c)
                         for c in columns])


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group in ``order``; later rows are dropped."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def _numbered(df: DataFrame, order: Sequence[ColumnLike], partitions: int | None):
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [_asc(c) for c in order] + [F.col("_seq_tie").asc()]
    spread = (
        df.withColumn("_seq_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_seq_part", F.spark_partition_id())
        .withColumn("_seq_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = spread.groupBy("_seq_part").agg(
        F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_pos").alias("_seq_first"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_seq_part", "_seq_first",
        F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_base"))
    ranked = spread.join(F.broadcast(offsets), "_seq_part").withColumn(
        "_seq_rank", F.col("_seq_base") + F.col("_seq_pos") - F.col("_seq_first") + 1)
    return ranked, sizes


def sequence_ids(df: DataFrame, order: Sequence[ColumnLike], name: str,
                 partitions: int | None = None) -> DataFrame:
    """Adds ``name``: gapless ``long`` numbers 1..N in ``order`` (strings sort ascending,
    NULLs last).  Rows equal on ``order`` take their numbers in any order."""
    ranked, _ = _numbered(df, order, partitions)
    return ranked.withColumn(name, F.col("_seq_rank")).drop(
        "_seq_part", "_seq_pos", "_seq_tie", "_seq_first", "_seq_base", "_seq_rank")


def quantile_buckets(df: DataFrame, order: Sequence[ColumnLike], tiles: int, name: str,
                     partitions: int | None = None) -> DataFrame:
    """Adds ``name``: equal-count tiles 1..``tiles`` in ``order``, as ``ntile`` numbers them.

    With n rows each tile holds n div tiles rows and the first n mod tiles tiles one more.
    """
    ranked, sizes = _numbered(df, order, partitions)
    total = sizes.agg(F.sum("_seq_n")).first()[0] or 0
    q, rem = divmod(total, tiles)
    big = rem * (q + 1)
    r = F.col("_seq_rank")
    tile = F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1)
    if q:
        tile = tile.otherwise(F.floor((r - big - 1) / q) + rem + 1)
    return ranked.withColumn(name, tile.cast("long")).drop(
        "_seq_part", "_seq_pos", "_seq_tie", "_seq_first", "_seq_base", "_seq_rank")


# Allocation --------------------------------------------------------------------------

def allocate(df: DataFrame, group: str, weight: str, amount: ColumnLike,
             share: str, allocated: str) -> DataFrame:
    """Adds ``share`` = weight / group total (NULL when the total is 0 or the weight is
    NULL) and ``allocated`` = amount as double times the share.  Unrounded."""
    totals = df.groupBy(F.col(group).alias("_alloc_group")).agg(
        F.sum(weight).alias("_alloc_total"))
    joined = df.join(totals, F.col(group).eqNullSafe(F.col("_alloc_group")), "left")
    s = F.try_divide(F.col(weight).cast("double"),
                     F.nullif(F.col("_alloc_total"), F.lit(0)).cast("double"))
    return (joined.withColumn(share, s)
            .withColumn(allocated, _col(amount).cast("double") * F.col(share))
            .drop("_alloc_group", "_alloc_total"))


# Set operations and reshaping ----------------------------------------------------------

def stack(frames: Sequence[DataFrame], tag: str | None = None,
          labels: Sequence[str] | None = None) -> DataFrame:
    """Bag union by column name, optionally labelling each row with its input's label."""
    if tag is not None:
        frames = [f.withColumn(tag, F.lit(lbl)) for f, lbl in zip(frames, labels, strict=True)]
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_spine(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Set union of the keys observed in any of the frames."""
    return reduce(lambda a, b: a.unionByName(b), [f.select(*keys) for f in frames]).distinct()


def explode_ids(df: DataFrame, array: str, name: str) -> DataFrame:
    """One row per array element; NULL and empty arrays give no row."""
    return df.withColumn(name, F.explode(F.col(array)))


def bucket_by_thresholds(value: ColumnLike, bounds: Sequence[int], labels: Sequence[str],
                         zero_label: str) -> Column:
    """Label by exclusive upper bounds, with a class for zero; above the last bound
    takes the last label."""
    v = _col(value)
    expr = F.when(v == 0, F.lit(zero_label))
    for bound, label in zip(bounds, labels, strict=False):
        expr = expr.when(v < bound, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def attach_metrics(base: DataFrame, metrics: DataFrame, on: Sequence[tuple[str, str]],
                   fill: Sequence[str]) -> DataFrame:
    """Left-joins per-key aggregates onto ``base`` and zero-fills the ``fill`` columns.

    ``on`` pairs a base column with a metrics column; NULL keys never match.  The
    metrics' key columns are dropped from the result.
    """
    cond = reduce(lambda a, b: a & b, [base[b] == metrics[m] for b, m in on])
    joined = base.join(metrics, cond, "left")
    for _, m in on:
        joined = joined.drop(metrics[m])
    zero = F.lit(0).cast("long")
    return joined.withColumns({c: F.coalesce(F.col(c), zero) for c in fill})


# Aggregation helpers --------------------------------------------------------------------

def count_where(condition: Column) -> Column:
    """Conditional row count as ``long``; a NULL condition is not counted."""
    return F.count_if(condition).cast("long")


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def activity_span(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """First date, last date and number of distinct dates per key."""
    return df.groupBy(*keys).agg(
        F.min(date).alias("first_activity_date"),
        F.max(date).alias("last_activity_date"),
        F.count_distinct(date).alias("active_days"))
