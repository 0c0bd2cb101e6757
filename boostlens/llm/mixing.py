"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of copies in the mix.  Among all rates that
meet each source's token target, those closest to one copy each (in relative entropy, with
an upper limit on copies) have the form of an exponential tilt in the document's size.  The
tilt solves a convex dual with one unknown per source, found by Newton steps.  Rates are then
rounded to whole copies.

Documents of one source and size share a rate, so solving and rounding run on counts per
source and size.  A source with n tokens has at most sqrt(2n) different sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.sinks import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
STEPS_PER_PASS, PASSES = 8, 8
ROUNDING_STEPS = 4
MOST_OPEN = 1e-6
ROWS_PER_TASK = 65536

WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


def source_targets(sizes: DataFrame, weights: Sequence[int], limit: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` to ``source, source_size``: each source's share of all tokens.

    Sources take the ``weights`` in turn, in code point order with null last.  No target
    exceeds ``limit`` times its source's size; the excess is shared out again by weight until
    none does.  That makes every target the smaller of its limit and its weight times one
    common level.  With sources sorted by limit per weight, those before some point are at
    their limits, and the level follows from what they leave to the rest.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("most", limit * F.col("source_size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights))) + 1))
    steepness = F.col("most") / F.col("weight")
    rising = Window.orderBy(steepness, F.col("source").asc_nulls_last())
    at_limit = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("source_size").over(rising.rowsBetween(*WHOLE)) - at_limit
    level = left / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", level).withColumn("level", F.max(
        F.when(steepness > F.col("level"), F.col("level"))).over(rising.rowsBetween(*WHOLE)))
    return rows.select("source", "source_size", F.least(
        F.col("most").cast("double"),
        F.coalesce(F.col("weight") * F.col("level"), "most").cast("double")).alias("target"))


def _rate(limit: int) -> Column:
    """Copies of a document under its source's tilt: 1 without tilt, ``limit`` at most."""
    tilted = limit / (1 + (limit - 1) * F.exp(-F.col("tilt") * F.col("relative")))
    return F.when(F.col("target") >= limit * F.col("source_size"), F.lit(float(limit))).otherwise(tilted)


def _newton_step(cells: DataFrame, limit: int) -> DataFrame:
    """One Newton step of every source's dual, or a bisection where it leaves the bracket."""
    source = Window.partitionBy("source")
    rate, tokens = _rate(limit), F.col("docs") * F.col("size")
    sums = cells.withColumns({
        "gap": F.col("target") - F.sum(tokens * rate).over(source),
        "slope": F.sum(tokens * F.col("relative") * rate * (1 - rate / limit)).over(source)})
    sums = sums.withColumns({
        "low": F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("low")),
        "high": F.when(F.col("gap") < 0, F.col("tilt")).otherwise(F.col("high")),
        "next": F.col("tilt") + F.try_divide("gap", "slope")})
    inside = F.col("next").between(F.col("low"), F.col("high"))
    return sums.withColumn("tilt", F.when(F.col("gap") == 0, F.col("tilt")).when(inside, F.col("next"))
                           .otherwise((F.col("low") + F.col("high")) / 2)).drop("slope", "next")


def tilted_rates(cells: DataFrame, limit: int = MAX_COPIES) -> DataFrame:
    """Adds ``rate`` to ``source, size, docs, source_size, target``.

    Raises an error if the rates of a source don't come to its target.
    """
    source = Window.partitionBy("source")
    mean = F.col("source_size") / F.sum("docs").over(source)
    cells = cells.withColumn("relative", F.col("size") / mean)
    widest = 40 / F.min("relative").over(source)
    cells = cells.withColumns({"tilt": F.lit(0.0), "low": -widest, "high": widest})
    for _ in range(PASSES):
        for _ in range(STEPS_PER_PASS):
            cells = _newton_step(cells, limit)
        cells = stored(cells, "mixing_duals")
        open_gap = F.when(F.col("target") < limit * F.col("source_size"), F.abs("gap") / F.col("target"))
        worst = cells.agg(F.max(open_gap)).first()[0] or 0
        if worst < 1e-9:
            break
        cells = cells.drop("gap")
    if worst > MOST_OPEN:
        raise ArithmeticError(f"a source is still {worst:.2g} of its target away from it")
    return cells.withColumn("tilt", F.round("tilt", 9)).withColumn("rate", _rate(limit)).select(
        "source", "size", "docs", "source_size", "target", "rate")


def whole_copies(cells: DataFrame, limit: int = MAX_COPIES) -> DataFrame:
    """Adds ``copies``, the whole number of copies that a cell's documents take together.

    Running totals of the rates are rounded, from the smallest size up, so that rounding
    errors don't add up.  What a source then lacks or has too much is made up by the one
    size that leaves the least over, a few times in turn.
    """
    source = Window.partitionBy("source")
    upto = F.round(F.sum(F.col("docs") * F.col("rate")).over(source.orderBy("size")), 6)
    cells = cells.withColumn("upto", F.floor(upto + 0.5)).withColumn(
        "copies", F.col("upto") - F.lag("upto", 1, 0).over(source.orderBy("size")))
    most = limit * F.col("docs")
    cells = cells.withColumn("copies", F.least(F.greatest("copies", F.lit(0)), most))
    for _ in range(ROUNDING_STEPS):
        cells = cells.withColumn("short", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
        change = F.greatest(-F.col("copies"), F.least(
            most - F.col("copies"), F.round(F.col("short") / F.col("size")).cast("long")))
        cells = cells.withColumn("change", change)
        best = F.min(F.struct(F.abs(F.col("short") - F.col("change") * F.col("size")), "size")).over(source)
        cells = cells.withColumn("best", best["size"]).withColumn(
            "copies", F.col("copies") + F.when(F.col("size") == F.col("best"), F.col("change")).otherwise(0))
    return cells.drop("upto", "short", "change", "best", "rate")


def mix(df: DataFrame, weights: Sequence[int] = (5, 2, 1), key: str = "doc_id", text: str = "text",
        source: str = "source", limit: int = MAX_COPIES) -> DataFrame:
    """Adds each row's number of ``copies`` in a mix as large as the input.

    New columns: ``size`` (words in the text), ``source_size`` (words in its source),
    ``target`` (words the source should have in the mix) and ``copies`` (0 to ``limit``).
    Columns of the same names in ``df`` are replaced.  Null texts have no words.  Texts without
    words stay in once and change no total.  Null sources form one source, sorted last.  Repeated
    rows count each time.  An empty table gives no rows.

    Which documents of a cell get the extra copies depends on a hash of their keys, so reruns
    agree.  Large cells are dealt over several tasks for that.
    """
    sized = df.withColumn("size", F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"))
    counts = stored(sized.groupBy(F.col(source).alias("source"), "size").agg(
        F.count(F.lit(1)).alias("docs")), "mixing_counts")
    targets = source_targets(counts.groupBy("source").agg(
        F.sum(F.col("docs") * F.col("size")).alias("source_size")), weights, limit)
    cells = counts.withColumnRenamed("source", "_source").join(
        targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    worded = whole_copies(tilted_rates(cells.where("size > 0"), limit), limit)
    wordless = cells.where("size = 0").withColumn("copies", F.col("docs"))
    plan = stored(worded.unionByName(wordless), "mixing_plan").select(
        *(F.col(c).alias(f"_mix_{c}") for c in ("source", "size", "docs", "source_size", "target", "copies")))

    tasks = F.ceil(F.col("_mix_docs") / ROWS_PER_TASK)
    by_key = F.xxhash64(F.col(key))
    planned = sized.join(plan, F.col(source).eqNullSafe(F.col("_mix_source")) & (
        F.col("size") == F.col("_mix_size"))).withColumn("_mix_task", F.pmod(by_key, tasks))
    extra = F.col("_mix_copies") % F.col("_mix_docs")
    share = (F.floor(extra * (F.col("_mix_task") + 1) / tasks) - F.floor(extra * F.col("_mix_task") / tasks))
    cell = ["_mix_source", "_mix_size", "_mix_task"]
    turn = F.row_number().over(Window.partitionBy(*cell).orderBy(by_key, F.col(key)))
    copies = F.floor(F.col("_mix_copies") / F.col("_mix_docs")) + (turn <= share).cast("long")
    return (planned.repartition(*cell).withColumn("copies", copies)
            .withColumns({"source_size": F.col("_mix_source_size"), "target": F.col("_mix_target")})
            .drop(*(c for c in plan.columns), "_mix_task"))
