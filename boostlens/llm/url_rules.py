"""Allow and block rules for URLs, applied by a sorted sweep over nested intervals.

A rule names a host and the start of a path, and covers the host's subdomains.  Written as
the reversed host followed by the path (``net.example./en/``), everything a rule covers at
one host level lies in one interval of the key order, and any two such intervals are nested
or apart.  URLs are put into the same order, once per level of their host.  A sweep then
meets every opening and closing rule before the URLs behind it, and the innermost open rule
is the longest that fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import by_block, in_order_blocks

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(_rest(url), r"^([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    found = F.instr(url, "://")
    return F.when(found > 0, F.substring(url, found + 3, F.length(url))).otherwise(F.lit(""))


def _reversed(labels: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("."))


def _sweep_events(rules: DataFrame) -> DataFrame:
    """Two events for each rule: at its opening it is the innermost open rule; at its closing
    the next enclosing rule is, found among the prefixes of its key."""
    keyed = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
             .where("host is not null and path is not null and verdict is not null")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(F.concat(_reversed(F.split("host", r"\.")), "path").alias("rule_key"),
                     F.struct(F.length(F.concat("host", "path")).alias("length"),
                              F.concat("host", "path").alias("rule"), "verdict").alias("top")))
    prefixes = keyed.select(
        F.col("rule_key").alias("inner_key"),
        F.explode(F.expr("transform(sequence(1, length(rule_key)), n -> left(rule_key, n - 1))")).alias("rule_key"))
    enclosing = prefixes.join(keyed, "rule_key").groupBy("inner_key").agg(F.max("top").alias("outer"))
    nested = keyed.join(enclosing, keyed["rule_key"] == enclosing["inner_key"], "left")
    no_rule = F.struct(F.lit(-1).alias("length"), F.lit(None).cast("string").alias("rule"),
                       F.lit(None).cast("string").alias("verdict"))
    key = F.encode("rule_key", "UTF-8")
    return nested.select(key.alias("sweep_key"), F.col("top").alias("open_rule")).unionByName(
        nested.select(F.concat(key, F.unhex(F.lit("FF"))).alias("sweep_key"),
                      F.coalesce("outer", no_rule).alias("open_rule")))


def judge_urls(df: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """The longest fitting rule for every row.

    ``rules`` has ``host``, ``path`` (a prefix; ``/`` for the whole host) and ``verdict``
    (``allow`` or ``block``).  A rule fits its host and all subdomains if the URL's path starts
    with the rule's.  Returns the key, ``host``, ``path``, ``rule`` (host and path, null if none
    fits) and ``verdict`` (``default`` if none fits).  A rule listed with both verdicts blocks.
    Null URLs and those without ``://`` have an empty host and path.  Repeated rows are returned
    as often as they occur; an empty table gives no rows.

    A hot host spreads over several blocks of the sweep.  Each block starts from the rule left
    open by the blocks before it; only that, one row per block, is broadcast.
    """
    urls = (df.select(F.col(key).alias("_key"), host_of(F.col(url)).alias("host"),
                      path_of(F.col(url)).alias("path"))
            .groupBy("_key", "host", "path").agg(F.count(F.lit(1)).alias("copies")))
    levels = urls.withColumn("labels", F.split("host", r"\.")).withColumn(
        "level", F.explode(F.sequence(F.lit(1), F.size("labels"))))
    ending = F.slice("labels", -F.col("level"), F.col("level"))
    probes = levels.select(
        F.encode(F.concat(_reversed(ending), "path"), "UTF-8").alias("sweep_key"),
        "_key", "host", "path", "copies")
    line = _sweep_events(rules).unionByName(probes, allowMissingColumns=True).withColumn(
        "is_url", F.col("copies").isNotNull())
    order = ["sweep_key", "is_url"]
    blocks = in_order_blocks(line, [*map(F.col, order), F.col("_key"), F.col("host"), F.col("path")], "block")

    left_open = blocks.groupBy("block").agg(
        F.max_by("open_rule", F.when(~F.col("is_url"), F.col("sweep_key"))).alias("at_end"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = left_open.select("block", F.last("at_end", ignorenulls=True).over(before).alias("carried"))
    swept = by_block(blocks, "block").join(F.broadcast(carried), "block").withColumn(
        "innermost", F.coalesce(F.last("open_rule", ignorenulls=True).over(
            Window.partitionBy("block").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)), "carried"))
    best = (swept.where("is_url").groupBy("_key", "host", "path", "copies")
            .agg(F.max("innermost").alias("best")))
    return (best.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(F.col("_key").alias(key), "host", "path", "best.rule",
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
