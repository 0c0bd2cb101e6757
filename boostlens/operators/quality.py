"""Data-quality checks: each returns the violations of a rule over a whole table.

No rows means a pass.  ``measure`` counts the failures of many rules over one table in
a single aggregate pass, so checking a mart scans it once however many rules it has;
the violation rows are materialised only for rules that fail.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import wall_clock

REPORT_SCHEMA = "test string, model string, column_name string, failures bigint, status string"


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value held by more than one row, with its row count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"))


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Each non-NULL value outside the list, with its row count."""
    return (df.where(~F.col(col).isin(list(values))).groupBy(col)
            .agg(F.count(F.lit(1)).alias("rows")))


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is false; a NULL result passes."""
    return df.where(~predicate)


def check_relationships(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Each non-NULL child value without a parent row, with the number of child rows."""
    keys = parent.select(F.col(key).alias("_parent_key"))
    orphans = child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti")
    return orphans.groupBy(col).agg(F.count(F.lit(1)).alias("child_rows"))


@dataclass(frozen=True)
class Rule:
    """One declared test of one column of one model."""

    test: str  # not_null, unique, accepted_values or expression
    model: str
    column: str
    values: tuple = ()
    predicate: str | None = None  # SQL predicate for expression tests

    def failure_count(self) -> Column:
        c = F.col(self.column)
        if self.test == "not_null":
            return F.count_if(c.isNull())
        if self.test == "accepted_values":
            return F.count_distinct(F.when(~c.isin(list(self.values)), c))
        if self.test == "expression":
            return F.count_if(~F.expr(self.predicate))
        raise ValueError(self.test)

    def violations(self, df: DataFrame) -> DataFrame:
        if self.test == "not_null":
            return check_not_null(df, self.column)
        if self.test == "unique":
            return check_unique(df, self.column)
        if self.test == "accepted_values":
            return check_accepted_values(df, self.column, self.values)
        return check_expression(df, F.expr(self.predicate))

    @property
    def slug(self) -> str:
        return f"{self.test}__{self.model}__{self.column}"


def write_and_count(df: DataFrame, rules: Sequence[Rule], write: Callable[[DataFrame], None]) -> dict[Rule, int]:
    """Writes a table and counts the failures of its row-wise rules in the same pass.

    Covers not-null and expression rules, which judge each row by itself; the others are left out and
    need a pass of their own.  ``write`` must run one action on the frame it is given.
    """
    counted = [r for r in rules if r.test in ("not_null", "expression")]
    if not counted:
        write(df)
        return {}
    seen = Observation()
    write(df.observe(seen, *[r.failure_count().alias(f"_{i}") for i, r in enumerate(counted)]))
    return {r: int(seen.get[f"_{i}"] or 0) for i, r in enumerate(counted)}


def measure(rules: Sequence[Rule], tables: dict[str, DataFrame], parallelism: int = 4,
            known: Mapping[Rule, int] | None = None) -> list[tuple[Rule, int]]:
    """Failure counts of all rules: one aggregate pass per model for row-wise rules and
    one grouped pass per uniqueness rule, run concurrently from driver threads.  Only
    the counts reach the driver.  Rules in ``known`` were counted before and cost no pass."""
    counts = dict(known or {})
    by_model: dict[str, list[Rule]] = {}
    todo = [r for r in rules if r not in counts]
    for r in todo:
        if r.test != "unique":
            by_model.setdefault(r.model, []).append(r)

    def unique_count(rule: Rule) -> None:
        counts[rule] = check_unique(tables[rule.model], rule.column).count()

    def model_counts(model: str) -> None:
        model_rules = by_model[model]
        row = tables[model].agg(
            *[r.failure_count().alias(f"_{i}") for i, r in enumerate(model_rules)]).first()
        for i, r in enumerate(model_rules):
            counts[r] = int(row[f"_{i}"] or 0)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        tasks = [pool.submit(unique_count, r) for r in todo if r.test == "unique"]
        tasks += [pool.submit(model_counts, m) for m in by_model]
        for t in tasks:
            t.result()
    return [(r, counts[r]) for r in rules]


def quality_report(spark: SparkSession, rules: Sequence[Rule], tables: dict[str, DataFrame],
                   failures_path: str | None = None, known: Mapping[Rule, int] | None = None) -> DataFrame:
    """Failure count and status per rule; violation rows of failing rules are stored as
    Parquet under ``failures_path/<test>__<model>__<column>``.  ``known`` holds counts
    taken while the tables were written."""
    results = measure(rules, tables, known=known)
    if failures_path:
        failing = [rule for rule, n in results if n]

        def store(rule: Rule) -> None:
            rule.violations(tables[rule.model]).write.mode("overwrite").parquet(
                f"{failures_path.rstrip('/')}/{rule.slug}")

        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(store, failing))
    rows = [(r.test, r.model, r.column, n, "pass" if n == 0 else "fail") for r, n in results]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


class DataQualityError(RuntimeError):
    """Raised by ``assert_quality`` when a declared test fails."""


class DataQualityWarning(UserWarning):
    """Warns that declared tests failed when a report is returned rather than raised."""


def assert_quality(report: DataFrame) -> None:
    """Signals overall failure: raises when any test in the report failed."""
    failed = report.where(F.col("status") == "fail").select("model", "column_name", "test")
    names = [f"{r.test}:{r.model}.{r.column_name}" for r in failed.collect()]
    if names:
        raise DataQualityError("failed data tests: " + ", ".join(names))


def source_freshness(logs: dict[str, Column | tuple[DataFrame, Column]],
                     as_of: dt.datetime, warn_hours: float = 24.0,
                     error_hours: float = 48.0) -> DataFrame:
    """Age of the newest row of each log against ``as_of``, with warn and error levels.

    ``logs`` maps a source name to ``(frame, loaded_at column)``.  A log with no time
    gets NULL age and status ``error``.
    """
    frames = []
    ts = wall_clock(as_of)
    for name, (df, loaded_at) in logs.items():
        frames.append(df.agg(F.max(loaded_at).alias("max_loaded_at"))
                      .select(F.lit(name).alias("source"), "max_loaded_at"))
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), ts) / F.lit(3_600_000_000.0)
    return stacked.select(
        "source", "max_loaded_at", age.alias("age_hours"),
        F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
        .when(age > error_hours, F.lit("error"))
        .when(age > warn_hours, F.lit("warn"))
        .otherwise(F.lit("pass")).alias("status"))


def compare_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Bag difference of two builds with the same columns.

    One row per distinct row whose number of copies differs: ``side`` is ``new_only``
    when the new build holds more copies, ``old_only`` when the old holds more, and
    ``copies`` the difference.  NULLs compare equal.  One grouped pass, with map-side
    partial counts, instead of two ``exceptAll`` shuffles.
    """
    cols = old.columns
    signed = (old.select(*cols, F.lit(-1).cast("long").alias("_sign"))
              .unionByName(new.select(*cols, F.lit(1).cast("long").alias("_sign"))))
    diff = signed.groupBy(*cols).agg(F.sum("_sign").alias("_delta")).where("_delta <> 0")
    return diff.select(
        F.when(F.col("_delta") > 0, F.lit("new_only")).otherwise(F.lit("old_only")).alias("side"),
        *cols, F.abs("_delta").alias("copies"))


def compare_columns(old: DataFrame, new: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """What changed between two builds of a table, column by column, in one join and one pass.

    Rows match on ``keys``, NULLs compare equal, and a key may stand for one row of each build only.
    Each row of the result holds one other column, whether it changed or not: ``equal_rows`` and
    ``changed_rows`` among matched rows.  ``only_old`` and ``only_new`` count keys without a match and
    are the same throughout.
    """
    columns = [c for c in old.columns if c not in keys and c not in ignore]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(k).alias(f"{name}_{i}") for i, k in enumerate(keys)], F.struct(*columns).alias(name))

    same_key = [F.col(f"_old_{i}").eqNullSafe(F.col(f"_new_{i}")) for i in range(len(keys))]
    both = side(old, "_old").join(side(new, "_new"), same_key, "full")
    matched = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    equal = [F.col("_old").getField(c).eqNullSafe(F.col("_new").getField(c)) for c in columns]
    counts = both.agg(F.count_if(matched).alias("_matched"), F.count_if(F.col("_new").isNull()).alias("only_old"),
                      F.count_if(F.col("_old").isNull()).alias("only_new"),
                      *[F.count_if(matched & e).alias(f"_equal_{i}") for i, e in enumerate(equal)])
    rows = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_equal_{i}").alias("equal_rows"),
                                       (F.col("_matched") - F.col(f"_equal_{i}")).alias("changed_rows")) for i, c in enumerate(columns)]))
    return counts.select(rows, "only_old", "only_new")


def orphan_rows(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL value has no parent row."""
    keys = parent.select(F.col(key).alias("_parent_key"))
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti")
