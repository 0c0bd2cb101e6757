"""The nightly full rebuild: every model in dependency order, published in one step.

Each stored model is written as Snappy Parquet and read back, and its consumers are built
from the written copy, so shared models are computed once and long lineages are cut.  A
run writes to a folder of its own.  Only when all of it is complete does a marker file
make it the current one, so readers see the marts of one whole run, and a run that stops
partway is never read.  Earlier runs stay for readers that still use them.  One build
time stamps every ``updated_at`` of a run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..operators.quality import Rule, write_and_count
from ..session import create_file, file_names
from ..sources.sinks import write_table
from .models import BUILD_ORDER, VIEW_MODELS, Models

MARTS = [name for name in BUILD_ORDER if not name.startswith("int_")]

# Written tables each table is built from.
UPSTREAM = {
    "dim_promoter": ["int_boost_artist"],
    "dim_boost_package_events": ["int_boost_artist"],
    "fct_event_impression": ["dim_event_impression", "dim_featured_event"],
    "fct_event_click": ["dim_featured_events_ticket_clicks", "dim_featured_event"],
    "fct_event_daily": ["fct_event_impression", "fct_event_click",
                        "dim_featured_events_rsvps"],
    "fct_boost_event_inventory": ["dim_featured_event", "fct_event_impression"],
    "mart_featured_event_performance": ["dim_featured_event", "fct_event_daily"],
}


def with_upstream(names) -> set[str]:
    """The given tables and every written table they are built from."""
    todo, seen = list(names), set()
    while todo:
        name = todo.pop()
        if name not in seen:
            seen.add(name)
            todo.extend(UPSTREAM.get(name, []))
    return seen


def build_levels(names) -> list[list[str]]:
    """``names`` grouped into levels: each table after every table it is built from."""
    level: dict[str, int] = {}
    for name in BUILD_ORDER:
        if name in names:
            ups = [level[u] for u in UPSTREAM.get(name, []) if u in level]
            level[name] = 1 + max(ups, default=-1)
    return [[n for n in BUILD_ORDER if level.get(n) == k]
            for k in range(1 + max(level.values(), default=-1))]


def build_marts(spark: SparkSession, models: Models, out_dir: str,
                names=None, parallelism: int = 4, rules: Sequence[Rule] = (),
                failures: dict[Rule, int] | None = None) -> dict[str, DataFrame]:
    """Writes the tables of ``BUILD_ORDER`` (or only ``names`` and what they are built
    from) under ``out_dir`` and returns them re-read.

    Tables of one dependency level are written concurrently from ``parallelism`` driver
    threads, so small stages of one table do not leave the cluster idle.  Row-wise ``rules``
    are counted while their table is written, and ``failures`` receives the counts.
    """
    wanted = with_upstream(names) if names is not None else set(BUILD_ORDER)
    built: dict[str, DataFrame] = {}

    def write(name: str) -> None:
        path = f"{out_dir.rstrip('/')}/{name}"
        found = write_and_count(getattr(models, name), [r for r in rules if r.model == name],
                                lambda df: write_table(df, path))
        if failures is not None:
            failures.update(found)
        built[name] = spark.read.parquet(path)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for level in build_levels(wanted):
            list(pool.map(write, level))
            for name in level:
                models.use(name, built[name])
    return built


def nightly_mart_build(spark: SparkSession, root: str, out_dir: str,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Rebuilds all models from the raw tables in ``root``, publishes them as the current
    marts of ``out_dir`` and returns the flagship mart as written.

    Models that are not stored (staging and the impression union) become session views.
    """
    models = Models(spark, root, as_of=as_of or dt.datetime.now())
    models.publish_views([name for name in VIEW_MODELS if name not in BUILD_ORDER])
    run = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
    out = out_dir.rstrip("/")
    built = build_marts(spark, models, f"{out}/runs/{run}")
    create_file(spark, f"{out}/published/{run}")
    return built["mart_featured_event_performance"]


def latest_marts(spark: SparkSession, out_dir: str) -> str:
    """The folder of the newest published run under ``out_dir``."""
    out = out_dir.rstrip("/")
    runs = file_names(spark, f"{out}/published")
    if not runs:
        raise FileNotFoundError(f"no finished build in {out}")
    return f"{out}/runs/{max(runs)}"


def register_marts(spark: SparkSession, marts: str, schema: str) -> None:
    """Makes the models of a finished run readable as ``schema.<model>`` in the catalog.

    Each becomes a permanent view of the run's files; registering a later run replaces it.
    """
    for name in BUILD_ORDER:
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM parquet.`{marts}/{name}`")
