"""Training corpus from raw documents, in five stages.

Each stage takes the session, the documents that the stage before kept and the folder with the
other tables.  Between stages the documents are written to the shared work folder and read back,
so a failure repeats one stage at most.  All stages but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boostlens.llm.common import read_table
from boostlens.llm.decontamination import drop_leaks
from boostlens.llm.jaccard_join import keep_one_of_each
from boostlens.llm.mixing import mix
from boostlens.llm.queries import MIX_WEIGHTS, SHARDS
from boostlens.llm.sharding import shard_records
from boostlens.llm.toxicity import drop_toxic, fit_severity
from boostlens.session import work_dir
from boostlens.sources.sinks import stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops toxic documents, by a model fitted on the labelled ones among all documents."""
    labelled = read_table(spark, folder, "documents")
    return drop_toxic(docs, fit_severity(labelled, read_table(spark, folder, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of similar documents."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that sources have their target shares of all words."""
    rows = mix(docs.select(F.struct("*").alias("row")), MIX_WEIGHTS, "row.doc_id", "row.text", "row.source")
    return rows.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's shard and its place there."""
    return shard_records(docs, work_dir(spark, "slot_map"), SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
