"""Ready-made corpus jobs over the tables of one folder.

Each takes the session and the folder with ``documents``, ``pages``, ``benchmark`` and
``labels``, applies one operator to a whole table and returns what it decided.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .common import read_table
from .decontamination import find_leaks
from .exact_index import mark_duplicates
from .fill_in_middle import fill_in_middle, restore_documents
from .jaccard_join import similar_documents
from .mixing import mix
from .pseudonyms import pseudonymise
from .repeated_text import summarise_repeats
from .repeated_windows import drop_repeated_windows
from .sharding import shard_records
from .site_tree import extract_main_text
from .toxicity import fit_severity, score_severity
from .url_rules import judge_urls

SHARDS = 24
MIX_WEIGHTS = (5, 2, 1)
PSEUDONYM_SECRET_CONF = "spark.boostlens.pseudonymSecret"
# Host, start of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without bytes in repeated 200-byte strings."""
    return summarise_repeats(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 24 shards of near-equal size."""
    placed = shard_records(read_table(spark, folder, "documents"), work_dir(spark, "slot_map"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    docs = read_table(spark, folder, "documents")
    model = fit_severity(docs, read_table(spark, folder, "labels"))
    return score_severity(docs, model).select("doc_id", "severity", "toxic_chance", "toxic")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers, names or units."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms of the same format.

    The secret comes from ``spark.boostlens.pseudonymSecret``.  Without it each run draws a secret of its
    own and forgets it: values stay linked within the run, but not with other runs, and nobody can undo them.
    """
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, None) or secrets.token_hex(32)
    return pseudonymise(read_table(spark, folder, "documents"), secret).select("doc_id", "text", "replaced")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all equal texts."""
    return mark_duplicates(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.sql("VALUES " + ", ".join(map(str, URL_RULES)) + " AS rules(host, path, verdict)")
    return judge_urls(read_table(spark, folder, "pages"), rules)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of similar documents and its number of links."""
    return similar_documents(read_table(spark, folder, "documents")).drop("document")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with target weights per source takes."""
    mixed = mix(read_table(spark, folder, "documents"), MIX_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 13-word windows that an earlier document has."""
    return drop_repeated_windows(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of that text and of the document restored from it."""
    made = restore_documents(fill_in_middle(read_table(spark, folder, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("restored", 256).alias("restored_sha256"))
