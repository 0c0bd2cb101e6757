"""Benchmark questions in a corpus, also with other numbers, names and units.

Texts are turned into templates, in which numbers, names and units are placeholders.  Windows
of template words are joined by hash with those of the benchmark.  Where windows agree, the
values behind the placeholders must agree too: within one passage, each value of the question
must always be replaced by the same value.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.sinks import stored

WINDOW = 5
MIN_COVERED = 0.8
MIN_PLAIN_WORDS = 2
MAX_BROADCAST_WINDOWS = 1_000_000

# What a word may stand for, in the lowest bits of its number.
NAME, NUMBER, UNIT, GUESS = 1, 2, 3, 4
KIND_BITS = 7

NAME_MARK = "\u0001"
MAX_WORD = 2**31 - 1
INSIDE_SENTENCE = r"(?=\p{Lu})(?<=[\p{L}\p{N},;]\s)"
TOKEN = NAME_MARK + r"?\p{L}[\p{L}\p{M}'’-]*|\p{N}+(?:[.,]\p{N}+)*|[%$€£°]"
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds "
         "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week "
         "weeks month months year years km/h mph percent dollar dollars euro euros cent cents degrees % $ € £ °").split()
# Words that never stand for a name, however they are written.
COMMON_WORDS = ("a about after all also although an and another any are as at because before both but by did do does during "
                "each either every few for from had has have he her here his how i if in into is it its many more most my "
                "neither no not now of on one or our she since so some than that the their then there these they this those "
                "though to two under until was we were what when where which while who whom whose why with without you "
                "your").split()


def template_words(text: Column) -> Column:
    """A text's words as numbers: the hash of the word, with what it may stand for in the lowest bits.

    These are ``NAME``, ``NUMBER`` or ``UNIT``, or none for a word that stands for itself.  A capitalised
    word inside a sentence is a name, unless it is a common word like "How".  At the start of a sentence,
    and of the text, it may be either, so ``GUESS`` is set as well.
    """
    tokens = F.regexp_extract_all(F.regexp_replace(text, INSIDE_SENTENCE, NAME_MARK), F.lit(TOKEN), 0)

    def word(token: Column, at: Column) -> Column:
        code, plain = F.ascii(token), F.lower(token)
        named = code == ord(NAME_MARK)
        digit = code.between(48, 57) | ((code > 127) & token.rlike(r"^\p{N}"))
        capital = code.between(65, 90) | ((at == 0) & (code > 64)) | ((code > 127) & token.rlike(r"^\p{Lu}"))
        unit = F.when(plain.isin(UNITS), UNIT).otherwise(0)
        kind = (F.when(named, F.when(plain.isin([NAME_MARK + w for w in COMMON_WORDS]), 0).otherwise(NAME)).when(digit, NUMBER)
                .when(capital, F.when(plain.isin(COMMON_WORDS), unit).otherwise(unit + GUESS)).otherwise(unit))
        own = F.when(named, F.substring(plain, 2, MAX_WORD)).otherwise(plain)
        return F.xxhash64(own).bitwiseAND(~KIND_BITS).bitwiseOR(kind.cast("long"))

    return F.transform(tokens, word)


def template_windows(df: DataFrame, text: str, short: Sequence[int]) -> DataFrame:
    """Adds a row for every window of each text: ``place``, ``reading``, ``hash``, and its words ``w0`` to ``w4``.

    A window is a run of five template words.  Windows with guesses are read twice: reading 0 without and
    reading 1 with them.  Windows with under two plain words say little as templates, so their own words
    are hashed instead.  Runs of the lengths in ``short`` come as further readings, hashed by their own words.
    """
    runs = df.withColumn("_words", template_words(F.col(text))).select("*", F.posexplode_outer("_words").alias("place", "w0"))
    windows = runs.where(F.col("w0").isNotNull()).select(
        "*", *(F.get("_words", F.col("place") + i).alias(f"w{i}") for i in range(1, WINDOW))).drop("_words")
    words = [F.col(f"w{i}") for i in range(WINDOW)]
    guessed = functools.reduce(Column.bitwiseOR, words).bitwiseAND(GUESS) != 0
    own = [n + 1 for n in short]
    readings = F.when(guessed, F.array(*map(F.lit, [0, 1, *own]))).when(words[-1].isNotNull(), F.array(*map(F.lit, [0, *own])))
    for n in reversed(range(1, WINDOW)):
        readings = readings.when(words[n - 1].isNotNull(), F.array(*(F.lit(r) for r in own if r <= n + 1)).cast("array<int>"))
    read = windows.withColumn("reading", F.explode(readings))

    slots = [slot(w, F.col("reading")) for w in words]
    placeholders = sum(((s != 0).cast("int") for s in slots), F.lit(0))
    plain = [own_word(w) for w in words]
    hashed = F.when(placeholders <= WINDOW - MIN_PLAIN_WORDS, F.xxhash64(
        *(F.when(s != 0, s).otherwise(w) for s, w in zip(slots, plain, strict=True)))).otherwise(F.xxhash64(*plain))
    for n in short:
        hashed = F.when(F.col("reading") == n + 1, F.xxhash64(F.lit(n), *plain[:n])).otherwise(hashed)
    return read.withColumn("hash", hashed)


def own_word(word: Column) -> Column:
    return word.bitwiseAND(~KIND_BITS)


def slot(word: Column, reading: Column) -> Column:
    """The placeholder a word takes in a reading, 0 for none."""
    return F.when((reading == 1) & (word.bitwiseAND(GUESS) != 0), F.lit(NAME).cast("long")).otherwise(word.bitwiseAND(KIND_BITS - GUESS))


def placeholder_values(reading: Column) -> Column:
    """The words behind the placeholders of a window, null for plain words."""
    words = [F.col(f"w{i}") for i in range(WINDOW)]
    return F.array(*(F.when((reading <= 1) & (slot(w, reading) != 0), own_word(w)) for w in words))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item it contains.

    A pair counts if at least 0.8 of the item's windows occur in one stretch of the document, whose length
    differs from the item's by at most a quarter or five words, and whose values are replaced consistently.
    Items of under five words must occur word for word.  Returns one row per pair: the document's key,
    ``text_hash`` (which tells apart documents of equal or null key), the item's key and ``covered``.  Null
    and empty texts match nothing.  Repeated rows give their pair once.  The benchmark is broadcast if it
    has at most a million windows, and joined by shuffle otherwise.
    """
    lengths = list(range(1, WINDOW))
    items = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).alias("_text")).distinct()
    windows = template_windows(items, "_text", lengths).withColumn(
        "length", F.when(F.col("reading") > 1, F.col("reading") - 1).otherwise(WINDOW))
    size = F.max(F.when(F.col("length") == 1, F.col("place") + 1)).over(Window.partitionBy("item", "_text"))
    items = stored(
        windows.withColumn("size", size).where((F.col("length") == WINDOW) | (F.col("length") == F.col("size")))
        .withColumn("item_windows", F.count(F.when(F.col("reading") != 1, 1)).over(Window.partitionBy("item")))
        .select("hash", "item", "item_windows", "length", F.col("place").alias("item_place"), (F.col("reading") == 1).alias("item_guessed"),
                placeholder_values(F.col("reading")).alias("item_values")), "benchmark_windows")
    counts = dict(items.groupBy("length").count().collect())
    if sum(counts.values()) <= MAX_BROADCAST_WINDOWS:
        items = F.broadcast(items)
    searched = docs.select(F.col(key).alias("_key"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("_text"))
    hits = template_windows(searched, "_text", sorted(set(counts) - {WINDOW})).drop("_text").join(items, "hash")
    passage = ["_key", "text_hash", "item", "item_windows"]
    # A guessed name may turn out to be replaced inconsistently; the sure windows also count without it.
    with_guesses = F.when((F.col("reading") == 1) | F.col("item_guessed"), F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True)))
    found = hits.withColumn("values", placeholder_values(F.col("reading"))).select(
        *passage, "item_place", (F.col("place") - F.col("item_place")).alias("shift"), F.explode(with_guesses).alias("guesses"),
                        F.arrays_zip("item_values", "values").alias("pairs")).groupBy(
        *passage, "guesses", "shift").agg(F.collect_set("item_place").alias("places"), F.collect_set("pairs").alias("pairs"))
    pairs = F.array_distinct(F.filter(F.flatten("pairs"), lambda p: p["item_values"].isNotNull() & p["values"].isNotNull()))
    consistent = F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["item_values"])))
    # Stretches overlap by half, so shifts that differ by up to ``room`` words share one.
    room = F.greatest(F.lit(WINDOW), F.floor(F.col("item_windows") / 4))
    stretches = F.array(F.floor(F.col("shift") / (2 * room)) * 2, F.floor((F.col("shift") + room) / (2 * room)) * 2 + 1)
    covered = F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("item_windows")
    return (found.where(consistent).withColumn("stretch", F.explode(stretches)).groupBy(*passage, "stretch").agg(covered.alias("covered"))
            .where(F.col("covered") >= MIN_COVERED).groupBy(*passage).agg(F.max("covered").alias("covered"))
            .select(F.col("_key").alias(key), "text_hash", F.col("item").alias(item_key), "covered"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; columns are unchanged."""
    leaks = find_leaks(docs, benchmark, key, text).select(
        F.col(key).alias("_leak_key"), F.col("text_hash").alias("_leak_hash")).distinct()
    return docs.join(leaks, F.col(key).eqNullSafe(F.col("_leak_key"))
                     & (F.xxhash64(F.col(text)) == F.col("_leak_hash")), "left_anti")
