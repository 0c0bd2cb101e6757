"""Severity of toxic language by cumulative-link ordinal regression.

One weight per word is shared by all severity grades; the grades differ only in their
thresholds on the common score.  The model gives the chance that a text exceeds each
threshold, and their sum is the expected severity.

Fitting needs a bounded sample of labelled texts.  Scoring is one column expression, so it
runs where the text is read, without moving it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bind

WORDS = r"\p{L}+"
STEM = 5
SAMPLE_ROWS = 20_000
REJECT_FROM = 0.5
MIN_TEXTS = 3
MIN_CHI_SQUARE = 15


def word_features(text: Column) -> Column:
    """The different words of a text, lower-cased, and the beginnings of long ones, such as
    ``stupi*``, which inflected and compound words share.  None for null."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORDS), 0))
    return bind(words, lambda w: F.concat(w, F.array_distinct(F.transform(
        F.filter(w, lambda word: F.length(word) > STEM), lambda word: F.concat(F.left(word, F.lit(STEM)), F.lit("*"))))))


@dataclass(frozen=True)
class SeverityModel:
    """Word weights and rising thresholds; grade g is likelier once the score passes threshold g."""

    words: tuple[str, ...]
    weights: tuple[float, ...]
    thresholds: tuple[float, ...]

    def score(self, text: Column) -> Column:
        if not self.words:
            return F.lit(0.0)
        known = F.array_intersect(word_features(text), F.array(*map(F.lit, self.words)))
        weight = F.map_from_arrays(F.array(*map(F.lit, self.words)), F.array(*map(F.lit, self.weights)))
        return F.aggregate(known, F.lit(0.0), lambda total, word: total + F.element_at(weight, word))

    def toxic_chance(self, text: Column) -> Column:
        return self.exceeds(self.score(text))[0]

    def exceeds(self, score: Column) -> list[Column]:
        """The chance that the severity is at least 1, 2, ..."""
        return [1 / (1 + F.exp(F.lit(t) - score)) for t in self.thresholds]


NOTHING_TOXIC = SeverityModel((), (), (40.0, 41.0))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: int,
                penalty: float = 1e-6, steps: int = 1500, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a cumulative logit model.

    Text ``rows[i]`` has feature ``columns[i]``.  Grades run from 0 without gaps.  Thresholds
    are a first one plus positive steps, which keeps them in order.  Minimises the mean negative
    log-likelihood plus an L2 penalty on the weights with Adam, from zero, in a fixed order.
    """
    texts, levels = len(grades), int(grades.max())
    share = np.clip([(grades >= k).mean() for k in range(1, levels + 1)], 1e-6, 1 - 1e-6)
    start = -np.log(share / (1 - share))
    at = np.concatenate([np.zeros(features), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, square = np.zeros_like(at), np.zeros_like(at)
    upper, lower = grades > 0, grades < levels
    for step in range(1, steps + 1):
        weights, gaps = at[:features], np.exp(at[features + 1:])
        thresholds = at[features] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[columns], texts)
        above = np.where(upper, 1 / (1 + np.exp(thresholds[np.maximum(grades - 1, 0)] - score)), 1.0)
        beyond = np.where(lower, 1 / (1 + np.exp(thresholds[np.minimum(grades, levels - 1)] - score)), 0.0)
        likely = np.maximum(above - beyond, 1e-12)
        by_upper, by_lower = above * (1 - above) / likely, beyond * (1 - beyond) / likely
        by_score = -(by_upper - by_lower) / texts
        by_threshold = (np.bincount(np.maximum(grades - 1, 0), by_upper * upper, levels)
                        - np.bincount(np.minimum(grades, levels - 1), by_lower * lower, levels)) / texts
        slope = np.concatenate([
            np.bincount(columns, by_score[rows], features) + penalty * weights,
            [by_threshold.sum()], np.cumsum(by_threshold[::-1])[::-1][1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        at -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    return at[:features], at[features] + np.concatenate([[0.0], np.cumsum(np.exp(at[features + 1:]))])


def split_toxic(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, features: int) -> np.ndarray:
    """Grades 0 to 2 from labels that only tell toxic (1) from clean (0).

    Toxic texts with more than the median number of words typical of toxic texts get grade 2.
    """
    rate = [np.bincount(columns, (toxic[rows] == k), features) / max(1, (toxic == k).sum()) for k in (0, 1)]
    typical = rate[1] > 10 * rate[0]
    found = np.bincount(rows, typical[columns], len(toxic))
    severe = (toxic == 1) & (found > np.median(found[toxic == 1]))
    return toxic + severe


def fit_severity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """A severity model from labelled texts.

    ``label`` holds grades from 0 (clean) up.  If it only has 0 and 1, toxic texts are split
    into two grades.  At most ``sample_rows`` labelled texts, chosen by a hash of their keys,
    are used; equal texts count once.  Features are the words whose use differs between clean
    and toxic texts by more than chance.  Without toxic or clean labels, or without such words, the
    model finds nothing toxic.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("grade")).distinct()
              .orderBy(F.xxhash64("_key"), "_key", "grade").limit(sample_rows))
    sample = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
              .select("grade", F.xxhash64("_text").alias("_same"), word_features(F.col("_text")).alias("words"))
              .groupBy("_same").agg(F.max("grade").alias("grade"), F.first("words").alias("words"))).persist()
    texts = dict(sample.groupBy(F.col("grade") > 0).count().collect())
    if len(texts) < 2:
        sample.unpersist()
        return NOTHING_TOXIC
    toxic, clean = F.count_if(F.col("grade") > 0), F.count_if(F.col("grade") <= 0)
    share = F.col("texts") / sum(texts.values())
    chance = share * (1 - share) * (1 / texts[True] + 1 / texts[False])
    words = (sample.select("grade", F.explode("words").alias("word")).groupBy("word")
             .agg(F.count(F.lit(1)).alias("texts"), (toxic / texts[True] - clean / texts[False]).alias("excess"))
             .withColumn("chi_square", F.try_divide(F.col("excess") ** 2, chance))
             .where((F.col("texts") >= MIN_TEXTS) & (F.col("chi_square") >= MIN_CHI_SQUARE))
             .orderBy(F.col("chi_square").desc(), "word"))
    vocabulary = tuple(r.word for r in words.collect())
    if not vocabulary:
        sample.unpersist()
        return NOTHING_TOXIC
    matrix = sample.orderBy("_same").select(
        "grade", F.array_intersect("words", F.array(*map(F.lit, vocabulary))).alias("words")).collect()
    sample.unpersist()
    place = {w: i for i, w in enumerate(vocabulary)}
    grades = np.array([max(0, r.grade) for r in matrix])
    rows = np.repeat(np.arange(len(matrix)), [len(r.words) for r in matrix])
    columns = np.array([place[w] for r in matrix for w in r.words], dtype=int)
    if grades.max() == 1:
        grades = split_toxic(rows, columns, grades, len(vocabulary))
    grades = np.unique(grades, return_inverse=True)[1]
    weights, thresholds = fit_ordinal(rows, columns, grades, len(vocabulary))
    return SeverityModel(vocabulary, tuple(map(float, weights)), tuple(map(float, thresholds)))


def drop_toxic(df: DataFrame, model: SeverityModel, text: str = "text", reject_from: float = REJECT_FROM) -> DataFrame:
    """``df`` without its toxic rows; columns and their order are unchanged."""
    return df.where(model.toxic_chance(F.col(text)) < reject_from)


def score_severity(df: DataFrame, model: SeverityModel, text: str = "text", reject_from: float = REJECT_FROM) -> DataFrame:
    """Adds ``severity`` (expected grade), ``toxic_chance`` and ``toxic``.

    Severity is only as fine as the labels: where they tell no more than toxic from clean, the highest
    grade stands for texts with many telling words, not for a judgement of how bad they are.

    A text is toxic if the chance of any grade above 0 is at least ``reject_from``.  Columns of
    the same names in ``df`` are replaced.  Null and empty texts are scored as texts without known
    words.  An empty table gives no rows.
    """
    scored = df.withColumn("severity", model.score(F.col(text)))
    chances = model.exceeds(F.col("severity"))
    return scored.withColumns({"toxic_chance": chances[0], "severity": sum(chances[1:], chances[0])}).withColumn(
        "toxic", F.col("toxic_chance") >= reject_from)
