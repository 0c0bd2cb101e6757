"""Stretches of text that repeat the same words over and over.

Runs are found with a dictionary of basic factors: for every power of two, each stretch of that many
words has a number, and equal stretches have equal numbers.  The numbers of one length follow from
pairs of numbers of half the length.  Where a stretch occurs again within its own length, and again at
the same distance, that distance is proposed as a period.  The numbers also tell, in as many steps as
there are lengths, how far words at that distance go on being equal in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, in_chunks, split_words

MIN_WORDS, MIN_TIMES = 6, 4
ALONE = -1


class Factors:
    """Numbers of the stretches of 1, 2, 4, ... words that occur again in the same text."""

    def __init__(self, words: Words):
        n = len(words.ids)
        of_text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        self.first, self.end = words.bounds[of_text], words.bounds[of_text + 1]
        self.names: list[np.ndarray] = []
        self.next: list[np.ndarray] = []
        at, left, right = np.arange(n), words.ids.astype(np.int64), np.zeros(n, np.int64)
        while len(at):
            self._add(n, at, left, right)
            names, length = self.names[-1], 1 << (len(self.names) - 1)
            at = np.flatnonzero(names != ALONE)
            at = at[at + 2 * length <= self.end[at]]
            at = at[names[at + length] != ALONE]
            left, right = names[at], names[at + length]

    def _add(self, n: int, at: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Numbers the stretches that start ``at``, and finds where each occurs next in its text."""
        order = np.argsort((left << 32) | right, kind="stable")
        place, left, right = at[order], left[order], right[order]
        again = (left[1:] == left[:-1]) & (right[1:] == right[:-1]) & (self.first[place[1:]] == self.first[place[:-1]])
        names, following = np.full(n, ALONE, np.int64), np.zeros(n, np.int64)
        following[place[:-1][again]] = np.diff(place)[again]
        repeated = np.zeros(len(place), bool)
        repeated[1:] = again
        number = np.cumsum(~repeated)
        repeated[:-1] |= again
        names[place[repeated]] = number[repeated]
        self.names.append(names)
        self.next.append(following)

    def equal_after(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words from ``one`` on equal those from ``other`` on."""
        length = np.zeros(len(one), np.int64)
        for k in reversed(range(len(self.names))):
            inside = other + length < self.end[one]
            a, b = (self.names[k][np.where(inside, place + length, 0)] for place in (one, other))
            length += np.where(inside & (a == b) & (a != ALONE), 1 << k, 0)
        return length

    def equal_before(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words before ``one`` equal those before ``other``."""
        length = np.zeros(len(one), np.int64)
        for k in reversed(range(len(self.names))):
            place = one - length - (1 << k)
            inside = place >= self.first[one]
            a, b = (self.names[k][np.where(inside, p, 0)] for p in (place, place + other - one))
            length += np.where(inside & (a == b) & (a != ALONE), 1 << k, 0)
        return length


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start (among all words), length and period of every run, in order of start, then period."""
    factors, found = Factors(words), []
    for k, following in enumerate(factors.next):
        at = np.flatnonzero((following > (1 << k) // 2) & (following <= 1 << k))
        period = following[at]
        going_on = following[at + period] == period
        at, period = at[going_on], period[going_on]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(period) != 0)
        at, period = at[new], period[new]
        start = at - factors.equal_before(at, at + period)
        found.append(np.stack([start, period, at + period + factors.equal_after(at, at + period) - start]))
    start, period, length = np.unique(np.concatenate([*found, np.zeros((3, 0), np.int64)], axis=1), axis=1)
    long = length >= np.maximum(MIN_WORDS, MIN_TIMES * period)
    return start[long], length[long], period[long]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in in_chunks(batches, "text"):
        words = split_words(texts)
        start, length, period = find_runs(words)
        change = np.zeros(len(words.ids) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        cuts, own = np.searchsorted(kept, words.bounds), np.searchsorted(start, words.bounds)
        collapsed = []
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            first, end = words.bounds[i], words.bounds[i + 1]
            if b - a == end - first:
                collapsed.append(words.packed[words.places[first]:max(words.places[first], words.places[end] - 1)])
            else:
                collapsed.append(b" ".join(words.packed[words.places[w]:words.places[w + 1] - 1] for w in kept[a:b]))
        local = start - np.repeat(words.bounds[:-1], np.diff(own))
        runs = pa.StructArray.from_arrays([pa.array(local), pa.array(length), pa.array(period)], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [rows["key"], pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(pa.array(own, pa.int32()), runs),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["key", "n_words", "runs", "collapsed"])


def collapse_runs(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's periodic runs, and the text with each run cut down to its first period.

    A run is a stretch of words in which words one period apart are equal, as long as it goes and with
    the smallest such period.  It has at least six words and four periods.  Words are stretches without
    white space.  Returns the key, ``n_words``, ``runs`` (start, length and period in words, in that order
    of start, then period) and ``collapsed``, the words that no run repeats, joined by one space.  Null
    texts have no words.  Each row is judged alone, whatever its key.
    """
    found = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {found.schema['key'].dataType.simpleString()}, n_words long, " \
             "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return found.mapInArrow(_runs, schema).withColumnRenamed("key", key)
