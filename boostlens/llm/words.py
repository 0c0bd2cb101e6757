"""Words of many texts at once, as numbers.

A word is a stretch of bytes without ASCII white space.  Equal words of one call have equal
numbers, so longer stretches can be compared and sorted as numbers instead of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


class Words(NamedTuple):
    ids: np.ndarray       # number of each word
    distinct: pa.Array    # the word behind each number
    bounds: np.ndarray    # number of words before each text, and in all
    packed: bytes         # all words, each followed by one space
    places: np.ndarray    # start of each word in ``packed``, and its end


def split_words(texts: list[bytes]) -> Words:
    data = np.frombuffer(b"\n".join([*texts, b""]) or b"\n", np.uint8)
    white = WHITE[data]
    ended = np.zeros(len(data), bool)
    ended[1:] = white[1:] & ~white[:-1]
    ends = np.flatnonzero(ended)
    bounds = np.zeros(len(texts) + 1, np.int64)
    bounds[1:] = np.searchsorted(ends, np.cumsum([len(t) + 1 for t in texts]))
    packed = np.where(white, np.uint8(0x20), data)[~white | ended]
    places = np.zeros(len(ends) + 1, np.int64)
    places[1:] = np.flatnonzero(packed == 0x20) + 1
    offsets = (places - np.arange(len(places))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data[~white])])
    numbered = words.dictionary_encode()
    return Words(numbered.indices.to_numpy(), numbered.dictionary, bounds, packed.tobytes(), places)


def in_chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Row ranges of a few megabytes of text, with the texts' bytes (none for null).

    A text above that size is a chunk of its own.
    """
    for batch in batches:
        texts = [t or b"" for t in batch[column].cast(pa.binary()).to_pylist()]
        first, size = 0, 0
        for i, text in enumerate(texts):
            if size and size + len(text) > CHUNK_BYTES:
                yield batch.slice(first, i - first), texts[first:i]
                first, size = i, 0
            size += len(text)
        if first < len(texts):
            yield batch.slice(first), texts[first:]
