"""Fill-in-the-middle training texts, made with a piece table.

A document is a list of pieces: ranges of bytes in a buffer that is never changed.  One buffer is
the document's text, the other holds the three sentinels.  Cutting a document splits a piece, and
moving the middle to the end reorders pieces.  Text is copied once, when the finished list is read.
The way back cuts the finished text at its sentinels and puts the pieces in their old order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Piece = tuple[int, int, int]  # buffer, start, end

TEXT, MARKS = 0, 1
SENTINELS = b"<P><S><M>"
PREFIX, SUFFIX, MIDDLE = (MARKS, 0, 3), (MARKS, 3, 6), (MARKS, 6, 9)
# Which part follows which sentinel; parts are numbered as they stand in the document.
ARRANGEMENTS = {"psm": [(PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)], "spm": [(SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)]}

PLAIN_PERCENT, SPM_PERCENT = 10, 20

_letter = np.zeros(256, bool)
_letter[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def unit_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of a text start, and which bytes start a character.

    A run of ASCII letters is one unit, and so is every other character.
    """
    data = np.frombuffer(text, np.uint8)
    characters, letters = (data & 0xC0) != 0x80, _letter[data]
    starts = characters.copy()
    starts[1:] &= ~(letters[1:] & letters[:-1])
    return np.flatnonzero(starts), characters


def cut(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """Splits a list of pieces ``at`` bytes from its start."""
    before: list[Piece] = []
    for i, (buffer, start, end) in enumerate(pieces):
        if at <= end - start:
            return [*before, (buffer, start, start + at)], [(buffer, start + at, end), *pieces[i + 1:]]
        before.append((buffer, start, end))
        at -= end - start
    return before, []


def arrange(parts: list[list[Piece]], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    return [piece for sentinel, part in ARRANGEMENTS[form] for piece in (sentinel, *parts[part])]


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of a finished text that give the document again, in its own order."""
    if form == "plain":
        return [(TEXT, 0, len(output))]
    rest, parts = [(TEXT, 0, len(output))], {}
    order = ARRANGEMENTS[form]
    for (_, part), following in zip(order, [*order[1:], None], strict=True):
        _, rest = cut(rest, len(SENTINELS) // 3)
        at = rest[0][1]
        end = output.index(SENTINELS[following[0][1]:following[0][2]], at) if following else len(output)
        parts[part], rest = cut(rest, end - at)
    return [piece for part in sorted(parts) for piece in parts[part]]


def read(pieces: list[Piece], text: bytes) -> bytes:
    buffers = memoryview(text), memoryview(SENTINELS)
    return b"".join(buffers[buffer][start:end] for buffer, start, end in pieces)


def _draws(key: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def transform_text(key: int | None, text: bytes, seed: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Number of units, form, characters of prefix and middle, and the finished text."""
    starts, characters = unit_starts(text)
    n, (one, other, plain, spm) = len(starts), _draws(key, seed)
    marked = any(SENTINELS[a:b] in text for _, a, b in (PREFIX, SUFFIX, MIDDLE))
    if not n or marked or plain % 100 >= 100 - PLAIN_PERCENT:
        return n, "plain", None, None, text
    form = "spm" if spm % 100 < SPM_PERCENT else "psm"
    first, second = (int(starts[c]) if c < n else len(text) for c in sorted((one % (n + 1), other % (n + 1))))
    prefix, rest = cut([(TEXT, 0, len(text))], first)
    middle, suffix = cut(rest, second - first)
    return (n, form, int(np.count_nonzero(characters[:first])), int(np.count_nonzero(characters[first:second])),
            read(arrange([prefix, middle, suffix], form), text))


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """Every document as a training text for filling in its middle.

    Two cuts, drawn from the key and ``seed``, divide a text between units: runs of ASCII letters, and
    single other characters.  Nine in ten texts are rearranged, most of them as prefix, suffix, middle
    (``psm``) and one in five as suffix, prefix, middle (``spm``).  The others stay ``plain``, as do empty
    texts and those that contain a sentinel.  Returns the key, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``.  Null texts count as empty.  Rows of equal keys are cut
    by equal draws, and so are rows without a key.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [transform_text(k, t or b"", seed) for k, t in zip(
                batch["key"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True)]
            if made:
                n, form, prefix, middle, output = zip(*made, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"], pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    ["key", "n", "form", "prefix_chars", "middle_chars", "output"])

    made = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        rows, "key long, n long, form string, prefix_chars long, middle_chars long, output string")
    return made.withColumnRenamed("key", key)


def restore_documents(df: DataFrame, output: str = "output", form: str = "form", name: str = "restored") -> DataFrame:
    """Adds ``name``: the document behind each finished text, from that text and its form alone."""
    @F.pandas_udf("string")
    def restored(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        texts = [o.encode() for o in outputs]
        return pd.Series([read(restore(t, f), t).decode() for t, f in zip(texts, forms, strict=True)], dtype=object)

    return df.withColumn(name, restored(output, form))
