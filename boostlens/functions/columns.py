"""Column expressions: strict casts, date and time parsing, JSON scalars, keys, ratios.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
Casts are strict whatever the session's ANSI setting: a value that does not convert
stops the job with its text in the message, while NULL stays NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

EPOCH_TEXT = "1970-01-01 00:00:00"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: ColumnLike, to: str) -> Column:
    """Cast that fails the job on a non-NULL value that does not convert."""
    c = _col(c)
    converted = c.try_cast(to)
    failure = F.raise_error(F.concat(F.lit(f"value does not cast to {to}: "), c.cast("string")))
    return F.when(c.isNull() | converted.isNotNull(), converted).otherwise(failure.cast(to))


def int_via_text(c: ColumnLike) -> Column:
    """An id held as text or as a number, as int; non-integer text fails."""
    return strict_cast(_col(c).cast("string"), "int")


def date_prefix(c: ColumnLike) -> Column:
    """A partition date that starts ``yyyy-MM-dd``; any suffix is dropped."""
    return strict_cast(F.substring(_col(c).cast("string"), 1, 10), "date")


def text_timestamp(c: ColumnLike) -> Column:
    """Timestamp text with ``T`` or a space between date and time, as a zone-free timestamp."""
    return strict_cast(F.replace(_col(c), F.lit("T"), F.lit(" ")), "timestamp_ntz")


def epoch_to_timestamp(c: ColumnLike) -> Column:
    """Epoch seconds as the UTC wall-clock time, independent of the session time zone."""
    return F.timestamp_add("SECOND", _col(c), F.lit(EPOCH_TEXT).cast("timestamp_ntz"))


def wall_clock(moment: dt.datetime) -> Column:
    """A zone-free timestamp literal, the same whatever the session's time zone.

    A moment with a zone is given in UTC.
    """
    if moment.tzinfo:
        moment = moment.astimezone(dt.UTC).replace(tzinfo=None)
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_date_as_written(c: ColumnLike) -> Column:
    """ISO-8601 text with an offset, as the date written in it (no zone conversion)."""
    return strict_cast(_col(c), "timestamp_ntz").cast("date")


def lower_or_empty(c: ColumnLike) -> Column:
    """Lower-cased text with NULL read as the empty string."""
    return F.lower(F.coalesce(_col(c), F.lit("")))


def json_scalar(c: ColumnLike, key: str) -> Column:
    """Top-level scalar of a JSON text as text.

    NULL when the text is NULL or not JSON, the key is missing, or the value is an object,
    an array or JSON null.  Strings come back without quotes.
    """
    # Wrapped in an array, the text is read to its end, so anything after the object is an error.
    whole = F.concat(F.lit("["), _col(c), F.lit("]"))
    parsed = F.from_json(whole, f"array<struct<`{key}`: variant>>", {"allowSingleQuotes": "false"})
    kind = F.schema_of_variant(F.get(parsed, F.lit(0))[key])
    scalar = (F.size(parsed) == 1) & ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY")
    return F.when(scalar, F.get_json_object(whole, f"$[0].{key}"))


def surrogate_key(*parts: ColumnLike) -> Column:
    """Upper-case hex MD5 of the parts joined by ``||``, with ``_null_`` for a NULL part."""
    texts = []
    for i, p in enumerate(parts):
        if i:
            texts.append(F.lit("||"))
        texts.append(F.coalesce(_col(p).cast("string"), F.lit("_null_")))
    return F.upper(F.md5(F.concat(*texts)))


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """``numerator / denominator`` as double, 0.0 unless the denominator is positive."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))
