"""Column expressions that parse raw text fields strictly.

All of these are built-in Spark expressions, so parsing stays inside whole-stage code
generation. A field that does not parse becomes null; callers turn "null after parsing"
into a rejected (quarantined) row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latest epoch second accepted as an event time: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253402300799

# An optional sign followed by ASCII digits only. \A and \z anchor the whole text: a JVM "$"
# would also match before a trailing line break such as "\r".
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """Parse signed ASCII digits into a bigint; anything else (or overflow) gives null.

    Spark's own cast trims spaces, so the text is checked against the pattern first.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """As :func:`strict_long`, but the value must fit a 32-bit int."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def in_epoch_range(seconds: Column) -> Column:
    """``seconds`` when within 0 .. 9999-12-31T23:59:59 UTC, else null."""
    return F.when(seconds.between(0, MAX_EPOCH_SECONDS), seconds)


def strict_epoch_seconds(text: Column) -> Column:
    """Epoch seconds as text -> bigint, null unless signed digits within the epoch range."""
    return in_epoch_range(strict_long(text))


def split_all(text: Column, delimiter_regex: str) -> Column:
    """Split at every match, keeping every empty piece (limit -1)."""
    return F.split(text, delimiter_regex, -1)


def drop_trailing_empty(pieces: Column) -> Column:
    """Remove trailing empty strings, as the JVM's ``String.split`` does.

    The last non-empty piece is found from the reversed array; when every piece is empty
    the result is an empty array.
    """
    from_end = F.array_position(F.reverse(F.transform(pieces, lambda p: p != F.lit(""))), True)
    keep = (F.size(pieces) - from_end + 1).cast("int")
    return F.when(from_end == 0, F.array().cast("array<string>")).otherwise(
        F.slice(pieces, F.lit(1), keep))


def java_split(text: Column, delimiter_regex: str) -> Column:
    """Split like the JVM's ``String.split(regex)``.

    Trailing empty pieces are dropped, leading and inner ones kept, and an empty input gives
    one empty piece. A null input gives null.
    """
    return F.when(text == F.lit(""), F.array(F.lit(""))).otherwise(
        drop_trailing_empty(split_all(text, delimiter_regex)))
