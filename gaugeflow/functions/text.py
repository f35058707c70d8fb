"""Text helpers for bytes, keys and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(data: Column) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(data.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """Text encoded as UTF-8 bytes."""
    return F.encode(text, "UTF-8")


def lookup_key(name: Column) -> Column:
    """A name as a lookup key: lower case with surrounding white space removed."""
    return F.trim(F.lower(name))


def directory_name(text: Column) -> Column:
    """A text as a directory name: different for different texts, and at most 100 characters long.

    Letters, digits and ``.-*`` stand for themselves and anything else is URL-encoded; an empty
    text, a long one, and one with ``_`` in front get the SHA-256 of the text instead.  A null
    text stays null.
    """
    encoded = F.url_encode(text)
    hashed = F.concat(F.lit("~"), F.sha2(text.cast("binary"), 256))
    # Most names need no encoding, which costs more than the test for it.
    plain = text.rlike(r"\A[A-Za-z0-9.*-][A-Za-z0-9.*_-]{0,99}\z")
    return F.when(plain, text).when(encoded.rlike("^[^_].{0,99}$"), encoded).otherwise(hashed)


def millis_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` in the session time zone."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")


def shortest_double_text(x: Column) -> Column:
    """A double in its shortest round-trip decimal form: ``36.1``, ``85.0``, ``NaN``.

    Spark's cast of a double to string prints the shortest digits that read
    back to the same double, and ``NaN`` / ``Infinity`` for the special values.
    """
    return x.cast("string")
