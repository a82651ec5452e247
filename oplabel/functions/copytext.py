"""PostgreSQL COPY text format, field by field, with Spark built-ins.

A COPY text line holds fields split by tab.  A field that is exactly ``\\N`` is
NULL.  Otherwise backslash escapes stand for characters: ``\\\\`` for a
backslash, ``\\t \\n \\r \\b \\f \\v`` for the control characters, and a backslash
before any other character for that character.  Dumps never write ``\\x`` hex or
octal escapes, so decoding treats them as errors instead of translating them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_FIELD = "\\N"
END_OF_DATA = "\\."

# Control characters and the letter that escapes each one in COPY text.
CONTROL_ESCAPES = (
    ("\t", "t"),
    ("\n", "n"),
    ("\r", "r"),
    ("\b", "b"),
    ("\f", "f"),
    ("\v", "v"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def copy_escape(value: Column | str) -> Column:
    """Encode one text value as a COPY field; NULL becomes ``\\N``."""
    v = F.replace(_col(value), F.lit("\\"), F.lit("\\\\"))
    for char, letter in CONTROL_ESCAPES:
        v = F.replace(v, F.lit(char), F.lit("\\" + letter))
    return F.coalesce(v, F.lit(NULL_FIELD))


def _pieces(field: Column) -> Column:
    """The field split at escaped backslashes; every backslash left starts an escape."""
    return F.split(field, r"\\\\", -1)


def copy_unescape(field: Column | str) -> Column:
    """Decode one COPY field: ``\\N`` is NULL, escapes become characters."""
    f = _col(field)

    def unescape_piece(piece: Column) -> Column:
        for char, letter in CONTROL_ESCAPES:
            piece = F.replace(piece, F.lit("\\" + letter), F.lit(char))
        return F.regexp_replace(piece, r"(?s)\\(.)", "$1")

    decoded = F.array_join(F.transform(_pieces(f), unescape_piece), "\\")
    return F.when(f == F.lit(NULL_FIELD), F.lit(None).cast("string")).otherwise(decoded)


def has_bad_escape(field: Column | str) -> Column:
    """True if the field holds a ``\\x`` hex or an octal escape, which dumps never write."""
    return F.exists(_pieces(_col(field)), lambda piece: piece.rlike(r"\\(x|[0-7])"))


def is_null_field(field: Column | str) -> Column:
    return _col(field) == F.lit(NULL_FIELD)


def split_fields(line: Column | str) -> Column:
    """The fields of a COPY line, keeping empty trailing fields."""
    return F.split(_col(line), "\t", -1)
