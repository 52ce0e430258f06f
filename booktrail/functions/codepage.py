"""Decoding of code page 1250 bytes as a Spark column expression.

Delivered files are Windows code page 1250. Spark only ships a few charsets
without a legacy setting, so bytes are first decoded as ISO-8859-1 (one
character per byte, U+0000 to U+00FF) and the upper half is then mapped to
code page 1250 with ``translate``. The mapping is derived from Python's
standard ``cp1250`` codec; its five unassigned bytes become U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes 0x81, 0x83, 0x88, 0x90 and 0x98 have no character in code page 1250.
UNASSIGNED_BYTES = (0x81, 0x83, 0x88, 0x90, 0x98)

_LATIN1_UPPER = bytes(range(0x80, 0x100)).decode("latin-1")
_CP1250_UPPER = bytes(range(0x80, 0x100)).decode("cp1250", errors="replace")
_UNASSIGNED_CLASS = "[" + "".join(chr(b) for b in UNASSIGNED_BYTES) + "]"


def latin1_to_cp1250(text: Column) -> Column:
    """Text whose code page 1250 bytes were read as ISO-8859-1."""
    return F.translate(text, _LATIN1_UPPER, _CP1250_UPPER)


def decode_cp1250(raw: Column) -> Column:
    """Unicode text of code page 1250 bytes, byte by byte."""
    return latin1_to_cp1250(F.decode(raw, "ISO-8859-1"))


def has_unassigned_byte(raw: Column) -> Column:
    """True when the bytes hold a value with no code page 1250 character."""
    return F.decode(raw, "ISO-8859-1").rlike(_UNASSIGNED_CLASS)


def strip_one_cr(text: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(text, "\r\\z", "")
