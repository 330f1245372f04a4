"""String expressions with the exact semantics the message checks need.

Spark's ``trim`` removes spaces only, while message fields are trimmed of every
character up to U+0020 (control characters included); ``rlike`` uses find
semantics, so whole-string patterns are anchored with ``\\A`` and ``\\z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters removed from or tested in message text: space, tab,
# newline, vertical tab, form feed and carriage return.
WS_CLASS = r"[ \t\n\x0B\f\r]"


def jtrim(col: Column) -> Column:
    """Strip characters up to U+0020 from both ends."""
    return F.regexp_replace(col, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


WS_CHARS = " \t\n\x0b\f\r"


def strip_whitespace(col: Column) -> Column:
    """Remove every whitespace character anywhere in the text (character
    deletion with ``translate``, no regular expression)."""
    return F.translate(col, WS_CHARS, "")


def ltrim_controls(col: Column) -> Column:
    """Strip characters up to U+0020 from the start only."""
    return F.regexp_replace(col, r"\A[\x00-\x20]+", "")


def blank(col: Column) -> Column:
    """True when the text is null or consists of whitespace only."""
    return col.isNull() | col.rlike(r"\A" + WS_CLASS + r"*\z")


def field_after(text: Column, tag: str) -> Column:
    """Text after the first occurrence of ``tag`` (null when the tag is absent)."""
    pos = F.instr(text, tag)
    return F.when(pos > 0, F.substring(text, pos + F.lit(len(tag)), F.lit(1 << 30)))


def cut_at_next_field(col: Column) -> Column:
    """Cut before the first newline followed by ':'; a match at offset 0 cuts nothing."""
    pos = F.instr(col, "\n:")
    return F.when(pos > 1, F.substring(col, 1, pos - 1)).otherwise(col)
