"""Whitespace handling that matches what a spreadsheet user calls blank.

Spark's ``trim`` removes only the ASCII space, so tabs, no-break and
ideographic spaces would survive it.  The class below is every character with
the Unicode White_Space property plus the four information separators
U+001C to U+001F, the same set Python's ``str.strip`` removes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters and U+001C..U+001F, as a Java regex class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
# The same characters, as the set ``btrim`` removes from both ends.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_outer(c: Column | str) -> Column:
    """Remove leading and trailing whitespace; inner text is untouched.

    ``btrim`` with an explicit character set avoids a regular expression.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def is_missing(c: Column | str) -> Column:
    """NULL, empty, or made only of whitespace."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (strip_outer(col) == F.lit(""))


def has_outer_whitespace(c: Column | str) -> Column:
    """True when stripping outer whitespace would change the value."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (strip_outer(col) != col)


def clean_postal_code(c: Column | str) -> Column:
    """Trim, then drop a final '.0' only when the rest is digits.

    Leading zeros are kept, so '00512' and '512' stay different codes.
    """
    return F.regexp_replace(strip_outer(c), "^([0-9]+)\\.0$", "$1")
