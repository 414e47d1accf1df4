"""Parsing of raw text cells into dates and exact numbers.

Every parser returns NULL for input it cannot read instead of failing, so the
same expressions serve the load gate (which reports the bad cells) and the
profiler (which counts them).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.functions.text import strip_outer
from starledger.schema import EXACT

# A calendar day, optionally followed by a time of day.
DATE_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
DAY_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Plain decimal text: sign, digits, optional point, optional exponent.
DECIMAL_TEXT = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = "^[+-]?[0-9]+$"
# Non-finite spellings a float parser accepts.
NON_FINITE_TEXT = "^(?i)[+-]?(nan|inf|infinity)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: Column | str) -> Column:
    """Real day written YYYY-MM-DD, optionally with ' HH:MM:SS'; else NULL.

    The input is expected to be trimmed already.
    """
    col = _col(c)
    day = F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")
    timed = F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss"))
    return (
        F.when(col.rlike(DAY_TEXT), day)
        .when(col.rlike(DATETIME_TEXT) & timed.isNotNull(), day)
    )


def parse_decimal(c: Column | str) -> Column:
    """Exact value of plain decimal text as decimal(38,18); else NULL."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast(EXACT))


def parse_float(c: Column | str) -> Column:
    """Value of decimal or floating text (NaN and infinity included) as double."""
    col = strip_outer(c)
    return (
        F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))
        .when(col.rlike(NON_FINITE_TEXT), col.try_cast("double"))
    )


def is_non_finite_text(c: Column | str) -> Column:
    return strip_outer(c).rlike(NON_FINITE_TEXT)


def truncate_to_long(c: Column) -> Column:
    """Whole part of an exact decimal, truncated toward zero."""
    return c.try_cast("bigint")


def date_key(c: Column | str) -> Column:
    """Integer yyyymmdd of a date."""
    col = _col(c)
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")
