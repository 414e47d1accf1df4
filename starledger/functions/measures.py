"""Business measures shared by every report.

Reports round half away from zero, while the load rounds half to even.
Ratios are computed on scaled integers so the result is the exactly rounded
quotient, never a rounded-twice decimal or a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERCENT = T.DecimalType(12, 2)
AVERAGE = T.DecimalType(20, 2)
_BIG = T.DecimalType(38, 0)


def dec(value: int | str) -> Column:
    """A decimal literal with exactly the digits written."""
    d = Decimal(value)
    t = d.as_tuple()
    scale = max(-t.exponent, 0)
    digits = max(len(t.digits), scale + 1)
    return F.lit(d).cast(T.DecimalType(digits, scale))


def _integral_quotient(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integral decimals, computed exactly.

    ``a - a % b`` is an exact multiple of ``b``, so the division that follows
    has an integral result and no rounding can creep in.
    """
    return ((a - a % b) / b).cast(_BIG)


def exact_ratio(
    num: Column | str,
    den: Column | str,
    scale: int = 2,
    factor: int = 1,
    num_scale: int = 4,
    den_scale: int = 4,
    out: T.DecimalType | None = None,
) -> Column:
    """round(factor * num / den, scale), half away from zero; NULL when den is 0.

    ``num_scale`` and ``den_scale`` must be at least the decimal scales of the
    inputs, so that multiplying by 10**k makes both integral.  With N and D
    those integers (N also carrying the factor and 10**scale), the rounded
    quotient is sign * floor((2|N| + |D|) / (2|D|)).
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    k = max(num_scale, den_scale)
    n_int = (n * dec(10 ** (k + scale) * factor)).cast(_BIG)
    d_int = (d * dec(10 ** k)).cast(_BIG)
    two = dec(2)
    q = _integral_quotient((two * F.abs(n_int) + F.abs(d_int)).cast(_BIG),
                           (two * F.abs(d_int)).cast(_BIG))
    negative = (n_int < 0) != (d_int < 0)
    signed = F.when(negative, -q).otherwise(q).cast(T.DecimalType(30, 0))
    unit = dec("1") if scale == 0 else dec("0." + "0" * (scale - 1) + "1")
    target = out or T.DecimalType(20, scale)
    safe = F.when(d.isNotNull() & (d != 0) & n.isNotNull(), signed)
    return (safe * unit).cast(target)


def margin_percent(profit: Column | str, sales: Column | str) -> Column:
    """round(100 * profit / sales, 2); NULL when sales sum to zero."""
    return exact_ratio(profit, sales, scale=2, factor=100, out=PERCENT)


def share_percent(part: Column | str, whole: Column | str, part_scale: int = 4,
                  whole_scale: int = 4) -> Column:
    """round(100 * part / whole, 2); NULL when the whole is zero."""
    return exact_ratio(part, whole, scale=2, factor=100, num_scale=part_scale,
                       den_scale=whole_scale, out=PERCENT)


def mean_amount(total: Column | str, count: Column | str) -> Column:
    """Exact mean of money values, rounded to cents half away from zero."""
    return exact_ratio(total, count, scale=2, num_scale=4, den_scale=0, out=AVERAGE)


# Customer lifetime spend tiers on total sales.
SPEND_HIGH = "High (>= 5000)"
SPEND_MEDIUM = "Medium (1000-4999.99)"
SPEND_LOW = "Low (< 1000)"


def spend_tier(sales: Column | str) -> Column:
    s = F.col(sales) if isinstance(sales, str) else sales
    return (F.when(s >= dec(5000), F.lit(SPEND_HIGH))
            .when(s >= dec(1000), F.lit(SPEND_MEDIUM))
            .otherwise(F.lit(SPEND_LOW)))


def spend_tier_rank(tier: Column | str) -> Column:
    """1 for the highest tier, for ordering tiers from high to low."""
    t = F.col(tier) if isinstance(tier, str) else tier
    return F.when(t == SPEND_HIGH, 1).when(t == SPEND_MEDIUM, 2).otherwise(3)


# Discount bands on the stored discount rate.
DISCOUNT_BANDS = ["No discount", "Low (0.01-0.20)", "Medium (0.21-0.40)", "High (over 0.40)"]


def discount_band(discount: Column | str) -> Column:
    d = F.col(discount) if isinstance(discount, str) else discount
    return (F.when(d == dec(0), F.lit(DISCOUNT_BANDS[0]))
            .when(d <= dec("0.20"), F.lit(DISCOUNT_BANDS[1]))
            .when(d <= dec("0.40"), F.lit(DISCOUNT_BANDS[2]))
            .otherwise(F.lit(DISCOUNT_BANDS[3])))


def sum_or_zero(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0).cast(T.DecimalType(1, 0)))


def is_loss(profit: Column | str = "profit") -> Column:
    p = F.col(profit) if isinstance(profit, str) else profit
    return p < dec(0)
