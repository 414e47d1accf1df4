"""Exact half-away-from-zero ratios, checked against Python fractions."""

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from starledger.functions.measures import discount_band, exact_ratio, margin_percent, mean_amount, spend_tier


def _round_half_away(q: Fraction, places: int) -> Decimal:
    scaled = abs(q) * 10 ** places
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    sign = -1 if q < 0 else 1
    return Decimal(sign * whole).scaleb(-places)


def test_ratios_match_fractions(spark):
    rng = random.Random(7)
    rows = []
    for i in range(500):
        p = Decimal(rng.randint(-10 ** 9, 10 ** 9)).scaleb(-4)
        s = Decimal(rng.randint(-10 ** 11, 10 ** 11)).scaleb(-4)
        rows.append((p, s, rng.randint(1, 999)))
    # ties and near-ties: exactly half a cent, just below and just above it
    rows += [(Decimal("1.0000"), Decimal("200.0000"), 2), (Decimal("-1.0000"), Decimal("200.0000"), 2),
             (Decimal("0.0049"), Decimal("1.0000"), 1), (Decimal("0.0000"), Decimal("0.0000"), 1),
             (Decimal("2.0050"), Decimal("1.0000"), 3), (Decimal("-0.0050"), Decimal("0.0100"), 3)]
    df = spark.createDataFrame(rows, "p decimal(24,4), s decimal(24,4), n bigint")
    out = df.select("p", "s", "n", margin_percent("p", "s").alias("m"), mean_amount("s", "n").alias("a"),
                    exact_ratio(F.col("p"), F.col("s"), scale=4).alias("r4")).collect()
    for r in out:
        if r.s == 0:
            assert r.m is None
        else:
            assert r.m == _round_half_away(Fraction(100) * Fraction(r.p) / Fraction(r.s), 2)
            assert r.r4 == _round_half_away(Fraction(r.p) / Fraction(r.s), 4)
        assert r.a == _round_half_away(Fraction(r.s) / r.n, 2)


def test_band_and_tier_boundaries(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ["0", "0.0001", "0.2", "0.2001", "0.4", "0.4001", "1"]],
                               "d decimal(5,4)")
    bands = [r[0] for r in df.select(discount_band("d")).collect()]
    assert bands == ["No discount", "Low (0.01-0.20)", "Low (0.01-0.20)", "Medium (0.21-0.40)",
                     "Medium (0.21-0.40)", "High (over 0.40)", "High (over 0.40)"]
    s = spark.createDataFrame([(Decimal(v),) for v in ["5000", "4999.9999", "1000", "999.9999"]],
                              "s decimal(24,4)")
    assert [r[0] for r in s.select(spend_tier("s")).collect()] == [
        "High (>= 5000)", "Medium (1000-4999.99)", "Medium (1000-4999.99)", "Low (< 1000)"]
