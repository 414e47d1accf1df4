"""The single-step operators: contracts, conversions, lookups, check groups, samples."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from starledger.operators import cleaning
from starledger.operators.model import LoadError, lookup_keys
from starledger.sources.exports import ContractError, check_contract


def test_contract(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    assert check_contract(df, ["x", "y"], rows=1) is df
    with pytest.raises(ContractError):
        check_contract(df, ["y", "x"])
    with pytest.raises(ContractError):
        check_contract(df, ["x", "y"], rows=2)


def test_conversions(spark):
    # awkward cells made up for the test
    df = spark.createDataFrame([(" a\t", "2021-03-04 00:00:00", "01002.0", "2.00005", "3.9")],
                               "t string, d string, p string, m string, q string")
    row = cleaning.to_integer(cleaning.to_decimal(cleaning.normalize_postal(
        cleaning.parse_dates(cleaning.trim_text(df, ["t"]), ["d"]), "p"), ["m"]), ["q"]).first()
    assert row["t"] == "a" and row["d"] == dt.date(2021, 3, 4) and row["p"] == "01002"
    assert row["m"] == Decimal("2.0000") and row["q"] == 3


def test_lookup_keys(spark):
    lines = spark.createDataFrame([("a",), ("b",)], "k string")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "key bigint, k string")
    assert lookup_keys(lines, dim, ["k"], "key").count() == 2
    with pytest.raises(LoadError):
        lookup_keys(lines, dim.unionByName(dim), ["k"], "key")
    with pytest.raises(LoadError):
        lookup_keys(lines, dim.limit(1), ["k"], "key")
