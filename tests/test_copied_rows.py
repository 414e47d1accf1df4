"""Copies of a sheet row are dropped without shuffling the wide rows of a large source."""

import pytest

from fixtures import EDGE_ROWS, export, one_file, plan
from starledger.sources import exports


@pytest.fixture
def large_source(spark):
    """Tables are treated as too large to be broadcast by their estimated size."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_rows_without_copies_are_not_joined_with_their_keys(spark, large_source):
    files, lines = export(spark, [one_file(EDGE_ROWS)])
    rows = exports.current_rows(lines, exports.current_deliveries(files))
    assert "LeftAnti" not in plan(rows)
    assert rows.count() == len(EDGE_ROWS)


def test_few_copied_keys_are_broadcast(spark, large_source):
    files, lines = export(spark, [one_file(EDGE_ROWS)])
    rows = exports.current_rows(lines.union(lines.filter("sheet_row = 3")), exports.current_deliveries(files))
    anti = [line for line in plan(rows).splitlines() if "LeftAnti" in line]
    assert anti and all("BroadcastHashJoin" in line for line in anti)
    assert sorted(r["sheet_row"] for r in rows.collect()) == list(range(2, 9))
