"""Baskets, retention, the business report and delivery status, on made-up lines and against plain loops."""

import datetime as dt
import uuid
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fixtures import EDGE_ROWS, export, one_file, with_cell
from starledger import jobs
from starledger.plans import behaviour, delivery_status
from starledger.plans.load import published, published_warehouse
from starledger.sources.store import WarehouseStore, workspace_root
from starledger.warehouse import Warehouse


@pytest.fixture
def store(spark):
    return WarehouseStore(spark, f"{workspace_root(spark)}/starledger-tests/{uuid.uuid4().hex}")


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return published_warehouse(spark, f"{data_dir}/sf0.001")


def baskets(lines: list[tuple]) -> dict:
    """Orders of every pair of members, by plain loops."""
    orders = defaultdict(set)
    for order, member in lines:
        orders[order].add(member)
    single = Counter(m for members in orders.values() for m in members)
    pairs = Counter(p for members in orders.values() for p in combinations(sorted(members), 2))
    return {(a, b): (n, single[a], single[b], pytest.approx(n * len(orders) / (single[a] * single[b])))
            for (a, b), n in pairs.items()}


@pytest.mark.parametrize("members_per_task", [3, 1000])
def test_baskets_equal_plain_loops(spark, members_per_task):
    # Three small orders, one of them with a repeated line, and one that holds 40 members.
    lines = [("A", 1), ("A", 2), ("A", 2), ("B", 2), ("C", 1), ("C", 3), ("C", 2), *(("D", i) for i in range(40))]
    fact = spark.createDataFrame(lines, "order_id string, product_key long")
    small = Warehouse(fact, fact, fact, fact, fact)
    found = behaviour.products_bought_together(small, members_per_task).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == baskets(lines) and len(found) == 40 * 39 // 2


def test_baskets_of_a_warehouse(wh):
    lines = [tuple(r) for r in wh.fact_sales.select("order_id", "product_key").collect()]
    assert {(r[0], r[1]): tuple(r)[2:] for r in behaviour.products_bought_together(wh).collect()} == baskets(lines)


def test_retention_by_hand(spark):
    rows = [("a", 1, 20200131, 10), ("a", 1, 20200131, 5), ("b", 1, 20200201, 7), ("c", 2, 20200115, 1), ("d", 2, 20210101, 2),
            ("e", 2, 20210131, 3), ("f", 3, 20200203, 4)]
    fact = spark.createDataFrame(rows, "order_id string, customer_key long, order_date_key int, sales int").withColumn(
        "sales", F.col("sales").cast("decimal(14,4)"))
    found = behaviour.customer_retention(Warehouse(fact, fact, fact, fact, fact)).orderBy("cohort_month", "months_since")
    jan, feb, d = dt.date(2020, 1, 1), dt.date(2020, 2, 1), Decimal
    assert [tuple(r) for r in found.collect()] == [
        (jan, 0, 2, 2, 2, d(16), d(100)), (jan, 1, 2, 1, 1, d(7), d(50)), (jan, 12, 2, 1, 2, d(5), d(50)),
        (feb, 0, 1, 1, 1, d(4), d(100))]


def test_retention_adds_up_to_the_warehouse(wh):
    found = behaviour.customer_retention(wh).agg(F.sum("orders"), F.sum("sales")).first()
    assert tuple(found) == tuple(wh.fact_sales.agg(F.count_distinct("order_id"), F.sum("sales")).first())


def test_lines_by_status_by_hand(spark, store):
    may, june = "exports/sg1/2020-05/a.xlsx", "exports/sg1/2020-06/b.xlsx"
    old, unread = EDGE_ROWS[0], with_cell(EDGE_ROWS[2], "order_date", "TBD")  # of January 2020, and without a date
    current = with_cell(with_cell(EDGE_ROWS[3], "order_date", "2020-05-02"), "ship_date", "2020-05-03")
    files, lines = export(spark, [one_file([old], 1, may, "2020-06-01 00:00:00"),
                                  one_file([old, current], 2, may, "2020-06-02 00:00:00"),
                                  one_file([unread, EDGE_ROWS[4]], 3, june, "2020-06-02 00:00:00")])
    deliveries = delivery_status.write_delivery_status(files, lines, store)
    assert {r["file_id"]: r["status"] for r in deliveries.collect()} == {1: "superseded", 2: "current", 3: "refused"}
    found = delivery_status.order_lines_by_status(lines.union(lines), deliveries).collect()
    assert {tuple(r) for r in found} == {
        (dt.date(2020, 1, 1), "superseded", 1, 1), (dt.date(2020, 1, 1), "late", 1, 1), (dt.date(2020, 5, 1), "current", 1, 0),
        (None, "refused", 1, 0), (dt.date(2020, 12, 1), "refused", 1, 0)}


def test_lines_by_status_add_up(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = Counter()
    for r in jobs.order_lines_by_status(spark, folder).collect():
        found[r["status"]] += r["lines"]
    rows = spark.read.parquet(f"{folder}/order_lines.parquet").select("file_id", "sheet_row").distinct().count()
    assert sum(found.values()) == rows
    assert found["current"] + found["late"] == published(spark, folder).warehouse.fact_sales.count()
