"""End-to-end load of the seven-row edge fixture and the reports over it."""

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import EDGE_ROWS, export, one_file
from starledger.plans import reports
from starledger.plans.load import publish_load
from starledger.sources.store import WarehouseStore


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    from starledger.sources.store import workspace_root
    import uuid
    store = WarehouseStore(spark, f"{workspace_root(spark)}/starledger-tests/{uuid.uuid4().hex}")
    files, lines = export(spark, [one_file(EDGE_ROWS)])
    return publish_load(spark, files, lines, store, fingerprint="edge")


def test_cleaning_and_dimensions(edge):
    wh = edge.warehouse
    assert wh.rows == {"dim_date": 355, "dim_customer": 3, "dim_product": 6, "dim_location": 4,
                       "fact_sales": 7}
    names = {r["product_name"] for r in wh.dim_product.collect()}
    assert "Phone" in names and "Phone " not in names
    assert {r["postal_code"] for r in wh.dim_location.collect()} == {"01001", "01002", "20002", "20003"}
    sales = {r["source_row_id"]: r["sales"] for r in wh.fact_sales.collect()}
    assert sales[4] == Decimal("1000.0000") and sales[5] == Decimal("2.0000")
    keys = [r["customer_key"] for r in wh.dim_customer.orderBy("customer_id").collect()]
    assert keys == [1, 2, 3]


def test_headline(edge):
    r = reports.executive_kpis(edge.warehouse).first()
    assert r["total_sales"] == Decimal("6102.0000")
    assert r["total_profit"] == Decimal("49.9975")
    assert r["total_quantity"] == 10 and r["total_orders"] == 5
    assert r["average_order_value"] == Decimal("1220.40")
    assert r["profit_margin_percent"] == Decimal("0.82")
    assert r["negative_profit_lines"] == 3
    assert r["first_order_date"] == dt.date(2020, 1, 31)
