"""Selective lookups: date ranges, one customer, one product, one slice, one order.

Ranges are half-open and written on the date keys, so Parquet row groups
outside the range are skipped by the pushed-down filter.  Single-key lookups
resolve the id in the (unique-keyed) dimension first; the few surrogate keys
that match are a proven size bound and filter the fact as literals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.plans.common import MONEY
from starledger.plans.views import vw_category_region_profitability, vw_product_performance, vw_sales_detail
from starledger.warehouse import Warehouse


def _day(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def _key(v) -> int:
    d = _day(v)
    return d.year * 10000 + d.month * 100 + d.day


def order_range_totals(wh: Warehouse, start="2021-01-01", end="2022-01-01") -> DataFrame:
    """Lines, sales and profit with start <= order date < end."""
    f = wh.fact_sales.filter((F.col("order_date_key") >= _key(start))
                             & (F.col("order_date_key") < _key(end)))
    return f.agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").cast(MONEY).alias("sales"),
                 F.sum("profit").cast(MONEY).alias("profit"))


def ship_range_totals(wh: Warehouse, start="2023-10-01", end="2024-01-01") -> DataFrame:
    """Lines and sales with start <= ship date < end."""
    f = wh.fact_sales.filter((F.col("ship_date_key") >= _key(start))
                             & (F.col("ship_date_key") < _key(end)))
    return f.agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").cast(MONEY).alias("sales"))


def _keys_of(dim: DataFrame, column: str, value, key: str) -> list:
    """Surrogate keys of the dimension rows whose ``column`` equals ``value``.

    The natural key is unique, so this is one key per matching member (a
    customer id gives one, a product id one per name variant): a bounded
    list that becomes a literal filter on the fact, which Parquet can use to
    skip row groups (and their bloom filters, in the clustered layout).
    """
    v = value if isinstance(value, Column) else F.lit(value)
    return [r[0] for r in dim.filter(F.col(column) == v).select(key).collect()]


def customer_lookup(wh: Warehouse, customer_id: str | Column = "KV-00000000") -> DataFrame:
    """Sales and profit of one customer id; no row when it has no lines."""
    keys = _keys_of(wh.dim_customer, "customer_id", customer_id, "customer_key")
    lines = wh.fact_sales.filter(F.col("customer_key").isin(keys)) if keys else wh.fact_sales.limit(0)
    labels = F.broadcast(wh.dim_customer.filter(F.col("customer_key").isin(keys))
                         .select("customer_key", "customer_id"))
    return lines.join(labels, "customer_key").groupBy("customer_id").agg(
        F.sum("sales").cast(MONEY).alias("sales"), F.sum("profit").cast(MONEY).alias("profit"))


def product_lookup(wh: Warehouse, product_id: str | Column) -> DataFrame:
    """Sales and profit per member of one product id; name variants stay apart."""
    keys = _keys_of(wh.dim_product, "product_id", product_id, "product_key")
    lines = wh.fact_sales.filter(F.col("product_key").isin(keys)) if keys else wh.fact_sales.limit(0)
    members = F.broadcast(wh.dim_product.filter(F.col("product_key").isin(keys))
                          .select("product_key", "product_id", "product_name"))
    return lines.join(members, "product_key").groupBy(
        "product_key", "product_id", "product_name").agg(
        F.sum("sales").cast(MONEY).alias("sales"),
        F.sum("profit").cast(MONEY).alias("profit")).orderBy("product_key")


def state_category_slice(wh: Warehouse, state: str | Column, category: str | Column) -> DataFrame:
    """Rows of the profitability view for one state and product category."""
    st = state if isinstance(state, Column) else F.lit(state)
    cat = category if isinstance(category, Column) else F.lit(category)
    v = vw_category_region_profitability(wh)
    return v.filter((F.col("state") == st) & (F.col("product_category") == cat)).select(
        "region", "state", "product_category", "total_sales", "total_profit").orderBy("region")


def state_category_totals(wh: Warehouse, state: str | Column, category: str | Column) -> DataFrame:
    """Sales and profit of the detail lines for one state and product category."""
    st = state if isinstance(state, Column) else F.lit(state)
    cat = category if isinstance(category, Column) else F.lit(category)
    d = vw_sales_detail(wh).filter((F.col("state") == st) & (F.col("product_category") == cat))
    return d.groupBy("state", "product_category").agg(
        F.sum("sales").cast(MONEY).alias("total_sales"),
        F.sum("profit").cast(MONEY).alias("total_profit"))


def order_detail_lines(wh: Warehouse, order_id: str | Column) -> DataFrame:
    """Fact lines of one order, by source row id."""
    oid = order_id if isinstance(order_id, Column) else F.lit(order_id)
    return wh.fact_sales.filter(F.col("order_id") == oid).select(
        "source_row_id", "order_id", "sales", "profit").orderBy("source_row_id")


def month_lines(wh: Warehouse, month="2022-03-01") -> DataFrame:
    """Fact lines ordered in one calendar month, by source row id."""
    first = _day(month).replace(day=1)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    f = wh.fact_sales.filter((F.col("order_date_key") >= _key(first))
                             & (F.col("order_date_key") < _key(nxt)))
    return f.select("source_row_id", "sales", "profit").orderBy("source_row_id")


def below_average_products(wh: Warehouse, limit: int = 20) -> DataFrame:
    """Product-view members below their category's mean member profit.

    The correlated average becomes one grouped aggregate joined back; the
    comparison ``profit * n < sum`` is exact.
    """
    v = vw_product_performance(wh)
    stats = v.groupBy("product_category").agg(
        F.sum("total_profit").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    joined = v.join(stats, "product_category").filter(
        F.col("total_profit") * F.col("_n").cast("decimal(20,0)") < F.col("_sum"))
    order = [F.col("total_profit").asc(), F.col("product_key")]
    return joined.orderBy(*order).limit(limit).select(
        "product_key", "product_id", "product_name", "product_category", "total_profit",
        (F.col("_sum") / F.col("_n")).cast("double").alias("category_average_profit"),
    ).orderBy(*order)
