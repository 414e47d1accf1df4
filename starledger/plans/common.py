"""Building blocks shared by the reports: date keys, sized joins, member totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.measures import dec
from starledger.warehouse import Warehouse

MONEY = T.DecimalType(24, 4)
MONEY_WIDE = T.DecimalType(34, 4)

# A calendar of this many days (over five centuries) is still a few MB, so the
# date dimension is broadcast up to this size and joined normally beyond it.
CALENDAR_BROADCAST_ROWS = 200_000


def key_date(key: Column | str) -> Column:
    """The date a yyyymmdd key stands for."""
    k = F.col(key) if isinstance(key, str) else key
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def key_year(key: str) -> Column:
    return (F.col(key) / 10000).cast("int")


def key_month(key: str) -> Column:
    return ((F.col(key) / 100).cast("int") % 100).cast("int")


def key_quarter(key: str) -> Column:
    return (((key_month(key) - 1) / 3).cast("int") + 1).cast("int")


def key_month_start(key: str) -> Column:
    return F.make_date(key_year(key), key_month(key), F.lit(1))


def calendar(wh: Warehouse) -> DataFrame:
    """The date dimension, broadcast when its known size allows it."""
    rows = wh.rows.get("dim_date")
    if rows is not None and rows <= CALENDAR_BROADCAST_ROWS:
        return F.broadcast(wh.dim_date)
    return wh.dim_date


def money_sum(c: str, wide: bool = False) -> Column:
    return F.sum(c).cast(MONEY_WIDE if wide else MONEY)


def loss_lines(profit: str = "profit") -> Column:
    return F.count_if(F.col(profit) < dec(0))


def member_totals(wh: Warehouse) -> DataFrame:
    """Per product member: sales, profit, quantity, lines and loss lines.

    Aggregating on the fact's key before any join keeps the join at member
    grain, however many lines there are.
    """
    return wh.fact_sales.groupBy("product_key").agg(
        money_sum("sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("order_lines"),
        loss_lines().alias("negative_profit_lines"),
    )


def customer_orders(wh: Warehouse) -> DataFrame:
    """Fact reduced to (customer_key, order_id) with the order's sums."""
    return wh.fact_sales.groupBy("customer_key", "order_id").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
