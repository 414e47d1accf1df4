"""Lookups compared with plain forms of the same questions.

Every lookup takes a shortcut: it filters before it joins, reads the fact
alone, bounds the date key, or joins a grouped sum.  The plain form works on
the finished reporting view instead, and both must return the same rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.reconcile import compare_results
from starledger.plans import lookups
from starledger.plans.common import MONEY
from starledger.plans.views import vw_product_performance, vw_sales_detail
from starledger.warehouse import Warehouse


def all_state_category_totals(wh: Warehouse) -> DataFrame:
    """Totals of every state and category, of which a lookup needs one."""
    totals = [F.sum(c).cast(MONEY).alias(f"total_{c}") for c in ("sales", "profit")]
    return vw_sales_detail(wh).groupBy("state", "product_category").agg(*totals)


def members_below_average(wh: Warehouse, limit: int) -> DataFrame:
    """Members next to the profits of their whole category, in a window over the view."""
    category = Window.partitionBy("product_category")
    missing = F.sum("total_profit").over(category) - F.col("total_profit") * F.count("*").over(category)
    worst_first = ["total_profit", "product_key"]
    return (vw_product_performance(wh).withColumn("missing", missing).where("missing > 0")
            .sort(*worst_first).limit(limit))


def compare_rewrites(wh: Warehouse, month: str = "2022-03-01", limit: int = 20) -> DataFrame:
    """One row for each lookup: row counts, fingerprints and equality with its plain form.

    The first line of the fact supplies the state, category and order to look up.
    """
    detail = vw_sales_detail(wh)
    line = detail.where("sales_key = 1").first()
    state, category, order = (line.state, line.product_category, line.order_id) if line else ("", "", "")
    plain = {
        "filter_early": all_state_category_totals(wh).where((F.col("state") == state)
                                                            & (F.col("product_category") == category)),
        "narrow_projection": detail.where(F.col("order_id") == order),
        "date_range_predicate": detail.where(F.trunc("order_date", "month") == dt.date.fromisoformat(month)),
        "correlated_average_to_join": members_below_average(wh, limit),
    }
    short = {
        "filter_early": lookups.state_category_totals(wh, state, category),
        "narrow_projection": lookups.order_detail_lines(wh, order),
        "date_range_predicate": lookups.month_lines(wh, month),
        "correlated_average_to_join": lookups.below_average_products(wh, limit).drop("category_average_profit"),
    }
    return reduce(DataFrame.unionByName, (compare_results(name, plain[name].select(short[name].columns), short[name])
                                          for name in plain))
