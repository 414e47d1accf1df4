"""How customers come back, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.measures import share_percent
from starledger.plans.common import key_month_start, money_sum
from starledger.warehouse import Warehouse

#: Members of an order that one task pairs with its other members.
MEMBERS_PER_TASK = 1000


def products_bought_together(wh: Warehouse, members_per_task: int = MEMBERS_PER_TASK) -> DataFrame:
    """Every pair of product members found in one order, and how much more often than chance.

    ``lift`` compares the orders that hold both with what independent purchases
    would give.  The members of a very large order are dealt into blocks, each of
    which meets the whole order in a task of its own.
    """
    held = wh.fact_sales.select("order_id", "product_key").distinct()
    orders = held.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    sizes = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / members_per_task).cast("int").alias("blocks")).filter("blocks > 1")
    sized = held.join(sizes, "order_id", "left").fillna(1, ["blocks"])
    left = sized.select("order_id", F.pmod(F.xxhash64("product_key"), F.col("blocks")).cast("int").alias("block"),
                        F.col("product_key").alias("product_key_a"))
    right = sized.select("order_id", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"),
                         F.col("product_key").alias("product_key_b"))
    pairs = (left.join(right, ["order_id", "block"]).filter("product_key_a < product_key_b")
             .groupBy("product_key_a", "product_key_b").agg(F.count(F.lit(1)).alias("orders_together")))
    bought = held.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"))
    for end in "ab":
        pairs = pairs.join(bought.toDF(f"product_key_{end}", f"orders_{end}"), f"product_key_{end}")
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_key_a", "product_key_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def customer_retention(wh: Warehouse) -> DataFrame:
    """Orders and sales of customers by the month of their first order and the months since.

    An order belongs to its least customer and its least order date, as in the
    order summary.
    """
    orders = wh.fact_sales.groupBy("order_id").agg(
        F.min("customer_key").alias("customer_key"), F.min("order_date_key").alias("day"), F.sum("sales").alias("sales"))
    active = orders.groupBy("customer_key", key_month_start("day").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sales").alias("sales"))
    first = Window.partitionBy("customer_key")  # one row per customer and month
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = active.withColumn("cohort_month", F.min("month").over(first)).groupBy(
        "cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), money_sum("sales").alias("sales"))
    started = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    cohorts = cohorts.withColumn("cohort_customers", started)
    share = share_percent("active_customers", "cohort_customers", part_scale=0, whole_scale=0)
    return cohorts.select("cohort_month", "months_since", "cohort_customers", "active_customers", "orders", "sales",
                          share.cast("decimal(5,2)").alias("retention_percent"))
