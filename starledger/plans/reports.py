"""Business reports over the published warehouse (headline, product, place,
customer, trend, discount, shipping and loss analyses).

Conventions: sums of money are exact decimals; margins and averages are
rounded half away from zero to two places; additive measures are aggregated
on fact keys before joining dimension labels; top-k lists end with the group
key so their order is total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.measures import (
    AVERAGE, PERCENT, dec, discount_band, exact_ratio, margin_percent, mean_amount,
    share_percent, spend_tier, spend_tier_rank,
)
from starledger.operators.ordered import dense_index, running_totals
from starledger.plans.common import (
    MONEY, MONEY_WIDE, customer_orders, key_date, key_month, key_month_start, key_quarter,
    key_year, loss_lines, member_totals, money_sum,
)
from starledger.warehouse import Warehouse

MEMBER = ["product_key", "product_id", "product_name", "category", "sub_category"]


# -- headline ---------------------------------------------------------------

def executive_kpis(wh: Warehouse) -> DataFrame:
    """One row: date range, sales, profit, quantity, orders, AOV, margin, loss lines.

    Lines are rolled up to orders first, then one global aggregate over the
    order totals yields every figure.
    """
    orders = wh.fact_sales.groupBy("order_id").agg(
        F.sum("sales").alias("s"), F.sum("profit").alias("p"),
        F.sum("quantity").alias("q"), loss_lines().alias("l"),
        F.min("order_date_key").alias("first"), F.max("order_date_key").alias("last"))
    totals = orders.agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("s").cast(MONEY).alias("total_sales"),
        F.sum("p").cast(MONEY).alias("total_profit"),
        F.sum("q").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("l").cast("bigint").alias("negative_profit_lines"))
    return totals.select(
        key_date("first").alias("first_order_date"), key_date("last").alias("last_order_date"),
        "total_sales", "total_profit", "total_quantity", "total_orders",
        mean_amount("total_sales", "total_orders").alias("average_order_value"),
        margin_percent("total_profit", "total_sales").alias("profit_margin_percent"),
        "negative_profit_lines")


# -- products ---------------------------------------------------------------

def category_performance(wh: Warehouse) -> DataFrame:
    """Sales, profit, quantity and margin per (category, sub_category)."""
    members = member_totals(wh).join(wh.dim_product, "product_key")
    agg = members.groupBy("category", "sub_category").agg(
        money_sum("total_sales").alias("total_sales"),
        money_sum("total_profit").alias("total_profit"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"))
    return agg.select(
        "category", "sub_category", "total_sales", "total_profit", "total_quantity",
        margin_percent("total_profit", "total_sales").alias("profit_margin_percent"),
    ).orderBy("category", F.col("total_sales").desc(), "sub_category")


def _with_member(top: DataFrame, wh: Warehouse) -> DataFrame:
    """Attach product labels to an already-limited list of members."""
    return top.join(wh.dim_product, "product_key")


def top_products_by_sales(wh: Warehouse, limit: int = 10) -> DataFrame:
    order = [F.col("total_sales").desc(), F.col("product_key")]
    top = member_totals(wh).orderBy(*order).limit(limit)
    return _with_member(top, wh).select(
        *MEMBER, "total_sales", "total_profit", "order_lines").orderBy(*order)


def top_products_by_profit(wh: Warehouse, limit: int = 10) -> DataFrame:
    order = [F.col("total_profit").desc(), F.col("product_key")]
    top = member_totals(wh).orderBy(*order).limit(limit)
    return _with_member(top, wh).select(
        *MEMBER, "total_profit", "total_sales",
        margin_percent("total_profit", "total_sales").alias("profit_margin_percent"),
    ).orderBy(*order)


def loss_making_products(wh: Warehouse, limit: int = 15) -> DataFrame:
    order = [F.col("total_profit").asc(), F.col("product_key")]
    top = member_totals(wh).filter(F.col("total_profit") < 0).orderBy(*order).limit(limit)
    return _with_member(top, wh).select(
        *MEMBER, "total_profit", "total_sales", "order_lines").orderBy(*order)


def unprofitable_categories(wh: Warehouse) -> DataFrame:
    members = member_totals(wh).join(wh.dim_product.select("product_key", "category"), "product_key")
    agg = members.groupBy("category").agg(
        money_sum("total_sales").alias("total_sales"),
        money_sum("total_profit").alias("total_profit"),
        F.sum("negative_profit_lines").cast("bigint").alias("negative_profit_lines"))
    return agg.filter(F.col("total_profit") < 0).select(
        "category", "total_sales", "total_profit", "negative_profit_lines",
        margin_percent("total_profit", "total_sales").alias("profit_margin_percent"),
    ).orderBy("total_profit", "category")


# -- places -----------------------------------------------------------------

def _location_totals(wh: Warehouse, by: list[str]) -> DataFrame:
    per_location = wh.fact_sales.groupBy("location_key").agg(
        F.sum("sales").alias("s"), F.sum("profit").alias("p"),
        F.sum("quantity").alias("q"), loss_lines().alias("l"))
    joined = per_location.join(wh.dim_location, "location_key")
    return joined.groupBy(*by).agg(
        money_sum("s").alias("total_sales"), money_sum("p").alias("total_profit"),
        F.sum("q").cast("bigint").alias("total_quantity"),
        F.sum("l").cast("bigint").alias("negative_profit_lines"))


def top_cities(wh: Warehouse, limit: int = 20) -> DataFrame:
    order = [F.col("total_sales").desc(), "state", "city", "region"]
    agg = _location_totals(wh, ["region", "state", "city"])
    return agg.select(
        "region", "state", "city", "total_sales", "total_profit",
        margin_percent("total_profit", "total_sales").alias("profit_margin_percent"),
    ).orderBy(*order).limit(limit)


def state_performance(wh: Warehouse) -> DataFrame:
    agg = _location_totals(wh, ["region", "state"])
    return agg.select(
        "region", "state", "total_sales", "total_profit", "total_quantity",
        margin_percent("total_profit", "total_sales").alias("profit_margin_percent"),
    ).orderBy(F.col("total_profit").desc(), "region", "state")


def loss_making_cities(wh: Warehouse, limit: int = 20) -> DataFrame:
    agg = _location_totals(wh, ["region", "state", "city"])
    return agg.filter(F.col("total_profit") < 0).select(
        "region", "state", "city", "total_sales", "total_profit", "negative_profit_lines",
    ).orderBy("total_profit", "region", "state", "city").limit(limit)


def loss_lines_by_state(wh: Warehouse) -> DataFrame:
    """Lines sold at a loss per state (regions merged): count, sums and orders."""
    losses = wh.fact_sales.filter(F.col("profit") < 0)
    joined = losses.join(wh.dim_location.select("location_key", "state"), "location_key")
    per_order = joined.groupBy("state", "order_id").agg(
        F.sum("sales").alias("s"), F.sum("profit").alias("p"), F.count(F.lit(1)).alias("n"))
    agg = per_order.groupBy("state").agg(
        F.sum("n").cast("bigint").alias("negative_profit_lines"),
        money_sum("s").alias("sales_on_loss_lines"),
        money_sum("p").alias("profit_on_loss_lines"),
        F.count(F.lit(1)).alias("orders_with_loss_lines"))
    return agg.orderBy("profit_on_loss_lines", "state")


# -- customers --------------------------------------------------------------

def _customer_totals(wh: Warehouse) -> DataFrame:
    """Per customer: sales, profit, distinct orders (orders counted at order grain)."""
    return customer_orders(wh).groupBy("customer_key").agg(
        money_sum("sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
        F.count(F.lit(1)).alias("number_of_orders"))


def top_customers(wh: Warehouse, limit: int = 10) -> DataFrame:
    """Highest-selling customers with AOV = mean of the customer's order totals."""
    # customer_key follows customer_id order, so it is the id tie-breaker.
    order = [F.col("total_sales").desc(), F.col("customer_key")]
    top = _customer_totals(wh).orderBy(*order).limit(limit)
    return top.join(wh.dim_customer, "customer_key").select(
        "customer_id", "customer_name", "segment", "total_sales", "total_profit",
        "number_of_orders",
        mean_amount("total_sales", "number_of_orders").alias("average_order_value"),
    ).orderBy(F.col("total_sales").desc(), "customer_id")


def frequent_customers(wh: Warehouse, limit: int = 10) -> DataFrame:
    order = [F.col("number_of_orders").desc(), F.col("total_sales").desc(), F.col("customer_key")]
    top = _customer_totals(wh).orderBy(*order).limit(limit)
    return top.join(wh.dim_customer, "customer_key").select(
        "customer_id", "customer_name", "segment", "number_of_orders", "total_sales",
        "total_profit",
    ).orderBy(F.col("number_of_orders").desc(), F.col("total_sales").desc(), "customer_id")


def segment_performance(wh: Warehouse) -> DataFrame:
    per = customer_orders(wh).join(wh.dim_customer.select("customer_key", "segment"), "customer_key")
    by_order = per.groupBy("segment", "order_id").agg(
        F.sum("sales").alias("s"), F.sum("profit").alias("p"))
    orders = by_order.groupBy("segment").agg(
        money_sum("s").alias("total_sales"), money_sum("p").alias("total_profit"),
        F.count(F.lit(1)).alias("number_of_orders"))
    customers = per.select("segment", "customer_key").distinct().groupBy("segment").agg(
        F.count(F.lit(1)).alias("number_of_customers"))
    return orders.join(customers, "segment").select(
        "segment", "total_sales", "total_profit", "number_of_orders", "number_of_customers",
        margin_percent("total_profit", "total_sales").alias("profit_margin_percent"),
    ).orderBy(F.col("total_sales").desc(), "segment")


def customer_spend_tiers(wh: Warehouse) -> DataFrame:
    tiers = _customer_totals(wh).withColumn("spend_tier", spend_tier("total_sales"))
    agg = tiers.groupBy("spend_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("number_of_orders").cast("bigint").alias("customer_orders"),
        money_sum("total_sales", wide=True).alias("tier_sales"),
        money_sum("total_profit", wide=True).alias("tier_profit"))
    return agg.select(
        "spend_tier", "customers", "customer_orders", "tier_sales", "tier_profit",
        mean_amount("tier_sales", "customers").alias("average_customer_sales"),
    ).orderBy(spend_tier_rank("spend_tier"))


def repeat_customer_mix(wh: Warehouse) -> DataFrame:
    typed = _customer_totals(wh).withColumn(
        "customer_type",
        F.when(F.col("number_of_orders") == 1, F.lit("One-time")).otherwise(F.lit("Repeat")))
    agg = typed.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("number_of_orders").cast("bigint").alias("orders"),
        money_sum("total_sales", wide=True).alias("total_sales"),
        money_sum("total_profit", wide=True).alias("total_profit"))
    return agg.select(
        "customer_type", "customers", "orders", "total_sales", "total_profit",
        mean_amount("total_sales", "customers").alias("average_customer_sales"),
    ).orderBy("customer_type")


def top_customer_decile(wh: Warehouse) -> DataFrame:
    """First of ten equal buckets of customers by sales, with rank figures.

    Row numbers come from the distributed index; the tied rank of a sales
    value is the least row number holding it.  Only the first tenth is ranked
    in detail, since earlier ties always fall inside it.
    """
    totals = customer_orders(wh).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_count"),
        money_sum("sales").alias("total_sales"), money_sum("profit").alias("total_profit"))
    numbered = dense_index(totals, ["-total_sales", "customer_key"], "sales_row_number")
    n = totals.agg(F.count(F.lit(1))).scalar()
    first = numbered.filter(F.col("sales_row_number") <= F.ceil(n / F.lit(10)))
    ranks = first.groupBy("total_sales").agg(F.min("sales_row_number").alias("r"))
    ranked = first.join(ranks, "total_sales")
    pct = F.when(n == 1, dec(0).cast(PERCENT)).otherwise(
        exact_ratio(F.col("r") - 1, n - 1, scale=2, factor=100, num_scale=0, den_scale=0,
                    out=PERCENT))
    return ranked.join(wh.dim_customer, "customer_key").select(
        "customer_id", "customer_name", "segment", "order_count", "total_sales", "total_profit",
        F.lit(1).alias("sales_decile"), pct.alias("percent_rank_percent"),
        F.col("sales_row_number").cast("int").alias("sales_row_number"),
    ).orderBy("sales_row_number")


# -- time -------------------------------------------------------------------

def _order_period_totals(wh: Warehouse, by: dict) -> DataFrame:
    """Sums per period and order, so orders are counted once per period."""
    return wh.fact_sales.groupBy(*[c.alias(n) for n, c in by.items()], "order_id").agg(
        F.sum("sales").alias("s"), F.sum("profit").alias("p"), F.sum("quantity").alias("q"))


def annual_trend(wh: Warehouse) -> DataFrame:
    per = _order_period_totals(wh, {"year": key_year("order_date_key")})
    agg = per.groupBy("year").agg(
        money_sum("s").alias("total_sales"), money_sum("p").alias("total_profit"),
        F.sum("q").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("number_of_orders"))
    return agg.select(
        "year", "total_sales", "total_profit", "total_quantity", "number_of_orders",
        margin_percent("total_profit", "total_sales").alias("profit_margin_percent"),
    ).orderBy("year")


def quarterly_trend(wh: Warehouse) -> DataFrame:
    per = _order_period_totals(wh, {"year": key_year("order_date_key"),
                                    "quarter": key_quarter("order_date_key")})
    return per.groupBy("year", "quarter").agg(
        money_sum("s").alias("total_sales"), money_sum("p").alias("total_profit"),
        F.count(F.lit(1)).alias("number_of_orders")).orderBy("year", "quarter")


def monthly_trend(wh: Warehouse) -> DataFrame:
    per = _order_period_totals(wh, {"year": key_year("order_date_key"),
                                    "month": key_month("order_date_key")})
    agg = per.groupBy("year", "month").agg(
        money_sum("s").alias("total_sales"), money_sum("p").alias("total_profit"),
        F.count(F.lit(1)).alias("number_of_orders"))
    return agg.select(
        "year", "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
        "total_sales", "total_profit", "number_of_orders").orderBy("year", "month")


def monthly_totals(wh: Warehouse) -> DataFrame:
    """One row per order month with lines: month_start, sales and profit."""
    return wh.fact_sales.groupBy(key_month_start("order_date_key").alias("month_start")).agg(
        money_sum("sales").alias("month_sales"), money_sum("profit").alias("month_profit"))


# Windows over months run in one partition: one row per month, a few hundred
# rows for decades of data.
def _months() -> Window:
    return Window.orderBy("month_start")


def sales_growth(wh: Warehouse) -> DataFrame:
    """Month-over-month and year-over-year growth; offsets count observed months."""
    m = monthly_totals(wh)
    w = _months()
    prev = F.lag("month_sales", 1).over(w)
    year_ago = F.lag("month_sales", 12).over(w)
    nxt = F.lead("month_sales", 1).over(w)
    with_offsets = m.select("month_start", "month_sales", prev.alias("previous_month_sales"),
                            year_ago.alias("same_month_last_year_sales"),
                            nxt.alias("next_month_sales"))

    def growth(base: str):
        return exact_ratio(F.col("month_sales") - F.col(base), F.col(base), scale=2,
                           factor=100, out=PERCENT)

    return with_offsets.select(
        "month_start", "month_sales", "previous_month_sales",
        growth("previous_month_sales").alias("mom_growth_percent"),
        "same_month_last_year_sales",
        growth("same_month_last_year_sales").alias("yoy_growth_percent"),
        "next_month_sales").orderBy("month_start")


def running_totals_by_month(wh: Warehouse) -> DataFrame:
    m = monthly_totals(wh)
    upto = _months().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select(
        "month_start", "month_sales", "month_profit",
        F.sum("month_sales").over(upto).cast(MONEY_WIDE).alias("running_sales"),
        F.sum("month_profit").over(upto).cast(MONEY_WIDE).alias("running_profit"),
    ).orderBy("month_start")


def moving_average(wh: Warehouse) -> DataFrame:
    """Three-row moving averages; the first two windows are partial."""
    m = monthly_totals(wh)
    frame = _months().rowsBetween(-2, Window.currentRow)
    windowed = m.select(
        "month_start", "month_sales", "month_profit",
        F.count(F.lit(1)).over(frame).alias("months_in_average"),
        F.sum("month_sales").over(frame).alias("_s"),
        F.sum("month_profit").over(frame).alias("_p"))
    return windowed.select(
        "month_start", "month_sales", "month_profit", "months_in_average",
        mean_amount("_s", "months_in_average").alias("sales_3_month_average"),
        mean_amount("_p", "months_in_average").alias("profit_3_month_average"),
    ).orderBy("month_start")


# -- discounts and shipping -------------------------------------------------

def discount_bands(wh: Warehouse) -> DataFrame:
    banded = wh.fact_sales.withColumn("discount_band", discount_band("discount"))
    lines = banded.groupBy("discount_band").agg(
        F.count(F.lit(1)).alias("order_lines"),
        money_sum("sales").alias("total_sales"), money_sum("profit").alias("total_profit"),
        F.min("discount").alias("_lowest"))
    orders = banded.select("discount_band", "order_id").distinct().groupBy("discount_band").agg(
        F.count(F.lit(1)).alias("number_of_orders"))
    members = banded.select("discount_band", "product_key").distinct().groupBy("discount_band").agg(
        F.count(F.lit(1)).alias("product_members"))
    return lines.join(orders, "discount_band").join(members, "discount_band").select(
        "discount_band", "order_lines", "number_of_orders", "product_members",
        "total_sales", "total_profit",
        margin_percent("total_profit", "total_sales").alias("profit_margin_percent"),
        "_lowest").orderBy("_lowest").drop("_lowest")


def category_discount_profit(wh: Warehouse) -> DataFrame:
    per = wh.fact_sales.groupBy("product_key", "discount").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sales").alias("s"), F.sum("profit").alias("p"))
    joined = per.join(wh.dim_product.select("product_key", "category"), "product_key")
    agg = joined.groupBy("category", "discount").agg(
        F.sum("n").cast("bigint").alias("order_lines"),
        money_sum("s").alias("total_sales"), money_sum("p").alias("total_profit"))
    return agg.select(
        "category", "discount", "order_lines", "total_sales", "total_profit",
        margin_percent("total_profit", "total_sales").alias("profit_margin_percent"),
    ).orderBy("category", "discount")


def ship_mode_performance(wh: Warehouse) -> DataFrame:
    per = wh.fact_sales.groupBy("ship_mode", "order_id", "customer_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sales").alias("s"), F.sum("profit").alias("p"))
    lines = per.groupBy("ship_mode").agg(
        F.sum("n").cast("bigint").alias("order_lines"),
        money_sum("s").alias("total_sales"), money_sum("p").alias("total_profit"))
    orders = per.select("ship_mode", "order_id").distinct().groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("number_of_orders"))
    customers = per.select("ship_mode", "customer_key").distinct().groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("number_of_customers"))
    return lines.join(orders, "ship_mode").join(customers, "ship_mode").select(
        "ship_mode", "number_of_orders", "number_of_customers", "order_lines",
        "total_sales", "total_profit",
    ).orderBy(F.col("number_of_orders").desc(), "ship_mode")


def shipping_delay(wh: Warehouse) -> DataFrame:
    """Days from order to shipment per mode, taking each order's least delay."""
    delay = F.datediff(key_date("ship_date_key"), key_date("order_date_key"))
    per_order = wh.fact_sales.groupBy("order_id", "ship_mode").agg(F.min(delay).alias("d"))
    agg = per_order.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("number_of_orders"),
        F.sum("d").cast("bigint").alias("_days"),
        F.min("d").cast("int").alias("minimum_shipping_days"),
        F.max("d").cast("int").alias("maximum_shipping_days"))
    return agg.select(
        "ship_mode", "number_of_orders",
        exact_ratio("_days", "number_of_orders", scale=2, num_scale=0, den_scale=0,
                    out=PERCENT).alias("average_shipping_days"),
        "minimum_shipping_days", "maximum_shipping_days",
    ).orderBy("average_shipping_days", "ship_mode")


# -- rankings within and across groups --------------------------------------

def top_products_per_category(wh: Warehouse, top: int = 3) -> DataFrame:
    """Members ranked in the top three by profit within their category, ties kept.

    Filtering on ``rank`` alone lets Spark cut each group to its top rows
    before the shuffle; the dense rank and row number are added afterwards,
    over the few rows that remain.
    """
    members = member_totals(wh).join(wh.dim_product, "product_key")
    by_profit = Window.partitionBy("category").orderBy(F.col("total_profit").desc())
    kept = members.withColumn("profit_rank", F.rank().over(by_profit)).filter(
        F.col("profit_rank") <= top)
    tie_broken = Window.partitionBy("category").orderBy(F.col("total_profit").desc(), "product_key")
    return kept.select(
        "category", F.col("profit_rank").cast("int").alias("profit_rank"),
        F.dense_rank().over(by_profit).cast("int").alias("dense_profit_rank"),
        F.row_number().over(tie_broken).cast("int").alias("row_in_category"),
        "product_key", "product_id", "product_name", "total_profit", "total_sales",
    ).orderBy("category", "row_in_category")


def abc_classes(wh: Warehouse) -> DataFrame:
    """ABC classes by the sales accumulated before each member (sales desc, key)."""
    members = member_totals(wh).select("product_key", "total_sales")
    total = members.agg(F.sum("total_sales")).scalar()
    ran = running_totals(members, ["-total_sales", "product_key"], {"_upto": "total_sales"})
    before = F.col("_upto") - F.col("total_sales")
    cls = (F.when(before < dec("0.80") * total, F.lit("A: first ~80%"))
           .when(before < dec("0.95") * total, F.lit("B: next ~15%"))
           .otherwise(F.lit("C: final ~5%")))
    agg = ran.withColumn("abc_class", cls).groupBy("abc_class").agg(
        F.count(F.lit(1)).alias("product_members"),
        money_sum("total_sales", wide=True).alias("class_sales"))
    return agg.select(
        "abc_class", "product_members", "class_sales",
        share_percent(F.col("class_sales"), total).alias("portfolio_sales_percent"),
    ).orderBy("abc_class")


def _below_average(members: DataFrame, group: str, profit: str) -> DataFrame:
    """Members whose profit is strictly below their group's unrounded mean.

    ``profit * n < sum`` compares exactly, without dividing.
    """
    stats = members.groupBy(group).agg(F.sum(profit).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    joined = members.join(stats, group)
    return joined.filter(F.col(profit) * F.col("_n").cast("decimal(20,0)") < F.col("_sum"))


def below_category_average(wh: Warehouse, limit: int = 20) -> DataFrame:
    members = member_totals(wh).join(wh.dim_product, "product_key")
    below = _below_average(members, "category", "total_profit")
    order = [F.col("total_profit").asc(), F.col("product_key")]
    return below.orderBy(*order).limit(limit).select(
        *MEMBER, "total_profit",
        exact_ratio("_sum", "_n", scale=2, num_scale=4, den_scale=0, out=AVERAGE)
        .alias("category_average_product_profit"),
    ).orderBy(*order)


def _loss_groups(wh: Warehouse, by: list[str], with_orders: bool = False) -> DataFrame:
    """Loss lines and gross loss (sum of -profit over lines with profit < 0) per group."""
    dims = {"sub_category": ("product_key", wh.dim_product),
            "state": ("location_key", wh.dim_location)}
    key, dim = dims[by[0]]
    losses = wh.fact_sales.filter(F.col("profit") < 0)
    if with_orders:
        per = losses.groupBy(key, "order_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum(-F.col("profit")).alias("loss"))
    else:
        per = losses.groupBy(key).agg(
            F.count(F.lit(1)).alias("n"), F.sum(-F.col("profit")).alias("loss"))
    joined = per.join(dim.select(key, *by), key)
    aggs = [F.sum("n").cast("bigint").alias("loss_lines"),
            money_sum("loss").alias("loss_amount")]
    if with_orders:
        aggs.append(F.count_distinct("order_id").alias("orders_with_loss"))
    return joined.groupBy(*by).agg(*aggs)


def _loss_shares(groups: DataFrame, name: str, extra: list[str]) -> DataFrame:
    """Share and cumulative share of all losses, in loss order.

    One row per group with a loss; states and sub-categories number a few
    hundred at most, so the cumulative window runs in one partition.
    """
    kept = groups.filter(F.col("loss_amount") > 0)
    total = kept.agg(F.sum("loss_amount")).scalar()
    upto = Window.orderBy(F.col("loss_amount").desc(), name).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return kept.select(
        name, "loss_lines", *extra, "loss_amount",
        share_percent(F.col("loss_amount"), total).alias("share_of_all_losses_percent"),
        share_percent(F.sum("loss_amount").over(upto), total).alias("cumulative_loss_share_percent"),
    ).orderBy(F.col("loss_amount").desc(), name)


def loss_share_by_subcategory(wh: Warehouse) -> DataFrame:
    return _loss_shares(_loss_groups(wh, ["sub_category"]), "sub_category", [])


def loss_share_by_state(wh: Warehouse) -> DataFrame:
    return _loss_shares(_loss_groups(wh, ["state"], with_orders=True), "state",
                        ["orders_with_loss"])


def loss_share_by_product(wh: Warehouse, limit: int = 20) -> DataFrame:
    """The members with the largest gross losses, ranked, with shares of all losses.

    The first ``limit`` members are taken with a distributed top-k; ranks and
    cumulative shares over them equal those over all members because every
    member ahead of one of them is among them.
    """
    losses = wh.fact_sales.filter(F.col("profit") < 0).groupBy("product_key").agg(
        F.count(F.lit(1)).alias("loss_lines"), money_sum(-F.col("profit")).alias("loss_amount"))
    total = losses.agg(F.sum("loss_amount")).scalar()
    order = [F.col("loss_amount").desc(), F.col("product_key")]
    top = losses.filter(F.col("loss_amount") > 0).orderBy(*order).limit(limit)
    upto = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = top.select(
        "*", F.dense_rank().over(Window.orderBy(F.col("loss_amount").desc())).alias("loss_rank"),
        F.sum("loss_amount").over(upto).alias("_cumulative"))
    return ranked.join(wh.dim_product, "product_key").select(
        F.col("loss_rank").cast("int").alias("loss_rank"), *MEMBER, "loss_lines", "loss_amount",
        share_percent(F.col("loss_amount"), total).alias("share_of_all_losses_percent"),
        share_percent(F.col("_cumulative"), total).alias("cumulative_loss_share_percent"),
    ).orderBy(*order)
