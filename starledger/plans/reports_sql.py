"""DuckDB statements of the reports, views, routines and lookups.

Each constant is the full query over the raw tables: the star schema of
``star_schema_sql`` followed by the report's SELECT.  Tests compare them with
the Spark results; ratios use exact integer rounding on both sides.
"""

from starledger.plans.star_schema_sql import STAR_SCHEMA, ratio, strip

M = "DECIMAL(24,4)"
W = "DECIMAL(34,4)"


def margin(p: str = "total_profit", s: str = "total_sales") -> str:
    return ratio(p, s, 2, 100)


def mean(total: str, n: str) -> str:
    return ratio(total, n, 2, 1, 4, 0, "DECIMAL(20,2)")


EXECUTIVE_KPIS = STAR_SCHEMA + f"""
, o AS (SELECT order_id, sum(sales) s, sum(profit) p, sum(quantity) q,
               count(*) FILTER (WHERE profit < 0) l, min(order_date_key) f, max(order_date_key) t
        FROM fact_sales GROUP BY 1)
, g AS (SELECT min(f) f, max(t) t, CAST(sum(s) AS {M}) total_sales, CAST(sum(p) AS {M}) total_profit,
               CAST(sum(q) AS BIGINT) total_quantity, count(*) total_orders,
               CAST(sum(l) AS BIGINT) negative_profit_lines FROM o)
SELECT strptime(CAST(f AS VARCHAR), '%Y%m%d')::DATE first_order_date,
       strptime(CAST(t AS VARCHAR), '%Y%m%d')::DATE last_order_date,
       total_sales, total_profit, total_quantity, total_orders,
       {mean("total_sales", "total_orders")} average_order_value,
       {margin()} profit_margin_percent, negative_profit_lines
FROM g
"""

_MEMBER = f"""
, mt AS (SELECT product_key, CAST(sum(sales) AS {M}) total_sales, CAST(sum(profit) AS {M}) total_profit,
                CAST(sum(quantity) AS BIGINT) total_quantity, count(*) order_lines,
                count(*) FILTER (WHERE profit < 0) negative_profit_lines
         FROM fact_sales GROUP BY 1)
, mp AS (SELECT * FROM mt JOIN dim_product USING (product_key))
"""

CATEGORY_PERFORMANCE = STAR_SCHEMA + _MEMBER + f"""
SELECT category, sub_category, CAST(sum(total_sales) AS {M}) total_sales,
       CAST(sum(total_profit) AS {M}) total_profit, CAST(sum(total_quantity) AS BIGINT) total_quantity,
       {margin("sum(total_profit)", "sum(total_sales)")} profit_margin_percent
FROM mp GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_SALES = STAR_SCHEMA + _MEMBER + """
SELECT product_key, product_id, product_name, category, sub_category, total_sales, total_profit, order_lines
FROM mp ORDER BY total_sales DESC, product_key LIMIT 10
"""

TOP_PRODUCTS_BY_PROFIT = STAR_SCHEMA + _MEMBER + f"""
SELECT product_key, product_id, product_name, category, sub_category, total_profit, total_sales,
       {margin()} profit_margin_percent
FROM mp ORDER BY total_profit DESC, product_key LIMIT 10
"""

LOSS_MAKING_PRODUCTS = STAR_SCHEMA + _MEMBER + """
SELECT product_key, product_id, product_name, category, sub_category, total_profit, total_sales, order_lines
FROM mp WHERE total_profit < 0 ORDER BY total_profit, product_key LIMIT 15
"""

UNPROFITABLE_CATEGORIES = STAR_SCHEMA + _MEMBER + f"""
SELECT * FROM (
  SELECT category, CAST(sum(total_sales) AS {M}) total_sales, CAST(sum(total_profit) AS {M}) total_profit,
         CAST(sum(negative_profit_lines) AS BIGINT) negative_profit_lines,
         {margin("sum(total_profit)", "sum(total_sales)")} profit_margin_percent
  FROM mp GROUP BY 1) WHERE total_profit < 0
"""

_PLACE = f"""
, pl AS (SELECT f.*, l.region, l.state, l.city FROM fact_sales f JOIN dim_location l USING (location_key))
"""

TOP_CITIES = STAR_SCHEMA + _PLACE + f"""
SELECT region, state, city, CAST(sum(sales) AS {M}) total_sales, CAST(sum(profit) AS {M}) total_profit,
       {margin("sum(profit)", "sum(sales)")} profit_margin_percent
FROM pl GROUP BY 1, 2, 3 ORDER BY total_sales DESC, state, city, region LIMIT 20
"""

STATE_PERFORMANCE = STAR_SCHEMA + _PLACE + f"""
SELECT region, state, CAST(sum(sales) AS {M}) total_sales, CAST(sum(profit) AS {M}) total_profit,
       CAST(sum(quantity) AS BIGINT) total_quantity, {margin("sum(profit)", "sum(sales)")} profit_margin_percent
FROM pl GROUP BY 1, 2
"""

LOSS_MAKING_CITIES = STAR_SCHEMA + _PLACE + f"""
SELECT region, state, city, CAST(sum(sales) AS {M}) total_sales, CAST(sum(profit) AS {M}) total_profit,
       count(*) FILTER (WHERE profit < 0) negative_profit_lines
FROM pl GROUP BY 1, 2, 3 HAVING sum(profit) < 0
ORDER BY total_profit, region, state, city LIMIT 20
"""

LOSS_LINES_BY_STATE = STAR_SCHEMA + _PLACE + f"""
SELECT state, count(*) negative_profit_lines, CAST(sum(sales) AS {M}) sales_on_loss_lines,
       CAST(sum(profit) AS {M}) profit_on_loss_lines, count(DISTINCT order_id) orders_with_loss_lines
FROM pl WHERE profit < 0 GROUP BY 1
"""

_CUSTOMER = f"""
, ct AS (SELECT customer_key, CAST(sum(sales) AS {M}) total_sales, CAST(sum(profit) AS {M}) total_profit,
                count(DISTINCT order_id) number_of_orders
         FROM fact_sales GROUP BY 1)
, cc AS (SELECT * FROM ct JOIN dim_customer USING (customer_key))
"""

TOP_CUSTOMERS = STAR_SCHEMA + _CUSTOMER + f"""
SELECT customer_id, customer_name, segment, total_sales, total_profit, number_of_orders,
       {mean("total_sales", "number_of_orders")} average_order_value
FROM cc ORDER BY total_sales DESC, customer_id LIMIT 10
"""

FREQUENT_CUSTOMERS = STAR_SCHEMA + _CUSTOMER + """
SELECT customer_id, customer_name, segment, number_of_orders, total_sales, total_profit
FROM cc ORDER BY number_of_orders DESC, total_sales DESC, customer_id LIMIT 10
"""

SEGMENT_PERFORMANCE = STAR_SCHEMA + f"""
SELECT c.segment, CAST(sum(f.sales) AS {M}) total_sales, CAST(sum(f.profit) AS {M}) total_profit,
       count(DISTINCT f.order_id) number_of_orders, count(DISTINCT f.customer_key) number_of_customers,
       {margin("sum(f.profit)", "sum(f.sales)")} profit_margin_percent
FROM fact_sales f JOIN dim_customer c USING (customer_key) GROUP BY 1
"""

CUSTOMER_SPEND_TIERS = STAR_SCHEMA + _CUSTOMER + f"""
, t AS (SELECT *, CASE WHEN total_sales >= 5000 THEN 'High (>= 5000)'
                       WHEN total_sales >= 1000 THEN 'Medium (1000-4999.99)' ELSE 'Low (< 1000)' END spend_tier
        FROM ct)
SELECT spend_tier, count(*) customers, CAST(sum(number_of_orders) AS BIGINT) customer_orders,
       CAST(sum(total_sales) AS {W}) tier_sales, CAST(sum(total_profit) AS {W}) tier_profit,
       {mean("sum(total_sales)", "count(*)")} average_customer_sales
FROM t GROUP BY 1
"""

REPEAT_CUSTOMER_MIX = STAR_SCHEMA + _CUSTOMER + f"""
, t AS (SELECT *, CASE WHEN number_of_orders = 1 THEN 'One-time' ELSE 'Repeat' END customer_type FROM ct)
SELECT customer_type, count(*) customers, CAST(sum(number_of_orders) AS BIGINT) orders,
       CAST(sum(total_sales) AS {W}) total_sales, CAST(sum(total_profit) AS {W}) total_profit,
       {mean("sum(total_sales)", "count(*)")} average_customer_sales
FROM t GROUP BY 1
"""

TOP_CUSTOMER_DECILE = STAR_SCHEMA + _CUSTOMER + f"""
, r AS (SELECT *, row_number() OVER (ORDER BY total_sales DESC, customer_key) rn,
               rank() OVER (ORDER BY total_sales DESC) rk, count(*) OVER () n
        FROM cc)
SELECT customer_id, customer_name, segment, number_of_orders order_count, total_sales, total_profit,
       1 sales_decile,
       CASE WHEN n = 1 THEN CAST(0 AS DECIMAL(12,2)) ELSE {ratio("rk - 1", "n - 1", 2, 100, 0, 0)} END
         percent_rank_percent,
       CAST(rn AS INTEGER) sales_row_number
FROM r WHERE rn <= CAST(ceil(n / 10.0) AS BIGINT)
"""

_ORDER_PERIODS = """
, op AS (SELECT order_id, order_date_key // 10000 AS "year", (order_date_key // 100) % 100 AS "month",
                sales, profit, quantity FROM fact_sales)
"""

ANNUAL_TREND = STAR_SCHEMA + _ORDER_PERIODS + f"""
SELECT CAST("year" AS INTEGER) AS "year", CAST(sum(sales) AS {M}) total_sales, CAST(sum(profit) AS {M}) total_profit,
       CAST(sum(quantity) AS BIGINT) total_quantity, count(DISTINCT order_id) number_of_orders,
       {margin("sum(profit)", "sum(sales)")} profit_margin_percent
FROM op GROUP BY 1
"""

QUARTERLY_TREND = STAR_SCHEMA + _ORDER_PERIODS + f"""
SELECT CAST("year" AS INTEGER) AS "year", CAST(("month" - 1) // 3 + 1 AS INTEGER) AS "quarter",
       CAST(sum(sales) AS {M}) total_sales, CAST(sum(profit) AS {M}) total_profit,
       count(DISTINCT order_id) number_of_orders
FROM op GROUP BY 1, 2
"""

MONTHLY_TREND = STAR_SCHEMA + _ORDER_PERIODS + f"""
SELECT CAST("year" AS INTEGER) AS "year", CAST("month" AS INTEGER) AS "month",
       strftime(make_date(CAST("year" AS INTEGER), CAST("month" AS INTEGER), 1), '%B') AS month_name,
       CAST(sum(sales) AS {M}) total_sales, CAST(sum(profit) AS {M}) total_profit,
       count(DISTINCT order_id) number_of_orders
FROM op GROUP BY 1, 2
"""

_MONTHS = f"""
, mm AS (SELECT make_date(CAST(order_date_key // 10000 AS INTEGER), CAST((order_date_key // 100) % 100 AS INTEGER), 1)
                  AS month_start,
                CAST(sum(sales) AS {M}) month_sales, CAST(sum(profit) AS {M}) month_profit
         FROM fact_sales GROUP BY 1)
"""

SALES_GROWTH = STAR_SCHEMA + _MONTHS + f"""
, w AS (SELECT month_start, month_sales,
               lag(month_sales, 1) OVER (ORDER BY month_start) previous_month_sales,
               lag(month_sales, 12) OVER (ORDER BY month_start) same_month_last_year_sales,
               lead(month_sales, 1) OVER (ORDER BY month_start) next_month_sales
        FROM mm)
SELECT month_start, month_sales, previous_month_sales,
       {ratio("month_sales - previous_month_sales", "previous_month_sales", 2, 100)} mom_growth_percent,
       same_month_last_year_sales,
       {ratio("month_sales - same_month_last_year_sales", "same_month_last_year_sales", 2, 100)} yoy_growth_percent,
       next_month_sales
FROM w
"""

RUNNING_TOTALS = STAR_SCHEMA + _MONTHS + f"""
SELECT month_start, month_sales, month_profit,
       CAST(sum(month_sales) OVER (ORDER BY month_start ROWS UNBOUNDED PRECEDING) AS {W}) running_sales,
       CAST(sum(month_profit) OVER (ORDER BY month_start ROWS UNBOUNDED PRECEDING) AS {W}) running_profit
FROM mm
"""

MOVING_AVERAGE = STAR_SCHEMA + _MONTHS + f"""
, w AS (SELECT month_start, month_sales, month_profit,
               count(*) OVER (ORDER BY month_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) months_in_average,
               sum(month_sales) OVER (ORDER BY month_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) s3,
               sum(month_profit) OVER (ORDER BY month_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) p3
        FROM mm)
SELECT month_start, month_sales, month_profit, months_in_average,
       {mean("s3", "months_in_average")} sales_3_month_average,
       {mean("p3", "months_in_average")} profit_3_month_average
FROM w
"""

DISCOUNT_BANDS = STAR_SCHEMA + f"""
, b AS (SELECT *, CASE WHEN discount = 0 THEN 'No discount' WHEN discount <= 0.20 THEN 'Low (0.01-0.20)'
                       WHEN discount <= 0.40 THEN 'Medium (0.21-0.40)' ELSE 'High (over 0.40)' END discount_band
        FROM fact_sales)
SELECT discount_band, count(*) order_lines, count(DISTINCT order_id) number_of_orders,
       count(DISTINCT product_key) product_members, CAST(sum(sales) AS {M}) total_sales,
       CAST(sum(profit) AS {M}) total_profit, {margin("sum(profit)", "sum(sales)")} profit_margin_percent
FROM b GROUP BY 1
"""

CATEGORY_DISCOUNT_PROFIT = STAR_SCHEMA + f"""
SELECT p.category, f.discount, count(*) order_lines, CAST(sum(f.sales) AS {M}) total_sales,
       CAST(sum(f.profit) AS {M}) total_profit, {margin("sum(f.profit)", "sum(f.sales)")} profit_margin_percent
FROM fact_sales f JOIN dim_product p USING (product_key) GROUP BY 1, 2
"""

SHIP_MODE_PERFORMANCE = STAR_SCHEMA + f"""
SELECT ship_mode, count(DISTINCT order_id) number_of_orders, count(DISTINCT customer_key) number_of_customers,
       count(*) order_lines, CAST(sum(sales) AS {M}) total_sales, CAST(sum(profit) AS {M}) total_profit
FROM fact_sales GROUP BY 1
"""

SHIPPING_DELAY = STAR_SCHEMA + f"""
, d AS (SELECT order_id, ship_mode, min(datediff('day', order_date, ship_date)) delay
        FROM detail GROUP BY 1, 2)
SELECT ship_mode, count(*) number_of_orders,
       {ratio("sum(delay)", "count(*)", 2, 1, 0, 0)} average_shipping_days,
       CAST(min(delay) AS INTEGER) minimum_shipping_days, CAST(max(delay) AS INTEGER) maximum_shipping_days
FROM d GROUP BY 1
"""

TOP_PRODUCTS_PER_CATEGORY = STAR_SCHEMA + _MEMBER + """
, r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY total_profit DESC) profit_rank,
               dense_rank() OVER (PARTITION BY category ORDER BY total_profit DESC) dense_profit_rank,
               row_number() OVER (PARTITION BY category ORDER BY total_profit DESC, product_key) row_in_category
        FROM mp)
SELECT category, CAST(profit_rank AS INTEGER) profit_rank, CAST(dense_profit_rank AS INTEGER) dense_profit_rank,
       CAST(row_in_category AS INTEGER) row_in_category, product_key, product_id, product_name,
       total_profit, total_sales
FROM r WHERE profit_rank <= 3
"""

ABC_CLASSES = STAR_SCHEMA + _MEMBER + f"""
, c AS (SELECT product_key, total_sales,
               coalesce(sum(total_sales) OVER (ORDER BY total_sales DESC, product_key
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) before,
               sum(total_sales) OVER () t
        FROM mt)
, k AS (SELECT *, CASE WHEN before < 0.80 * t THEN 'A: first ~80%'
                       WHEN before < 0.95 * t THEN 'B: next ~15%' ELSE 'C: final ~5%' END abc_class FROM c)
SELECT abc_class, count(*) product_members, CAST(sum(total_sales) AS {W}) class_sales,
       {ratio("sum(total_sales)", "max(t)", 2, 100)} portfolio_sales_percent
FROM k GROUP BY 1
"""

BELOW_CATEGORY_AVERAGE = STAR_SCHEMA + _MEMBER + f"""
, a AS (SELECT category, sum(total_profit) s, count(*) n FROM mp GROUP BY 1)
SELECT product_key, product_id, product_name, mp.category, sub_category, total_profit,
       {ratio("a.s", "a.n", 2, 1, 4, 0, "DECIMAL(20,2)")} category_average_product_profit
FROM mp JOIN a USING (category)
WHERE total_profit * a.n < a.s
ORDER BY total_profit, product_key LIMIT 20
"""

_LOSS = """
, lo AS (SELECT d.*, -d.profit AS loss FROM detail d WHERE d.profit < 0)
"""


def _share(name: str, extra: str = "") -> str:
    return f"""
, g AS (SELECT {name}, count(*) loss_lines{extra}, CAST(sum(loss) AS {M}) loss_amount FROM lo GROUP BY 1)
, s AS (SELECT *, sum(loss_amount) OVER () total,
               sum(loss_amount) OVER (ORDER BY loss_amount DESC, {name} ROWS UNBOUNDED PRECEDING) cum
        FROM g WHERE loss_amount > 0)
"""


LOSS_SHARE_BY_SUBCATEGORY = STAR_SCHEMA + _LOSS.replace("d.*", "d.product_subcategory AS sub_category, d.profit") + _share("sub_category") + f"""
SELECT sub_category, loss_lines, loss_amount, {ratio("loss_amount", "total", 2, 100)} share_of_all_losses_percent,
       {ratio("cum", "total", 2, 100)} cumulative_loss_share_percent
FROM s
"""

LOSS_SHARE_BY_STATE = STAR_SCHEMA + _LOSS + _share("state", ", count(DISTINCT order_id) orders_with_loss") + f"""
SELECT state, loss_lines, orders_with_loss, loss_amount,
       {ratio("loss_amount", "total", 2, 100)} share_of_all_losses_percent,
       {ratio("cum", "total", 2, 100)} cumulative_loss_share_percent
FROM s
"""

LOSS_SHARE_BY_PRODUCT = STAR_SCHEMA + _LOSS + f"""
, g AS (SELECT product_key, count(*) loss_lines, CAST(sum(loss) AS {M}) loss_amount FROM lo GROUP BY 1)
, s AS (SELECT *, sum(loss_amount) OVER () total,
               sum(loss_amount) OVER (ORDER BY loss_amount DESC, product_key ROWS UNBOUNDED PRECEDING) cum,
               dense_rank() OVER (ORDER BY loss_amount DESC) loss_rank
        FROM g)
SELECT CAST(loss_rank AS INTEGER) loss_rank, product_key, product_id, product_name, category, sub_category,
       loss_lines, loss_amount, {ratio("loss_amount", "total", 2, 100)} share_of_all_losses_percent,
       {ratio("cum", "total", 2, 100)} cumulative_loss_share_percent
FROM s JOIN dim_product USING (product_key)
WHERE loss_amount > 0 ORDER BY loss_amount DESC, product_key LIMIT 20
"""

VW_SALES_DETAIL = STAR_SCHEMA + """
SELECT sales_key, source_row_id, order_id, order_date, ship_date, ship_mode, customer_key, customer_id,
       customer_name, customer_segment, product_key, product_id, product_name, product_category,
       product_subcategory, location_key, country, state, city, postal_code, region, sales, quantity,
       discount, profit, order_year, order_quarter, order_month, order_month_name, order_is_weekend
FROM detail
"""

_ORDER_SUMMARY = f"""
, os AS (SELECT order_id, min(order_date) order_date, min(ship_date) ship_date,
                CAST(datediff('day', min(order_date), min(ship_date)) AS INTEGER) shipping_delay_days,
                min(customer_key) customer_key, min(customer_id) customer_id, min(customer_name) customer_name,
                min(customer_segment) customer_segment, min(ship_mode) ship_mode, min(region) region,
                min(state) state, CAST(sum(sales) AS {M}) total_sales, CAST(sum(profit) AS {M}) total_profit,
                CAST(sum(quantity) AS BIGINT) total_quantity, count(*) number_of_lines
         FROM detail GROUP BY 1)
"""

VW_ORDER_SUMMARY = STAR_SCHEMA + _ORDER_SUMMARY + "SELECT * FROM os"

VW_MONTHLY_KPIS = STAR_SCHEMA + _ORDER_SUMMARY + f"""
SELECT dd.year order_year, dd.month order_month, dd.month_name,
       CAST(sum(total_sales) AS {W}) total_sales, CAST(sum(total_profit) AS {W}) total_profit,
       {margin("sum(total_profit)", "sum(total_sales)")} profit_margin_percent,
       CAST(sum(total_quantity) AS BIGINT) total_quantity, count(*) number_of_orders,
       {mean("sum(total_sales)", "count(*)")} average_order_value
FROM os JOIN dim_date dd ON dd.full_date = os.order_date GROUP BY 1, 2, 3
"""

VW_CUSTOMER_KPIS = STAR_SCHEMA + _ORDER_SUMMARY + f"""
, g AS (SELECT customer_key, CAST(sum(total_sales) AS {W}) total_sales, CAST(sum(total_profit) AS {W}) total_profit,
               count(*) number_of_orders, min(order_date) first_order_date, max(order_date) last_order_date
        FROM os GROUP BY 1)
SELECT g.customer_key, c.customer_id, c.customer_name, c.segment customer_segment, total_sales, total_profit,
       number_of_orders, {mean("total_sales", "number_of_orders")} average_order_value,
       first_order_date, last_order_date,
       CASE WHEN total_sales >= 5000 THEN 'High (>= 5000)' WHEN total_sales >= 1000 THEN 'Medium (1000-4999.99)'
            ELSE 'Low (< 1000)' END customer_value_tier
FROM g JOIN dim_customer c USING (customer_key)
"""

_PRODUCT_VIEW = f"""
, pv AS (SELECT product_key, product_id, product_name, product_category, product_subcategory,
                CAST(sum(sales) AS {M}) total_sales, CAST(sum(profit) AS {M}) total_profit,
                {margin("sum(profit)", "sum(sales)")} profit_margin_percent,
                CAST(sum(quantity) AS BIGINT) total_quantity, count(*) number_of_lines,
                count(*) FILTER (WHERE profit < 0) negative_profit_lines, sum(profit) < 0 is_loss_making
         FROM detail GROUP BY 1, 2, 3, 4, 5)
"""

VW_PRODUCT_PERFORMANCE = STAR_SCHEMA + _PRODUCT_VIEW + "SELECT * FROM pv"

_REGION_VIEW = f"""
, rv AS (SELECT region, state, product_category, CAST(sum(sales) AS {M}) total_sales,
                CAST(sum(profit) AS {M}) total_profit, {margin("sum(profit)", "sum(sales)")} profit_margin_percent,
                count(*) number_of_lines, count(*) FILTER (WHERE profit < 0) negative_profit_lines,
                {ratio("count(*) FILTER (WHERE profit < 0)", "count(*)", 2, 100, 0, 0)} negative_profit_line_share_percent
         FROM detail GROUP BY 1, 2, 3)
"""

VW_CATEGORY_REGION_PROFITABILITY = STAR_SCHEMA + _REGION_VIEW + "SELECT * FROM rv"

DASHBOARD_DRILLDOWN = STAR_SCHEMA + f"""
, w AS (SELECT f.*, f.order_date_key // 10000 y, f.order_date_key // 100 % 100 m, l.region, l.state, p.category, p.sub_category
        FROM fact_sales f JOIN dim_location l USING (location_key) JOIN dim_product p USING (product_key))
, d AS (SELECT CAST(y AS INTEGER) order_year, CAST(m AS INTEGER) order_month, region, state, category, sub_category,
               count(*) number_of_lines, count(DISTINCT order_id) number_of_orders,
               count(DISTINCT customer_key) number_of_customers, CAST(sum(quantity) AS BIGINT) total_quantity,
               CAST(sum(sales) AS {M}) total_sales, CAST(sum(profit) AS {M}) total_profit
        FROM w GROUP BY ROLLUP (y, m), ROLLUP (region, state), ROLLUP (category, sub_category)
        HAVING count(*) > 0)
SELECT *, {margin()} profit_margin_percent FROM d
"""

ORDER_RANGE_TOTALS = STAR_SCHEMA + f"""
SELECT count(*) lines, CAST(sum(sales) AS {M}) sales, CAST(sum(profit) AS {M}) profit
FROM fact_sales WHERE order_date_key >= 20210101 AND order_date_key < 20220101
"""

SHIP_RANGE_TOTALS = STAR_SCHEMA + f"""
SELECT count(*) lines, CAST(sum(sales) AS {M}) sales
FROM fact_sales WHERE ship_date_key >= 20231001 AND ship_date_key < 20240101
"""

CUSTOMER_LOOKUP = STAR_SCHEMA + f"""
SELECT customer_id, CAST(sum(sales) AS {M}) sales, CAST(sum(profit) AS {M}) profit
FROM fact_sales JOIN dim_customer USING (customer_key) WHERE customer_id = 'KV-00000000' GROUP BY 1
"""

MONTH_LINES = STAR_SCHEMA + """
SELECT source_row_id, sales, profit FROM fact_sales
WHERE order_date_key >= 20220301 AND order_date_key < 20220401
"""

_FIRST = """
, first_line AS (SELECT * FROM detail ORDER BY sales_key LIMIT 1)
"""

PRODUCT_LOOKUP = STAR_SCHEMA + _FIRST + f"""
SELECT product_key, product_id, product_name, CAST(sum(sales) AS {M}) sales, CAST(sum(profit) AS {M}) profit
FROM detail WHERE product_id = (SELECT product_id FROM first_line) GROUP BY 1, 2, 3
"""

ORDER_DETAIL_LINES = STAR_SCHEMA + _FIRST + """
SELECT source_row_id, order_id, sales, profit FROM fact_sales
WHERE order_id = (SELECT order_id FROM first_line)
"""

STATE_CATEGORY_SLICE = STAR_SCHEMA + _REGION_VIEW + _FIRST + """
SELECT region, state, product_category, total_sales, total_profit FROM rv
WHERE state = (SELECT state FROM first_line) AND product_category = (SELECT product_category FROM first_line)
"""

STATE_CATEGORY_TOTALS = STAR_SCHEMA + _FIRST + f"""
SELECT state, product_category, CAST(sum(sales) AS {M}) total_sales, CAST(sum(profit) AS {M}) total_profit
FROM detail
WHERE state = (SELECT state FROM first_line) AND product_category = (SELECT product_category FROM first_line)
GROUP BY 1, 2
"""

BELOW_AVERAGE_PRODUCTS = STAR_SCHEMA + _PRODUCT_VIEW + """
, a AS (SELECT product_category, sum(total_profit) s, count(*) n FROM pv GROUP BY 1)
SELECT product_key, product_id, product_name, pv.product_category, total_profit,
       CAST(CAST(a.s AS DECIMAL(38,10)) / a.n AS DOUBLE) category_average_profit
FROM pv JOIN a USING (product_category)
WHERE total_profit * a.n < a.s
ORDER BY total_profit, product_key LIMIT 20
"""

_REQUESTS = """
, req AS (SELECT request_id, start_date, end_date, period, category want_category, region want_region,
                 CASE WHEN start_date > end_date THEN '22007' END range_error
          FROM kpi_requests)
, kept AS (SELECT r.request_id, d.order_id, d.sales, d.profit, d.quantity, d.customer_id, d.order_date
           FROM req r JOIN detail d
             ON r.range_error IS NULL
            AND (r.start_date IS NULL OR d.order_date >= r.start_date)
            AND (r.end_date IS NULL OR d.order_date <= r.end_date)
            AND (r.want_category IS NULL OR d.product_category = r.want_category)
            AND (r.want_region IS NULL OR d.region = r.want_region))
, ro AS (SELECT request_id, order_id, sum(sales) s, sum(profit) p, sum(quantity) q,
                count(*) FILTER (WHERE profit < 0) l, min(customer_id) c, min(order_date) od
         FROM kept GROUP BY 1, 2)
"""

CALCULATE_KPIS = STAR_SCHEMA + _REQUESTS + f"""
, m AS (SELECT request_id, CAST(sum(s) AS {M}) total_sales, CAST(sum(p) AS {M}) total_profit,
               CAST(sum(q) AS BIGINT) total_quantity, count(*) number_of_orders,
               count(DISTINCT c) number_of_customers, CAST(sum(l) AS BIGINT) loss_making_lines
        FROM ro GROUP BY 1)
SELECT r.request_id, r.range_error error_code,
       CASE WHEN r.range_error IS NULL THEN coalesce(m.total_sales, 0) END::{M} total_sales,
       CASE WHEN r.range_error IS NULL THEN coalesce(m.total_profit, 0) END::{M} total_profit,
       {margin("m.total_profit", "m.total_sales")} profit_margin_percent,
       CASE WHEN r.range_error IS NULL THEN coalesce(m.total_quantity, 0) END::BIGINT total_quantity,
       CASE WHEN r.range_error IS NULL THEN coalesce(m.number_of_orders, 0) END::BIGINT number_of_orders,
       CASE WHEN r.range_error IS NULL THEN coalesce(m.number_of_customers, 0) END::BIGINT number_of_customers,
       {mean("m.total_sales", "m.number_of_orders")} average_order_value,
       CASE WHEN r.range_error IS NULL THEN coalesce(m.loss_making_lines, 0) END::BIGINT loss_making_lines
FROM req r LEFT JOIN m USING (request_id)
"""

KPI_BY_PERIOD = STAR_SCHEMA + _REQUESTS + f"""
, g AS (SELECT request_id, lower({strip("period")}) grain,
               coalesce(range_error,
                        CASE WHEN lower({strip("period")})
                                  IN ('year', 'quarter', 'month') THEN NULL ELSE '22023' END) error_code
        FROM req)
, po AS (SELECT ro.*, g.grain, CAST(date_trunc(g.grain, ro.od) AS DATE) period_start
         FROM ro JOIN g USING (request_id) WHERE g.error_code IS NULL)
, m AS (SELECT request_id, grain, period_start, CAST(sum(s) AS {M}) total_sales, CAST(sum(p) AS {M}) total_profit,
               CAST(sum(q) AS BIGINT) total_quantity, count(*) number_of_orders,
               count(DISTINCT c) number_of_customers, CAST(sum(l) AS BIGINT) loss_making_lines
        FROM po GROUP BY 1, 2, 3)
SELECT request_id, CAST(NULL AS VARCHAR) error_code, period_start,
       CAST(year(period_start) AS INTEGER) period_year,
       CASE WHEN grain <> 'year' THEN CAST(quarter(period_start) AS INTEGER) END period_quarter,
       CASE WHEN grain = 'month' THEN CAST(month(period_start) AS INTEGER) END period_month,
       total_sales, total_profit, {margin()} profit_margin_percent, total_quantity, number_of_orders,
       number_of_customers, {mean("total_sales", "number_of_orders")} average_order_value, loss_making_lines
FROM m
UNION ALL
SELECT request_id, error_code, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM g WHERE error_code IS NOT NULL
"""

_VIEW_GRAIN = {
    "vw_sales_detail": ("detail", "sales_key", "sales", "profit"),
    "vw_order_summary": ("os", "order_id", "total_sales", "total_profit"),
    "vw_monthly_kpis": ("mk", "order_year, order_month", "total_sales", "total_profit"),
    "vw_customer_kpis": ("ck", "customer_key", "total_sales", "total_profit"),
    "vw_product_performance": ("pv", "product_key", "total_sales", "total_profit"),
    "vw_category_region_profitability": ("rv", "region, state, product_category", "total_sales", "total_profit"),
}

_MONTHLY_VIEW = ", mk AS (" + VW_MONTHLY_KPIS[len(STAR_SCHEMA + _ORDER_SUMMARY):] + ")"
_CUSTOMER_VIEW = VW_CUSTOMER_KPIS[len(STAR_SCHEMA + _ORDER_SUMMARY):]
_CUSTOMER_VIEW = ", " + _CUSTOMER_VIEW.strip()[1:].strip().replace(
    "\nSELECT g.customer_key", "\n, ck AS (SELECT g.customer_key", 1) + ")"

CHECK_VIEW_GRAIN = (STAR_SCHEMA + _ORDER_SUMMARY + _PRODUCT_VIEW + _REGION_VIEW + _MONTHLY_VIEW
                    + _CUSTOMER_VIEW + """
, fact AS (SELECT CAST(sum(sales) AS DECIMAL(24,4)) AS fs, CAST(sum(profit) AS DECIMAL(24,4)) AS fp FROM fact_sales)
, v AS (""" + "\nUNION ALL ".join(
    f"""SELECT '{name}' AS view_name, (SELECT count(*) FROM {cte}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT {grain} FROM {cte})) AS distinct_grain,
       (SELECT CAST(sum({s}) AS DECIMAL(38,4)) FROM {cte}) AS view_sales,
       (SELECT CAST(sum({p}) AS DECIMAL(38,4)) FROM {cte}) AS view_profit"""
    for name, (cte, grain, s, p) in _VIEW_GRAIN.items()) + """)
SELECT view_name, row_count, distinct_grain, view_sales, view_profit,
       (SELECT fs FROM fact) AS fact_sales, (SELECT fp FROM fact) AS fact_profit,
       row_count = distinct_grain AND view_sales = (SELECT fs FROM fact)
       AND view_profit = (SELECT fp FROM fact) AS passed
FROM v
""")
