"""The KPI routines as SQL table functions over the published warehouse.

``SELECT * FROM sp_calculate_kpis(DATE'2021-01-01', NULL, 'Furniture', 'North')``
returns one row, and ``SELECT * FROM fn_kpi_by_period(NULL, NULL, 'month')`` one
row per month with orders.  NULL means no filter, and category and region may be
left out.  A start after the end raises an error with the code 22007, an unknown
period one with 22023.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starledger.warehouse import Warehouse

_KPI_COLUMNS = """total_sales DECIMAL(24,4), total_profit DECIMAL(24,4), profit_margin_percent DECIMAL(12,2),
    total_quantity BIGINT, number_of_orders BIGINT, number_of_customers BIGINT, average_order_value DECIMAL(20,2),
    loss_making_lines BIGINT"""

# The fact holds dates as yyyymmdd numbers, so that a range of days is skipped to in storage.
_ORDERS = """
    SELECT f.order_id, SUM(f.sales) AS sales, SUM(f.profit) AS profit, SUM(f.quantity) AS quantity,
           MIN(f.customer_key) AS customer, COUNT_IF(f.profit < 0) AS loss_lines, MIN(f.order_date_key) AS first_day
    FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
         JOIN dim_location l ON f.location_key = l.location_key
    WHERE f.order_date_key >= COALESCE(CAST(DATE_FORMAT({name}.start_date, 'yyyyMMdd') AS INT), 0)
      AND f.order_date_key <= COALESCE(CAST(DATE_FORMAT({name}.end_date, 'yyyyMMdd') AS INT), 99999999)
      AND ({name}.category IS NULL OR p.category = {name}.category)
      AND ({name}.region IS NULL OR l.region = {name}.region)
    GROUP BY f.order_id"""

# Quotients are rounded to two places half away from zero, exactly, by dividing whole numbers.
_KPIS = """
    COALESCE(SUM(sales), 0), COALESCE(SUM(profit), 0),
    SIGN(SUM(profit)) * ((2000000 * ABS(SUM(profit)) * 100 + 10000 * SUM(sales)) DIV NULLIF(20000 * SUM(sales), 0)) * 0.01,
    COALESCE(SUM(quantity), 0), COUNT(*), COUNT(DISTINCT customer),
    ((2000000 * SUM(sales) + 10000 * COUNT(*)) DIV NULLIF(20000 * COUNT(*), 0)) * 0.01,
    COALESCE(SUM(loss_lines), 0)"""

# One row with a wrong argument, which raises the error when it is read.
_REVERSED = "{name}.start_date > {name}.end_date AND RAISE_ERROR('22007: the start date is after the end date') IS NULL"
_PERIOD = "LOWER(TRIM({name}.period))"
_UNKNOWN = ("NOT COALESCE(" + _PERIOD + " IN ('year', 'quarter', 'month'), FALSE) "
            "AND RAISE_ERROR('22023: the period is not year, quarter or month') IS NULL")

CALCULATE_KPIS = f"""
CREATE OR REPLACE TEMPORARY FUNCTION sp_calculate_kpis(
    start_date DATE, end_date DATE, category STRING DEFAULT NULL, region STRING DEFAULT NULL)
RETURNS TABLE ({_KPI_COLUMNS})
RETURN
WITH orders AS ({_ORDERS})
SELECT {_KPIS} FROM orders
UNION ALL SELECT {', '.join(['NULL'] * 8)} WHERE {_REVERSED}
""".replace("{name}", "sp_calculate_kpis")

KPI_BY_PERIOD = f"""
CREATE OR REPLACE TEMPORARY FUNCTION fn_kpi_by_period(
    start_date DATE, end_date DATE, period STRING, category STRING DEFAULT NULL, region STRING DEFAULT NULL)
RETURNS TABLE (period_start DATE, {_KPI_COLUMNS})
RETURN
WITH orders AS ({_ORDERS})
SELECT TRUNC(TO_DATE(CAST(first_day AS STRING), 'yyyyMMdd'), {_PERIOD}) AS period_start, {_KPIS} FROM orders GROUP BY ALL
UNION ALL SELECT {', '.join(['NULL'] * 9)} WHERE {_REVERSED}
UNION ALL SELECT {', '.join(['NULL'] * 9)} WHERE {_UNKNOWN}
""".replace("{name}", "fn_kpi_by_period")

OVERVIEW = "SELECT 'all' AS grain, CAST(NULL AS DATE) AS period_start, * FROM sp_calculate_kpis(NULL, NULL)" + "".join(
    f"\nUNION ALL SELECT '{grain}', * FROM fn_kpi_by_period(NULL, NULL, '{grain}')" for grain in ("year", "quarter", "month"))


def register_kpi_functions(wh: Warehouse) -> None:
    """Make both routines callable in the session's SQL, with the warehouse's tables; safe to repeat."""
    wh.register()
    for statement in (CALCULATE_KPIS, KPI_BY_PERIOD):
        wh.fact_sales.sparkSession.sql(statement)


def kpi_overview(wh: Warehouse) -> DataFrame:
    """KPIs overall and per year, quarter and month, each through a call of its routine."""
    register_kpi_functions(wh)
    return wh.fact_sales.sparkSession.sql(OVERVIEW)
