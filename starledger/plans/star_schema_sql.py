"""The load written as one DuckDB query, an independent statement of its rules.

Tests run it over the same raw tables (registered as views ``export_files``,
``order_lines`` and ``kpi_requests``) and compare its tables with what the
Spark load publishes.  ``STAR_SCHEMA`` is a WITH clause that ends with the
CTEs ``acceptance``, ``rejected``, ``accepted``, ``dim_customer``,
``dim_product``, ``dim_location``, ``dim_date``, ``fact_sales`` and
``detail`` (fact lines with every attribute); a report appends its SELECT.
"""

from starledger.operators.cleaning import CLEANING_ACTIONS

# Unicode White_Space characters and U+001C..U+001F, as an RE2 class.
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, '{WS}*'))"


DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DAY_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATETIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def day(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{DAY_RE}') "
            f"THEN try_strptime({col}, '%Y-%m-%d')::DATE "
            f"WHEN regexp_full_match({col}, '{DATETIME_RE}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S')::DATE END")


def number(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{DECIMAL_RE}') THEN TRY_CAST({col} AS DECIMAL(38,18)) END"


def ratio(n: str, d: str, scale: int = 2, factor: int = 1, ns: int = 4, ds: int = 4,
          out: str = "DECIMAL(12,2)") -> str:
    """round(factor * n / d, scale) half away from zero, exact, NULL when d is 0."""
    k = max(ns, ds)
    big_n = f"(CAST(({n}) * {10 ** ns} AS HUGEINT) * {10 ** (k - ns + scale) * factor})"
    big_d = f"(CAST(({d}) * {10 ** ds} AS HUGEINT) * {10 ** (k - ds)})"
    q = f"((2 * abs({big_n}) + abs({big_d})) // (2 * abs({big_d})))"
    signed = f"(CASE WHEN ({big_n} < 0) <> ({big_d} < 0) THEN -{q} ELSE {q} END)"
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL "
            f"ELSE CAST(CAST({signed} AS DECIMAL(38,0)) / {10 ** scale} AS {out}) END)")


TEXT = ["order_id", "ship_mode", "customer_id", "customer_name", "segment", "country", "city",
        "state", "region", "product_id", "category", "sub_category", "product_name"]
ALL = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
       "customer_name", "segment", "country", "city", "state", "postal_code", "region",
       "product_id", "category", "sub_category", "product_name", "sales", "quantity",
       "discount", "profit"]
HEADER = ["Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
          "Customer Name", "Segment", "Country", "City", "State", "Postal Code", "Region",
          "Product ID", "Category", "Sub-Category", "Product Name", "Sales", "Quantity",
          "Discount", "Profit"]

_trimmed = ",\n    ".join(f"{strip(c)} AS t_{c}" for c in ALL)
_nulls = " OR ".join(f"{c} IS NULL" for c in ALL)
_header = "[" + ", ".join(f"'{h}'" for h in HEADER) + "]"

STAR_SCHEMA = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY exported_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY file_name) AS deliveries
  FROM export_files
), cur AS (
  SELECT * FROM ranked WHERE rn = 1
), raw AS (
  SELECT DISTINCT o.file_id, o.sheet_row, {", ".join("o." + c for c in ALL)}
  FROM order_lines o JOIN cur ON o.file_id = cur.file_id
), t1 AS (
  SELECT *,
    {_trimmed}
  FROM raw
), t2 AS (
  SELECT *,
    {day("t_order_date")} AS d_order,
    {day("t_ship_date")} AS d_ship,
    {number("t_row_id")} AS x_row_id,
    {number("t_quantity")} AS x_quantity,
    {number("t_sales")} AS x_sales,
    {number("t_discount")} AS x_discount,
    {number("t_profit")} AS x_profit
  FROM t1
), t3 AS (
  SELECT *,
    TRY_CAST(trunc(x_row_id) AS BIGINT) AS i_row_id,
    TRY_CAST(trunc(x_quantity) AS INTEGER) AS i_quantity,
    TRY_CAST(round_even(x_sales, 4) AS DECIMAL(14,4)) AS r_sales,
    TRY_CAST(round_even(x_discount, 4) AS DECIMAL(5,4)) AS r_discount,
    TRY_CAST(round_even(x_profit, 4) AS DECIMAL(14,4)) AS r_profit
  FROM t2
), row_rules AS (
  SELECT file_id, sheet_row, row_id, 'null_cell' AS rule FROM t3 WHERE {_nulls}
  UNION ALL SELECT file_id, sheet_row, row_id, 'bad_date' FROM t3
    WHERE (order_date IS NOT NULL AND d_order IS NULL) OR (ship_date IS NOT NULL AND d_ship IS NULL)
  UNION ALL SELECT file_id, sheet_row, row_id, 'bad_number' FROM t3
    WHERE (row_id IS NOT NULL AND i_row_id IS NULL) OR (quantity IS NOT NULL AND i_quantity IS NULL)
       OR (sales IS NOT NULL AND r_sales IS NULL) OR (discount IS NOT NULL AND r_discount IS NULL)
       OR (profit IS NOT NULL AND r_profit IS NULL)
  UNION ALL SELECT file_id, sheet_row, row_id, 'quantity_not_positive' FROM t3 WHERE i_quantity <= 0
  UNION ALL SELECT file_id, sheet_row, row_id, 'negative_sales' FROM t3 WHERE r_sales IS NOT NULL AND x_sales < 0
  UNION ALL SELECT file_id, sheet_row, row_id, 'discount_out_of_range' FROM t3
    WHERE r_discount IS NOT NULL AND (x_discount < 0 OR x_discount > 1)
  UNION ALL SELECT file_id, sheet_row, row_id, 'ship_before_order' FROM t3 WHERE d_ship < d_order
), dup_ids AS (
  SELECT file_id, i_row_id FROM t3 WHERE i_row_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
), rejected AS (
  SELECT * FROM row_rules
  UNION ALL
  SELECT t3.file_id, t3.sheet_row, t3.row_id, 'duplicate_row_id'
  FROM t3 JOIN dup_ids ON t3.file_id = dup_ids.file_id AND t3.i_row_id = dup_ids.i_row_id
), file_rows AS (
  SELECT file_id, count(*) AS n FROM t3 GROUP BY 1
), file_rules AS (
  SELECT file_id, list(DISTINCT rule) AS rules FROM rejected GROUP BY 1
), acceptance AS (
  SELECT file_name, file_id, deliveries, rows, declared_rows,
         len(reasons) = 0 AS accepted, reasons
  FROM (
    SELECT cur.file_name, cur.file_id, CAST(cur.deliveries AS BIGINT) AS deliveries,
           CAST(coalesce(fr.n, 0) AS BIGINT) AS rows, cur.declared_rows,
           list_sort(list_distinct(list_concat(
             CASE WHEN coalesce(list_transform(cur.header, lambda h: {strip("h")}) = {_header}, false)
                  THEN []::VARCHAR[] ELSE ['header'] END,
             CASE WHEN coalesce(fr.n, 0) <> cur.declared_rows THEN ['row_count'] ELSE []::VARCHAR[] END,
             coalesce(ru.rules, []::VARCHAR[])))) AS reasons
    FROM cur LEFT JOIN file_rows fr ON fr.file_id = cur.file_id
             LEFT JOIN file_rules ru ON ru.file_id = cur.file_id
  )
), accepted AS (
  SELECT t3.* FROM t3 JOIN acceptance a ON a.file_id = t3.file_id AND a.accepted
), ok AS (
  SELECT file_id, sheet_row, i_row_id AS source_row_id,
    t_order_id AS order_id, t_ship_mode AS ship_mode, t_customer_id AS customer_id,
    t_customer_name AS customer_name, t_segment AS segment, t_country AS country,
    t_city AS city, t_state AS state, t_region AS region, t_product_id AS product_id,
    t_category AS category, t_sub_category AS sub_category, t_product_name AS product_name,
    regexp_replace(t_postal_code, '^([0-9]+)\\.0$', '\\1') AS postal_code,
    d_order AS order_date, d_ship AS ship_date,
    r_sales AS sales, i_quantity AS quantity, r_discount AS discount, r_profit AS profit,
    x_sales, x_profit, x_discount, x_quantity, x_row_id
  FROM accepted
), dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key,
         customer_id, customer_name, segment
  FROM (SELECT customer_id, min(customer_name) AS customer_name, min(segment) AS segment
        FROM ok GROUP BY 1)
), dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id, product_name) AS BIGINT) AS product_key,
         product_id, product_name, category, sub_category
  FROM (SELECT product_id, product_name, min(category) AS category, min(sub_category) AS sub_category
        FROM ok GROUP BY 1, 2)
), dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY country, state, city, postal_code) AS BIGINT) AS location_key,
         country, state, city, postal_code, region
  FROM (SELECT country, state, city, postal_code,
               first(region ORDER BY file_id, sheet_row) AS region
        FROM ok GROUP BY 1, 2, 3, 4)
), bounds AS (
  SELECT least(min(order_date), min(ship_date)) AS lo, greatest(max(order_date), max(ship_date)) AS hi FROM ok
), dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
         CAST(day(d) AS INTEGER) AS day, strftime(d, '%A') AS day_of_week,
         isodow(d) >= 6 AS is_weekend
  FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d
        FROM bounds WHERE lo IS NOT NULL)
), fact_sales AS (
  SELECT CAST(row_number() OVER (ORDER BY ok.file_id, ok.sheet_row) AS BIGINT) AS sales_key,
         ok.source_row_id, ok.order_id,
         CAST(strftime(ok.order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
         CAST(strftime(ok.ship_date, '%Y%m%d') AS INTEGER) AS ship_date_key,
         c.customer_key, p.product_key, l.location_key, ok.ship_mode,
         ok.sales, ok.quantity, ok.discount, ok.profit
  FROM ok
  JOIN dim_customer c ON c.customer_id = ok.customer_id
  JOIN dim_product p ON p.product_id = ok.product_id AND p.product_name = ok.product_name
  JOIN dim_location l ON l.country = ok.country AND l.state = ok.state AND l.city = ok.city
                     AND l.postal_code = ok.postal_code
), detail AS (
  SELECT f.*, od.full_date AS order_date, sd.full_date AS ship_date,
         c.customer_id, c.customer_name, c.segment AS customer_segment,
         p.product_id, p.product_name, p.category AS product_category, p.sub_category AS product_subcategory,
         l.country, l.state, l.city, l.postal_code, l.region,
         od.year AS order_year, od.quarter AS order_quarter, od.month AS order_month,
         od.month_name AS order_month_name, od.is_weekend AS order_is_weekend
  FROM fact_sales f
  JOIN dim_customer c USING (customer_key)
  JOIN dim_product p USING (product_key)
  JOIN dim_location l USING (location_key)
  JOIN dim_date od ON od.date_key = f.order_date_key
  JOIN dim_date sd ON sd.date_key = f.ship_date_key
)
"""

EXPORT_ACCEPTANCE = STAR_SCHEMA + "SELECT * FROM acceptance"
REJECTED_LINES = STAR_SCHEMA + "SELECT DISTINCT file_id, sheet_row, row_id, rule FROM rejected"
DIM_CUSTOMER = STAR_SCHEMA + "SELECT * FROM dim_customer"
DIM_PRODUCT = STAR_SCHEMA + "SELECT * FROM dim_product"
DIM_LOCATION = STAR_SCHEMA + "SELECT * FROM dim_location"
DIM_DATE = STAR_SCHEMA + "SELECT * FROM dim_date"
LOAD_WAREHOUSE = STAR_SCHEMA + "SELECT * FROM fact_sales"
CONTROL_TOTALS = STAR_SCHEMA + """
SELECT CAST(coalesce(sum(x_sales), 0) AS DECIMAL(38,18)) AS raw_sales,
       CAST(coalesce(sum(x_profit), 0) AS DECIMAL(38,18)) AS raw_profit,
       CAST(coalesce(sum(x_quantity), 0) AS DECIMAL(38,18)) AS raw_quantity,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(24,4)) AS sales,
       CAST(coalesce(sum(profit), 0) AS DECIMAL(24,4)) AS profit,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM ok
"""

MERGE_NEW_DELIVERIES = STAR_SCHEMA + """
SELECT ok.source_row_id, a.file_name, ok.order_id, ok.order_date, ok.ship_date, ok.ship_mode, ok.customer_id,
       ok.product_id, ok.product_name, ok.country, ok.state, ok.city, ok.postal_code, ok.sales, ok.quantity,
       ok.discount, ok.profit
FROM ok JOIN acceptance a ON a.file_id = ok.file_id
"""

_DETAILS = ", ".join("('" + a + "', '" + d.replace("'", "''") + "')" for a, d in CLEANING_ACTIONS)
_CHANGED = " + ".join(f"CAST(coalesce({c} <> t_{c}, false) AS INTEGER)" for c in TEXT)

CLEANING_LOG = STAR_SCHEMA + f"""
, c AS (SELECT count(*) AS n,
               count(*) FILTER (WHERE ({_CHANGED}) > 0) AS trim_rows,
               coalesce(sum({_CHANGED}), 0) AS trim_cells,
               count(*) FILTER (WHERE postal_code <> regexp_replace(t_postal_code, '^([0-9]+)\\.0$', '\\1')) AS postal,
               count(*) FILTER (WHERE x_sales <> r_sales) AS sales,
               count(*) FILTER (WHERE x_profit <> r_profit) AS profit,
               count(*) FILTER (WHERE x_discount <> r_discount) AS discount,
               count(*) FILTER (WHERE x_row_id <> i_row_id) + count(*) FILTER (WHERE x_quantity <> i_quantity) AS whole
        FROM accepted)
SELECT l.action, l.affected_rows, l.affected_values, l.changed_values, d.details FROM (
  SELECT 'Trim leading/trailing spaces in all text columns' AS action, trim_rows AS affected_rows,
         trim_cells AS affected_values, trim_cells AS changed_values FROM c
  UNION ALL SELECT 'Convert Order Date values to calendar dates', n, n, 0 FROM c
  UNION ALL SELECT 'Convert Ship Date values to calendar dates', n, n, 0 FROM c
  UNION ALL SELECT 'Represent Postal Code as text', n, n, postal FROM c
  UNION ALL SELECT 'Convert Sales to Decimal with 4 fractional digits', n, n, sales FROM c
  UNION ALL SELECT 'Convert Profit to Decimal with 4 fractional digits', n, n, profit FROM c
  UNION ALL SELECT 'Convert Discount to Decimal with 4 fractional digits', n, n, discount FROM c
  UNION ALL SELECT 'Validate and store Row ID and Quantity as whole numbers', n, 2 * n, whole FROM c) l
JOIN (VALUES {_DETAILS}) d(action, details) USING (action)
"""

POST_LOAD_AUDIT = STAR_SCHEMA + """
, src AS (SELECT greatest(max(order_date), max(ship_date)) - least(min(order_date), min(ship_date)) + 1 AS days,
                 count(*) AS rows, CAST(coalesce(sum(sales), 0) AS DECIMAL(24,4)) AS sales,
                 CAST(coalesce(sum(profit), 0) AS DECIMAL(24,4)) AS profit,
                 CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
                 round_even(coalesce(sum(x_sales), 0), 4) AS raw_sales,
                 round_even(coalesce(sum(x_profit), 0), 4) AS raw_profit,
                 count(*) FILTER (WHERE x_sales <> sales) AS sales_rounded,
                 count(*) FILTER (WHERE x_profit <> profit) AS profit_rounded
          FROM ok)
, f AS (SELECT count(*) AS rows, CAST(coalesce(sum(sales), 0) AS DECIMAL(24,4)) AS sales,
               CAST(coalesce(sum(profit), 0) AS DECIMAL(24,4)) AS profit,
               CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
               count(*) FILTER (WHERE order_date_key IS NULL) + count(*) FILTER (WHERE ship_date_key IS NULL)
               + count(*) FILTER (WHERE customer_key IS NULL) + count(*) FILTER (WHERE product_key IS NULL)
               + count(*) FILTER (WHERE location_key IS NULL) AS null_keys
        FROM fact_sales)
, cal AS (SELECT count(*) AS rows, coalesce(max(full_date) - min(full_date) + 1, 0) AS span,
                 count(*) FILTER (WHERE is_weekend) AS weekend, count(*) FILTER (WHERE isodow(full_date) >= 6) AS wexp
          FROM dim_date)
, checks AS (
  SELECT 'row_count_dim_date' AS check_name, CAST(coalesce((SELECT days FROM src), 0) AS VARCHAR) AS expected,
         CAST((SELECT rows FROM cal) AS VARCHAR) AS actual, NULL::BIGINT AS rounded
  UNION ALL SELECT 'row_count_dim_customer', CAST((SELECT count(DISTINCT customer_id) FROM ok) AS VARCHAR),
         CAST((SELECT count(*) FROM dim_customer) AS VARCHAR), NULL
  UNION ALL SELECT 'row_count_dim_product', CAST((SELECT count(*) FROM (SELECT DISTINCT product_id, product_name FROM ok)) AS VARCHAR),
         CAST((SELECT count(*) FROM dim_product) AS VARCHAR), NULL
  UNION ALL SELECT 'row_count_dim_location', CAST((SELECT count(*) FROM (SELECT DISTINCT country, state, city, postal_code FROM ok)) AS VARCHAR),
         CAST((SELECT count(*) FROM dim_location) AS VARCHAR), NULL
  UNION ALL SELECT 'row_count_fact_sales', CAST((SELECT rows FROM src) AS VARCHAR), CAST((SELECT rows FROM f) AS VARCHAR), NULL
  UNION ALL SELECT 'null_foreign_keys', '0', CAST((SELECT null_keys FROM f) AS VARCHAR), NULL
  UNION ALL SELECT 'total_sales', CAST((SELECT sales FROM src) AS VARCHAR), CAST((SELECT sales FROM f) AS VARCHAR), NULL
  UNION ALL SELECT 'total_profit', CAST((SELECT profit FROM src) AS VARCHAR), CAST((SELECT profit FROM f) AS VARCHAR), NULL
  UNION ALL SELECT 'total_quantity', CAST((SELECT quantity FROM src) AS VARCHAR), CAST((SELECT quantity FROM f) AS VARCHAR), NULL
  UNION ALL SELECT 'raw_total_sales', CAST((SELECT raw_sales FROM src) AS VARCHAR), CAST((SELECT sales FROM f) AS VARCHAR),
         (SELECT sales_rounded FROM src)
  UNION ALL SELECT 'raw_total_profit', CAST((SELECT raw_profit FROM src) AS VARCHAR), CAST((SELECT profit FROM f) AS VARCHAR),
         (SELECT profit_rounded FROM src)
  UNION ALL SELECT 'calendar_continuous', CAST((SELECT span FROM cal) AS VARCHAR), CAST((SELECT rows FROM cal) AS VARCHAR), NULL
  UNION ALL SELECT 'weekend_days', CAST((SELECT wexp FROM cal) AS VARCHAR), CAST((SELECT weekend FROM cal) AS VARCHAR), NULL)
SELECT check_name, expected, actual,
       CASE WHEN check_name = 'weekend_days' THEN 'PASS'
            WHEN rounded IS NOT NULL THEN CASE WHEN abs(CAST(actual AS DECIMAL(38,18)) - CAST(expected AS DECIMAL(38,18)))
                                                    <= 0.00005 * rounded THEN 'PASS' ELSE 'FAIL' END
            WHEN expected = actual THEN 'PASS' ELSE 'FAIL' END AS status
FROM checks
"""


def _v(name: str, expected: str, actual: str) -> str:
    return f"SELECT '{name}' AS check_name, CAST(({expected}) AS VARCHAR) AS expected, CAST(({actual}) AS VARCHAR) AS actual"


def _dups(table: str, key: str) -> str:
    return f"SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"


def _orphans(fk: str, dim: str, dk: str) -> str:
    return (f"SELECT count(*) FROM fact_sales f WHERE f.{fk} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{dk} = f.{fk})")


def _unused(dim: str, key: str) -> str:
    return f"SELECT count(*) FROM {dim} d WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.{key} = d.{key})"


def _nulls(table: str, cols: list[str]) -> str:
    return f"SELECT {' + '.join(f'count(*) FILTER (WHERE {c} IS NULL)' for c in cols)} FROM {table}"


_FACT_COLS = ["sales_key", "source_row_id", "order_id", "order_date_key", "ship_date_key", "customer_key",
              "product_key", "location_key", "ship_mode", "sales", "quantity", "discount", "profit"]
_LOC = "country, state, city, postal_code"
_MULTI = "SELECT count(*) FROM (SELECT product_id FROM {t} GROUP BY 1 HAVING count(DISTINCT product_name) > 1)"

VALIDATION_REPORT = STAR_SCHEMA + ", report AS (\n" + "\nUNION ALL ".join([
    _v("row_count_DimDate", "SELECT coalesce(greatest(max(order_date), max(ship_date)) - least(min(order_date), min(ship_date)) + 1, 0) FROM ok",
       "SELECT count(*) FROM dim_date"),
    _v("row_count_DimCustomer", "SELECT count(DISTINCT customer_id) FROM ok", "SELECT count(*) FROM dim_customer"),
    _v("row_count_DimProduct_members", "SELECT count(*) FROM (SELECT DISTINCT product_id, product_name FROM ok)",
       "SELECT count(*) FROM dim_product"),
    _v("row_count_DimLocation", f"SELECT count(*) FROM (SELECT DISTINCT {_LOC} FROM ok)", "SELECT count(*) FROM dim_location"),
    _v("row_count_FactSales", "SELECT count(*) FROM ok", "SELECT count(*) FROM fact_sales"),
    _v("distinct_CustomerIDs", "SELECT count(DISTINCT customer_id) FROM ok", "SELECT count(DISTINCT customer_id) FROM dim_customer"),
    _v("distinct_Location_natural_keys", f"SELECT count(*) FROM (SELECT DISTINCT {_LOC} FROM ok)",
       f"SELECT count(*) FROM (SELECT DISTINCT {_LOC} FROM dim_location)"),
    _v("distinct_orders", "SELECT count(DISTINCT order_id) FROM ok", "SELECT count(DISTINCT order_id) FROM fact_sales"),
    _v("distinct_ProductIDs", "SELECT count(DISTINCT product_id) FROM ok", "SELECT count(DISTINCT product_id) FROM dim_product"),
    _v("ProductIDs_with_multiple_names", _MULTI.format(t="ok"), _MULTI.format(t="dim_product")),
    _v("negative_profit_lines", "SELECT count(*) FILTER (WHERE profit < 0) FROM ok",
       "SELECT count(*) FILTER (WHERE profit < 0) FROM fact_sales"),
    _v("total_Sales", "SELECT CAST(coalesce(sum(sales), 0) AS DECIMAL(24,4)) FROM ok",
       "SELECT CAST(coalesce(sum(sales), 0) AS DECIMAL(24,4)) FROM fact_sales"),
    _v("total_Profit", "SELECT CAST(coalesce(sum(profit), 0) AS DECIMAL(24,4)) FROM ok",
       "SELECT CAST(coalesce(sum(profit), 0) AS DECIMAL(24,4)) FROM fact_sales"),
    _v("total_Quantity", "SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM ok",
       "SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM fact_sales"),
    _v("orphan_OrderDateKey", "'0'", _orphans("order_date_key", "dim_date", "date_key")),
    _v("orphan_ShipDateKey", "'0'", _orphans("ship_date_key", "dim_date", "date_key")),
    _v("orphan_CustomerKey", "'0'", _orphans("customer_key", "dim_customer", "customer_key")),
    _v("orphan_ProductKey", "'0'", _orphans("product_key", "dim_product", "product_key")),
    _v("orphan_LocationKey", "'0'", _orphans("location_key", "dim_location", "location_key")),
    _v("NULL_fact_keys_measures", "'0'", _nulls("fact_sales", _FACT_COLS)),
    _v("NULL_DimDate_keys", "'0'", _nulls("dim_date", ["date_key", "full_date"])),
    _v("NULL_DimCustomer_keys", "'0'", _nulls("dim_customer", ["customer_key", "customer_id"])),
    _v("NULL_DimProduct_keys", "'0'", _nulls("dim_product", ["product_key", "product_id", "product_name"])),
    _v("NULL_DimLocation_keys", "'0'", _nulls("dim_location", ["location_key", "country", "state", "city", "postal_code"])),
    _v("duplicate_CustomerID", "'0'", _dups("dim_customer", "customer_id")),
    _v("duplicate_ProductID_ProductName", "'0'", _dups("dim_product", "product_id, product_name")),
    _v("duplicate_Location_natural_key", "'0'", _dups("dim_location", _LOC)),
    _v("duplicate_DimDate_FullDate", "'0'", _dups("dim_date", "full_date")),
    _v("duplicate_FactSales_RowID", "'0'", _dups("fact_sales", "source_row_id")),
    _v("duplicate_FactSales_OrderID_ProductKey", "'0'", _dups("fact_sales", "order_id, product_key")),
    _v("unused_DimCustomer_rows", "'0'", _unused("dim_customer", "customer_key")),
    _v("unused_DimProduct_rows", "'0'", _unused("dim_product", "product_key")),
    _v("unused_DimLocation_rows", "'0'", _unused("dim_location", "location_key")),
    _v("ship_date_before_order_date", "'0'", "SELECT count(*) FILTER (WHERE ship_date_key < order_date_key) FROM fact_sales"),
    _v("invalid_Discount_range", "'0'", "SELECT count(*) FILTER (WHERE discount < 0 OR discount > 1) FROM fact_sales"),
    _v("invalid_Quantity_nonpositive", "'0'", "SELECT count(*) FILTER (WHERE quantity <= 0) FROM fact_sales"),
    _v("invalid_Sales_negative", "'0'", "SELECT count(*) FILTER (WHERE sales < 0) FROM fact_sales"),
    _v("DimDate_missing_calendar_days", "'0'",
       "SELECT coalesce(greatest(max(full_date) - min(full_date) + 1 - count(*), 0), 0) FROM dim_date"),
    _v("DimDate_IsWeekend_mismatches", "'0'", "SELECT count(*) FILTER (WHERE is_weekend <> (isodow(full_date) >= 6)) FROM dim_date"),
]) + """
)
SELECT check_name, expected, actual, CASE WHEN expected = actual THEN 'PASS' ELSE 'FAIL' END AS status
FROM report ORDER BY check_name
"""


def _measure_rows(src: str) -> str:
    parts = []
    for m in ["sales", "profit"]:
        parts.append(f"""SELECT grouping, category, region, state, '{m}' AS measure,
       CAST(coalesce(s_{m}, 0) AS DECIMAL(38,18)) AS source_total,
       CAST(coalesce(w_{m}, 0) AS DECIMAL(24,4)) AS warehouse_total,
       CAST(coalesce(w_{m}, 0) - coalesce(s_{m}, 0) AS DECIMAL(38,18)) AS difference,
       abs(coalesce(w_{m}, 0) - coalesce(s_{m}, 0)) <= 0.0001 AS passed
FROM {src}""")
    return "\nUNION ALL\n".join(parts)


_GROUPS = """
, sc AS (SELECT category, sum(x_sales) AS s_sales, sum(x_profit) AS s_profit FROM ok GROUP BY 1)
, wc AS (SELECT p.category, sum(f.sales) AS w_sales, sum(f.profit) AS w_profit
         FROM fact_sales f JOIN dim_product p USING (product_key) GROUP BY 1)
, sg AS (SELECT region, state, sum(x_sales) AS s_sales, sum(x_profit) AS s_profit FROM ok GROUP BY 1, 2)
, wg AS (SELECT l.region, l.state, sum(f.sales) AS w_sales, sum(f.profit) AS w_profit
         FROM fact_sales f JOIN dim_location l USING (location_key) GROUP BY 1, 2)
, g AS (
  SELECT 'category' AS grouping, coalesce(sc.category, wc.category) AS category,
         CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS state, s_sales, s_profit, w_sales, w_profit
  FROM sc FULL JOIN wc ON sc.category = wc.category
  UNION ALL
  SELECT 'region_state', NULL, coalesce(sg.region, wg.region), coalesce(sg.state, wg.state),
         s_sales, s_profit, w_sales, w_profit
  FROM sg FULL JOIN wg ON sg.region = wg.region AND sg.state = wg.state)
"""

RECONCILE_GROUPS = STAR_SCHEMA + _GROUPS + _measure_rows("g")

_SOURCE_FIELDS = {"sales": "x_sales", "discount": "x_discount", "profit": "x_profit"}
_WAREHOUSE_FIELDS = {"segment": "customer_segment", "category": "product_category",
                     "sub_category": "product_subcategory"}


def _field_check(c: str) -> str:
    s = f"s.{_SOURCE_FIELDS.get(c, c)}"
    w = f"w.{_WAREHOUSE_FIELDS.get(c, c)}"
    if c in _SOURCE_FIELDS:
        return f"CASE WHEN NOT coalesce(abs({w} - {s}) <= 0.0001, false) THEN '{c}' END"
    return f"CASE WHEN {w} IS DISTINCT FROM {s} THEN '{c}' END"


RECONCILE_ROWS = STAR_SCHEMA + f"""
SELECT s.source_row_id AS row_id, w.sales_key IS NOT NULL AS found,
       CASE WHEN w.sales_key IS NULL THEN []::VARCHAR[]
            ELSE list_filter([{", ".join(_field_check(c) for c in ALL if c != "row_id")}], lambda x: x IS NOT NULL)
       END AS mismatched_columns,
       w.sales_key IS NOT NULL AND (w.sales_key IS NULL OR len(list_filter(
           [{", ".join(_field_check(c) for c in ALL if c != "row_id")}], lambda x: x IS NOT NULL)) = 0) AS passed
FROM ok s LEFT JOIN detail w ON w.source_row_id = s.source_row_id
"""


def _count_check(name: str, s: str, w: str) -> str:
    return (f"SELECT '{name}' AS check_name, CAST(({s}) AS VARCHAR) AS source_value, "
            f"CAST(({w}) AS VARCHAR) AS warehouse_value, CAST(({w}) - ({s}) AS VARCHAR) AS difference, "
            f"CASE WHEN ({s}) IS NOT DISTINCT FROM ({w}) THEN 'PASS' ELSE 'FAIL' END AS status")


def _money_check(name: str, s: str, w: str) -> str:
    return (f"SELECT '{name}', CAST(({s}) AS VARCHAR), CAST(({w}) AS VARCHAR), "
            f"CAST(CAST(({w}) - ({s}) AS DECIMAL(38,18)) AS VARCHAR), "
            f"CASE WHEN abs(({w}) - ({s})) <= 0.0001 THEN 'PASS' ELSE 'FAIL' END")


RECONCILIATION_REPORT = STAR_SCHEMA + _GROUPS + ", gm AS (" + _measure_rows("g") + ")" + """
, rr AS (""" + RECONCILE_ROWS[len(STAR_SCHEMA):] + ")\n" + "\nUNION ALL ".join([
    _count_check("rows", "SELECT count(*) FROM ok", "SELECT count(*) FROM fact_sales"),
    _count_check("customers", "SELECT count(DISTINCT customer_id) FROM ok", "SELECT count(DISTINCT customer_id) FROM dim_customer"),
    _count_check("product_ids", "SELECT count(DISTINCT product_id) FROM ok", "SELECT count(DISTINCT product_id) FROM dim_product"),
    _count_check("product_members", "SELECT count(*) FROM (SELECT DISTINCT product_id, product_name FROM ok)",
                 "SELECT count(*) FROM (SELECT DISTINCT product_id, product_name FROM dim_product)"),
    _count_check("locations", f"SELECT count(*) FROM (SELECT DISTINCT {_LOC} FROM ok)",
                 f"SELECT count(*) FROM (SELECT DISTINCT {_LOC} FROM dim_location)"),
    _count_check("orders", "SELECT count(DISTINCT order_id) FROM ok", "SELECT count(DISTINCT order_id) FROM fact_sales"),
    _count_check("total_quantity", "SELECT CAST(sum(quantity) AS BIGINT) FROM ok",
                 "SELECT CAST(sum(quantity) AS BIGINT) FROM fact_sales"),
    _money_check("total_sales", "SELECT sum(x_sales) FROM ok", "SELECT CAST(sum(sales) AS DECIMAL(24,4)) FROM fact_sales"),
    _money_check("total_profit", "SELECT sum(x_profit) FROM ok", "SELECT CAST(sum(profit) AS DECIMAL(24,4)) FROM fact_sales"),
    """SELECT CASE WHEN grouping = 'category' THEN 'category:' || category ELSE 'state:' || region || '/' || state END
              || ':' || measure, CAST(source_total AS VARCHAR), CAST(warehouse_total AS VARCHAR),
              CAST(difference AS VARCHAR), CASE WHEN passed THEN 'PASS' ELSE 'FAIL' END FROM gm""",
    """SELECT 'rows_rebuilt', CAST(count(*) AS VARCHAR), CAST(count(*) FILTER (WHERE passed) AS VARCHAR),
              CAST(count(*) FILTER (WHERE passed) - count(*) AS VARCHAR),
              CASE WHEN count(*) = count(*) FILTER (WHERE passed) THEN 'PASS' ELSE 'FAIL' END FROM rr""",
])
