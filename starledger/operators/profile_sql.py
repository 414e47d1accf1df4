"""DuckDB statements of the profiles, over the raw current deliveries.

``RAW`` selects the current delivery of every file name and its rows; each
profile appends its SELECT.  Tests compare these with the Spark profiles.
"""

from starledger.plans.star_schema_sql import ALL, DATETIME_RE, DAY_RE, DECIMAL_RE, HEADER, blank, day, strip

NON_FINITE_RE = "[+-]?(nan|inf|infinity)"
HEADER_OF = dict(zip(ALL, HEADER))

RAW = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY exported_at DESC, file_id DESC) AS rn
  FROM export_files
), raw AS (
  SELECT DISTINCT o.file_id, o.sheet_row, {", ".join("o." + c for c in ALL)}
  FROM order_lines o JOIN ranked r ON o.file_id = r.file_id AND r.rn = 1
)
"""

_CELLS = ",\ncells AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{HEADER_OF[c]}' AS column_name, {i} AS ord, {c} AS value FROM raw" for i, c in enumerate(ALL)
) + "\n), heads AS (SELECT DISTINCT column_name, ord FROM cells)\n"
_CELLS = _CELLS.replace("), heads AS (SELECT DISTINCT column_name, ord FROM cells)",
                        "), heads AS (SELECT * FROM (VALUES " + ", ".join(
                            f"('{HEADER_OF[c]}', {i})" for i, c in enumerate(ALL)) + ") h(column_name, ord))")

PROFILE_COLUMNS = RAW + _CELLS + f"""
SELECT h.column_name, CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(missing, 0) AS BIGINT) AS missing,
       CAST(coalesce(distinct_values, 0) AS BIGINT) AS distinct_values
FROM heads h LEFT JOIN (
  SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE {blank("value")}) AS missing,
         count(DISTINCT value) FILTER (WHERE NOT {blank("value")}) AS distinct_values
  FROM cells GROUP BY 1) c USING (column_name)
"""

_T = strip("value")
_KIND = f"""CASE
  WHEN regexp_full_match({_T}, '{DAY_RE}') AND {day(_T)} IS NOT NULL THEN 'date'
  WHEN regexp_full_match({_T}, '{DATETIME_RE}') AND {day(f"substr({_T}, 1, 10)")} IS NOT NULL THEN 'date/datetime'
  WHEN regexp_full_match({_T}, '[+-]?[0-9]+') THEN 'integer'
  WHEN regexp_full_match({_T}, '{DECIMAL_RE}') OR regexp_full_match(lower({_T}), '{NON_FINITE_RE}')
    THEN 'number (decimal)'
  ELSE 'text' END"""

PROFILE_TYPES = RAW + _CELLS + f"""
SELECT h.column_name, coalesce(k.kinds, []::VARCHAR[]) AS kinds
FROM heads h LEFT JOIN (
  SELECT column_name, list_sort(list(DISTINCT {_KIND})) AS kinds
  FROM cells WHERE NOT {blank("value")} GROUP BY 1) k USING (column_name)
"""

PROFILE_DUPLICATES = RAW + f"""
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(ALL)} FROM raw)) AS BIGINT) AS duplicate_rows,
       CAST((SELECT count(*) FROM (SELECT row_id FROM raw WHERE NOT {blank("row_id")} GROUP BY 1 HAVING count(*) > 1))
            AS BIGINT) AS duplicate_row_ids
FROM raw
"""


def _repetition(key: str) -> str:
    several = "0" if key == "order_id" else "count(*) FILTER (WHERE orders > 1)"
    return f"""SELECT '{HEADER_OF[key]}' AS key_column, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS keys_on_several_rows,
       CAST({several} AS BIGINT) AS keys_in_several_orders, CAST(coalesce(max(n), 0) AS BIGINT) AS max_rows_per_key
FROM (SELECT {key}, count(*) AS n,
             count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS orders
      FROM raw WHERE NOT {blank(key)} GROUP BY 1)"""


PROFILE_KEY_REPETITION = RAW + "\nUNION ALL\n".join(
    _repetition(k) for k in ["order_id", "customer_id", "product_id"])

_DEPS = [("customer_id", "customer_name"), ("customer_id", "segment"), ("product_id", "product_name"),
         ("product_id", "category"), ("product_id", "sub_category")]

PROFILE_DEPENDENCIES = RAW + "\nUNION ALL\n".join(
    f"""SELECT '{HEADER_OF[k]}' AS key_column, '{HEADER_OF[a]}' AS attribute, {k} AS key_value,
       list_sort(list(DISTINCT {a})) AS attribute_values
FROM raw WHERE NOT {blank(k)} AND NOT {blank(a)} GROUP BY {k} HAVING count(DISTINCT {a}) > 1"""
    for k, a in _DEPS)


def _day_or_text(c: str) -> str:
    return f"coalesce(CAST({day(strip(c))} AS VARCHAR), {c})"


def _distinct_with_null(expr: str) -> str:
    return f"(count(DISTINCT {expr}) + max(CASE WHEN {expr} IS NULL THEN 1 ELSE 0 END))"


PROFILE_ORDER_CONSISTENCY = RAW + f"""
SELECT * FROM (
  SELECT order_id,
         CAST({_distinct_with_null("customer_id")} AS BIGINT) AS customers,
         CAST({_distinct_with_null(_day_or_text("order_date"))} AS BIGINT) AS order_dates,
         CAST({_distinct_with_null(_day_or_text("ship_date"))} AS BIGINT) AS ship_dates,
         CAST({_distinct_with_null("ship_mode")} AS BIGINT) AS ship_modes
  FROM raw WHERE NOT {blank("order_id")} GROUP BY 1)
WHERE customers > 1 OR order_dates > 1 OR ship_dates > 1 OR ship_modes > 1
"""

_O = day(strip("order_date"))
_S = day(strip("ship_date"))

PROFILE_DATES = RAW + f"""
SELECT min({_O}) AS first_order_date, max({_O}) AS last_order_date,
       count(*) FILTER (WHERE {_O} IS NULL) AS order_date_non_dates,
       min({_S}) AS first_ship_date, max({_S}) AS last_ship_date,
       count(*) FILTER (WHERE {_S} IS NULL) AS ship_date_non_dates,
       count(*) FILTER (WHERE {_S} < {_O}) AS ship_before_order
FROM raw
"""


def _num(c: str) -> tuple[str, str]:
    t = strip(c)
    numeric = f"(regexp_full_match({t}, '{DECIMAL_RE}') OR regexp_full_match(lower({t}), '{NON_FINITE_RE}'))"
    value = f"(CASE WHEN {numeric} THEN TRY_CAST({t} AS DOUBLE) END)"
    return numeric, value


def _numeric_row(c: str) -> str:
    numeric, v = _num(c)
    fin = f"CASE WHEN isfinite({v}) THEN {v} END"
    return f"""SELECT '{HEADER_OF[c]}' AS column_name, CAST(count(*) FILTER (WHERE {numeric}) AS BIGINT) AS numbers,
       min({fin}) AS minimum, max({fin}) AS maximum, sum({fin}) AS total, avg({fin}) AS average,
       CAST(count(*) FILTER (WHERE {numeric} AND NOT isfinite({v})) AS BIGINT) AS non_finite,
       CAST(count(*) FILTER (WHERE NOT {blank(c)} AND NOT {numeric}) AS BIGINT) AS non_numeric
FROM raw"""


PROFILE_NUMERIC = RAW + "\nUNION ALL\n".join(_numeric_row(c) for c in ["sales", "quantity", "discount", "profit"])

_QN, _QV = _num("quantity")
_SN, _SV = _num("sales")
_DN, _DV = _num("discount")
_PN, _PV = _num("profit")

PROFILE_RULES = RAW + f"""
SELECT count(*) FILTER (WHERE NOT {blank("quantity")} AND NOT coalesce({_QN} AND isfinite({_QV}) AND {_QV} > 0
                                                       AND {_QV} = floor({_QV}), false)) AS invalid_quantities,
       count(*) FILTER (WHERE {_SN} AND NOT isnan({_SV}) AND {_SV} <= 0) AS nonpositive_sales,
       count(*) FILTER (WHERE {_DN} AND NOT isnan({_DV}) AND ({_DV} < 0 OR {_DV} > 1)) AS discounts_outside,
       count(*) FILTER (WHERE {_PN} AND NOT isnan({_PV}) AND {_PV} < 0) AS negative_profits
FROM raw
"""

PROFILE_WHITESPACE = RAW + _CELLS + f"""
SELECT column_name, value, count(*) AS occurrences FROM cells
WHERE value IS NOT NULL AND {strip("value")} <> value GROUP BY 1, 2
"""

_DOMAIN = ["country", "state", "ship_mode", "segment", "category", "sub_category", "region"]

PROFILE_DOMAINS = RAW + _CELLS + f"""
, d AS (SELECT DISTINCT column_name, value FROM cells
        WHERE column_name IN ({", ".join(f"'{HEADER_OF[c]}'" for c in _DOMAIN)}) AND NOT {blank("value")})
, g AS (SELECT column_name, list(value ORDER BY lower(value), value) AS vs, count(*) AS n FROM d GROUP BY 1)
SELECT h.column_name, coalesce(g.vs[1:30], []::VARCHAR[]) AS "values",
       CAST(greatest(coalesce(g.n, 0) - 30, 0) AS BIGINT) AS more, coalesce(g.n, 0) <= 1 AS constant
FROM (SELECT * FROM (VALUES {", ".join(f"('{HEADER_OF[c]}')" for c in _DOMAIN)}) v(column_name)) h
LEFT JOIN g USING (column_name)
"""

_COLS = ", ".join(["file_id", "sheet_row"] + ALL)

PROFILE_HEAD_TAIL = RAW + f"""
SELECT 'head' AS position, CAST(row_number() OVER (ORDER BY file_id, sheet_row) AS INTEGER) AS ordinal, {_COLS}
FROM (SELECT * FROM raw ORDER BY file_id, sheet_row LIMIT 5)
UNION ALL
SELECT 'tail', CAST(row_number() OVER (ORDER BY file_id, sheet_row) AS INTEGER), {_COLS}
FROM (SELECT * FROM raw ORDER BY file_id DESC, sheet_row DESC LIMIT 5)
"""


def _count_of(sql_body: str) -> str:
    return f"(SELECT count(*) FROM ({sql_body}))"


def _deps_count(k: str, a: str) -> str:
    return _count_of(f"SELECT {k} FROM raw WHERE NOT {blank(k)} AND NOT {blank(a)} "
                     f"GROUP BY {k} HAVING count(DISTINCT {a}) > 1")


def _non_numeric(c: str) -> str:
    numeric, _ = _num(c)
    return f"(SELECT count(*) FILTER (WHERE NOT {blank(c)} AND NOT {numeric}) FROM raw)"


def _non_finite(c: str) -> str:
    numeric, v = _num(c)
    return f"(SELECT count(*) FILTER (WHERE {numeric} AND NOT isfinite({v})) FROM raw)"


_NUMERIC4 = ["sales", "quantity", "discount", "profit"]
_FINDINGS = [
    ("rows", "(SELECT count(*) FROM raw)"),
    ("distinct_orders", f"(SELECT count(DISTINCT order_id) FROM raw WHERE NOT {blank('order_id')})"),
    ("distinct_customers", f"(SELECT count(DISTINCT customer_id) FROM raw WHERE NOT {blank('customer_id')})"),
    ("distinct_products", f"(SELECT count(DISTINCT product_id) FROM raw WHERE NOT {blank('product_id')})"),
    ("region_values", f"(SELECT count(DISTINCT region) FROM raw WHERE NOT {blank('region')})"),
    ("negative_profit_rows", f"(SELECT count(*) FILTER (WHERE {_PN} AND NOT isnan({_PV}) AND {_PV} < 0) FROM raw)"),
    ("duplicate_rows", f"(SELECT count(*) FROM raw) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(ALL)} FROM raw))"),
    ("duplicate_row_ids", _count_of(f"SELECT row_id FROM raw WHERE NOT {blank('row_id')} GROUP BY 1 HAVING count(*) > 1")),
    ("ship_before_order", f"(SELECT count(*) FILTER (WHERE {_S} < {_O}) FROM raw)"),
    ("invalid_quantities", f"""(SELECT count(*) FILTER (WHERE NOT {blank("quantity")} AND NOT coalesce({_QN} AND isfinite({_QV})
        AND {_QV} > 0 AND {_QV} = floor({_QV}), false)) FROM raw)"""),
    ("invalid_discounts", f"(SELECT count(*) FILTER (WHERE {_DN} AND NOT isnan({_DV}) AND ({_DV} < 0 OR {_DV} > 1)) FROM raw)"),
    ("nonpositive_sales", f"(SELECT count(*) FILTER (WHERE {_SN} AND NOT isnan({_SV}) AND {_SV} <= 0) FROM raw)"),
    ("inconsistent_orders", "(SELECT count(*) FROM (" + PROFILE_ORDER_CONSISTENCY[len(RAW):] + "))"),
    ("customer_name_conflicts", _deps_count("customer_id", "customer_name")),
    ("customer_segment_conflicts", _deps_count("customer_id", "segment")),
    ("product_name_conflicts", _deps_count("product_id", "product_name")),
    ("product_category_conflicts", _deps_count("product_id", "category")),
    ("product_subcategory_conflicts", _deps_count("product_id", "sub_category")),
    ("whitespace_values", "(SELECT count(*) FROM cells WHERE value IS NOT NULL AND " + strip("value") + " <> value)"),
    ("non_numeric_values", " + ".join(_non_numeric(c) for c in _NUMERIC4)),
    ("non_finite_values", " + ".join(_non_finite(c) for c in _NUMERIC4)),
]
_FLAG_FROM = [n for n, _ in _FINDINGS].index("duplicate_rows")

PROFILE_REPORT = RAW + _CELLS + ", f AS (\n" + "\nUNION ALL ".join(
    f"SELECT '{n}' AS finding, CAST({q} AS BIGINT) AS count, {'true' if i >= _FLAG_FROM else 'false'} AS can_flag"
    for i, (n, q) in enumerate(_FINDINGS)) + """
), g AS (SELECT finding, count, can_flag AND count > 0 AS flags FROM f)
SELECT finding, count, flags FROM g
UNION ALL
SELECT 'verdict', CAST(CASE WHEN bool_or(flags) THEN 1 ELSE 0 END AS BIGINT), bool_or(flags) FROM g
"""
