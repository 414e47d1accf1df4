"""Cleaning of raw sheet rows: trimming, typing, exact rounding and the log.

``stage_rows`` turns raw text cells into typed values without dropping
anything.  Each row carries the list of load rules it breaks, so the same
staged rows feed the quarantine, the acceptance decision and the warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.measures import dec
from starledger.functions.text import clean_postal_code, strip_outer
from starledger.functions.values import parse_day, parse_decimal
from starledger.schema import COLUMNS, DISCOUNT, EXACT, ORIGIN, SALES, TEXT_COLUMNS

# Load rules a single row can break, by name.
ROW_RULES = [
    "null_cell",
    "bad_date",
    "bad_number",
    "quantity_not_positive",
    "negative_sales",
    "discount_out_of_range",
    "ship_before_order",
]
# Rule over several rows of one delivery.
DUPLICATE_ROW_ID = "duplicate_row_id"



def _fits(value: Column, target: T.DecimalType) -> Column:
    return value.try_cast(target).isNotNull()


def stage_rows(rows: DataFrame) -> DataFrame:
    """Typed view of raw rows with the row-level rules each one breaks.

    Output columns: file_id, sheet_row, row_id_text (raw cell), the 13 text
    columns trimmed, postal_code cleaned, order_date and ship_date as dates,
    source_row_id and quantity truncated toward zero, sales/discount/profit
    rounded half to even at 4 places, their exact values as ``*_exact``,
    ``quantity_exact`` and ``row_id_exact``, the raw-cell change flags used
    by the cleaning log, and ``rules``.

    Three projections in turn trim, parse and judge, so every cell is
    trimmed and parsed once even though several rules read it.
    """
    numeric = ["row_id", "quantity", "sales", "discount", "profit"]
    trimmed = rows.select(
        *ORIGIN, *COLUMNS, *[strip_outer(F.col(c)).alias(f"t_{c}") for c in COLUMNS])
    exact = {c: parse_decimal(F.col(f"t_{c}")) for c in numeric}
    parsed = trimmed.select(
        "*",
        parse_day(F.col("t_order_date")).alias("d_order"),
        parse_day(F.col("t_ship_date")).alias("d_ship"),
        *[exact[c].alias(f"x_{c}") for c in numeric])
    rounded = {c: F.bround(F.col(f"x_{c}"), 4) for c in ["sales", "discount", "profit"]}
    typed = parsed.select(
        "*",
        F.col("x_row_id").try_cast("bigint").alias("i_row_id"),
        F.col("x_quantity").try_cast("int").alias("i_quantity"),
        rounded["sales"].try_cast(SALES).alias("r_sales"),
        rounded["discount"].try_cast(DISCOUNT).alias("r_discount"),
        rounded["profit"].try_cast(SALES).alias("r_profit"))
    stored = {"row_id": "i_row_id", "quantity": "i_quantity", "sales": "r_sales",
              "discount": "r_discount", "profit": "r_profit"}

    def usable(c: str) -> Column:
        return F.col(f"x_{c}").isNotNull() & F.col(stored[c]).isNotNull()

    checks = {
        "null_cell": F.greatest(*[F.col(c).isNull() for c in COLUMNS]),
        "bad_date": (F.col("order_date").isNotNull() & F.col("d_order").isNull())
        | (F.col("ship_date").isNotNull() & F.col("d_ship").isNull()),
        "bad_number": F.greatest(*[F.col(c).isNotNull() & F.col(stored[c]).isNull() for c in numeric]),
        "quantity_not_positive": usable("quantity") & (F.col("i_quantity") <= 0),
        "negative_sales": usable("sales") & (F.col("x_sales") < dec(0)),
        "discount_out_of_range": usable("discount")
        & ((F.col("x_discount") < dec(0)) | (F.col("x_discount") > dec(1))),
        "ship_before_order": F.col("d_ship") < F.col("d_order"),
    }
    rules = F.filter(
        F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in ROW_RULES]),
        lambda x: x.isNotNull(),
    )
    return typed.select(
        *ORIGIN,
        F.col("row_id").alias("row_id_text"),
        F.col("i_row_id").alias("source_row_id"),
        *[F.col(f"t_{c}").alias(c) for c in TEXT_COLUMNS],
        F.regexp_replace(F.col("t_postal_code"), "^([0-9]+)\\.0$", "$1").alias("postal_code"),
        F.col("d_order").alias("order_date"),
        F.col("d_ship").alias("ship_date"),
        F.col("r_sales").alias("sales"),
        F.col("i_quantity").alias("quantity"),
        F.col("r_discount").alias("discount"),
        F.col("r_profit").alias("profit"),
        F.col("x_sales").alias("sales_exact"),
        F.col("x_discount").alias("discount_exact"),
        F.col("x_profit").alias("profit_exact"),
        F.col("x_quantity").alias("quantity_exact"),
        F.col("x_row_id").alias("row_id_exact"),
        F.array(*[(F.col(c) != F.col(f"t_{c}")) for c in TEXT_COLUMNS]).alias("text_changed"),
        (F.col("postal_code") != F.regexp_replace(F.col("t_postal_code"), "^([0-9]+)\\.0$", "$1"))
        .alias("postal_changed"),
        rules.alias("rules"),
    )


# Actions of the cleaning log with their free-text details, in log order.
CLEANING_ACTIONS = [
    ("Trim leading/trailing spaces in all text columns",
     "Outer whitespace removed from the 13 text columns; inner text and case kept"),
    ("Convert Order Date values to calendar dates", "Order Date parsed as a calendar day; any time of day dropped"),
    ("Convert Ship Date values to calendar dates", "Ship Date parsed as a calendar day; any time of day dropped"),
    ("Represent Postal Code as text",
     "Postal Code trimmed and a trailing '.0' removed after digits; leading zeros kept"),
    ("Convert Sales to Decimal with 4 fractional digits", "Sales rounded half to even to 4 decimal places"),
    ("Convert Profit to Decimal with 4 fractional digits", "Profit rounded half to even to 4 decimal places"),
    ("Convert Discount to Decimal with 4 fractional digits", "Discount rounded half to even to 4 decimal places"),
    ("Validate and store Row ID and Quantity as whole numbers",
     "Row ID and Quantity truncated toward zero to whole numbers"),
]


def cleaning_log(accepted: DataFrame) -> DataFrame:
    """Eight entries saying what each conversion touched in the accepted rows.

    One pass over the rows computes every count; the result is unpivoted into
    one row per action.
    """
    changed_cells = F.aggregate(
        F.col("text_changed"), F.lit(0), lambda acc, x: acc + F.when(x, 1).otherwise(0))
    row_changed = F.exists(F.col("text_changed"), lambda x: x)
    totals = accepted.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(row_changed).alias("trim_rows"),
        F.coalesce(F.sum(changed_cells), F.lit(0)).alias("trim_cells"),
        F.count_if(F.col("postal_changed")).alias("postal"),
        F.count_if(F.col("sales_exact") != F.col("sales")).alias("sales"),
        F.count_if(F.col("profit_exact") != F.col("profit")).alias("profit"),
        F.count_if(F.col("discount_exact") != F.col("discount")).alias("discount"),
        (F.count_if(F.col("row_id_exact") != F.col("source_row_id"))
         + F.count_if(F.col("quantity_exact") != F.col("quantity"))).alias("whole"),
    )
    n = F.col("n")
    counts = [
        (F.col("trim_rows"), F.col("trim_cells"), F.col("trim_cells")),
        (n, n, F.lit(0)), (n, n, F.lit(0)), (n, n, F.col("postal")),
        (n, n, F.col("sales")), (n, n, F.col("profit")), (n, n, F.col("discount")),
        (n, n * 2, F.col("whole")),
    ]
    entries = [(a, r, v, c, d) for (a, d), (r, v, c) in zip(CLEANING_ACTIONS, counts)]
    structs = F.array(*[
        F.struct(
            F.lit(a).alias("action"), r.cast("bigint").alias("affected_rows"),
            v.cast("bigint").alias("affected_values"), c.cast("bigint").alias("changed_values"),
            F.lit(d).alias("details"))
        for a, r, v, c, d in entries
    ])
    return totals.select(F.inline(structs))


def control_totals(accepted: DataFrame) -> DataFrame:
    """Exact totals before rounding and the totals of the stored values."""
    def zero(c: Column, t: T.DataType) -> Column:
        return F.coalesce(c, F.lit(0).cast(t)).cast(t)

    return accepted.agg(
        zero(F.sum("sales_exact"), EXACT).alias("raw_sales"),
        zero(F.sum("profit_exact"), EXACT).alias("raw_profit"),
        zero(F.sum("quantity_exact"), EXACT).alias("raw_quantity"),
        zero(F.sum("sales"), T.DecimalType(24, 4)).alias("sales"),
        zero(F.sum("profit"), T.DecimalType(24, 4)).alias("profit"),
        zero(F.sum("quantity"), T.LongType()).alias("quantity"),
    )


# -- the conversions one at a time, for use outside the load ------------------

def trim_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Strip outer Unicode whitespace from ``cols``; inner text is untouched."""
    return df.withColumns({c: strip_outer(F.col(c)) for c in cols})


def parse_dates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Calendar days from 'YYYY-MM-DD' (optionally with a time); NULL when unreadable."""
    return df.withColumns({c: parse_day(strip_outer(F.col(c))) for c in cols})


def normalize_postal(df: DataFrame, col: str = "postal_code") -> DataFrame:
    """Trim; drop a final '.0' only after digits; keep leading zeros."""
    return df.withColumn(col, clean_postal_code(F.col(col)))


def to_decimal(df: DataFrame, cols: list[str], scale: int = 4, precision: int = 14) -> DataFrame:
    """Exact decimals rounded half to even to ``scale`` places; NULL when not plain decimal text."""
    target = T.DecimalType(precision, scale)
    return df.withColumns({c: F.bround(parse_decimal(strip_outer(F.col(c))), scale).try_cast(target)
                           for c in cols})


def to_integer(df: DataFrame, cols: list[str]) -> DataFrame:
    """Whole numbers truncated toward zero; NULL when not plain decimal text."""
    return df.withColumns({c: parse_decimal(strip_outer(F.col(c))).try_cast("bigint") for c in cols})


def source_violations(rows: DataFrame) -> DataFrame:
    """(file_id, sheet_row, row_id, rule) for every load rule a raw row breaks."""
    from starledger.operators.acceptance import rejected_lines

    return rejected_lines(stage_rows(rows)).distinct()
