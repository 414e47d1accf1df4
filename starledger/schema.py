"""Column names, header names and table schemas shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 source columns in their required order: (sheet header, our column name).
SOURCE_COLUMNS: list[tuple[str, str]] = [
    ("Row ID", "row_id"),
    ("Order ID", "order_id"),
    ("Order Date", "order_date"),
    ("Ship Date", "ship_date"),
    ("Ship Mode", "ship_mode"),
    ("Customer ID", "customer_id"),
    ("Customer Name", "customer_name"),
    ("Segment", "segment"),
    ("Country", "country"),
    ("City", "city"),
    ("State", "state"),
    ("Postal Code", "postal_code"),
    ("Region", "region"),
    ("Product ID", "product_id"),
    ("Category", "category"),
    ("Sub-Category", "sub_category"),
    ("Product Name", "product_name"),
    ("Sales", "sales"),
    ("Quantity", "quantity"),
    ("Discount", "discount"),
    ("Profit", "profit"),
]

HEADER: list[str] = [h for h, _ in SOURCE_COLUMNS]
COLUMNS: list[str] = [c for _, c in SOURCE_COLUMNS]
HEADER_OF: dict[str, str] = {c: h for h, c in SOURCE_COLUMNS}

# Plain text attributes that cleaning trims (postal code, dates and numbers
# have their own conversions).
TEXT_COLUMNS: list[str] = [
    "order_id", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "region", "product_id", "category",
    "sub_category", "product_name",
]
DATE_COLUMNS: list[str] = ["order_date", "ship_date"]
MONEY_COLUMNS: list[str] = ["sales", "profit"]
NUMERIC_COLUMNS: list[str] = ["row_id", "quantity", "sales", "discount", "profit"]

# Sheet position of a row: which delivery it came from and its row number.
ORIGIN = ["file_id", "sheet_row"]

SALES = T.DecimalType(14, 4)
DISCOUNT = T.DecimalType(5, 4)
EXACT = T.DecimalType(38, 18)
SUM_MONEY = T.DecimalType(24, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, False) for n, t in fields])


DIM_DATE = _schema(
    ("date_key", T.IntegerType()), ("full_date", T.DateType()),
    ("year", T.IntegerType()), ("quarter", T.IntegerType()),
    ("month", T.IntegerType()), ("month_name", T.StringType()),
    ("day", T.IntegerType()), ("day_of_week", T.StringType()),
    ("is_weekend", T.BooleanType()),
)
DIM_CUSTOMER = _schema(
    ("customer_key", T.LongType()), ("customer_id", T.StringType()),
    ("customer_name", T.StringType()), ("segment", T.StringType()),
)
DIM_PRODUCT = _schema(
    ("product_key", T.LongType()), ("product_id", T.StringType()),
    ("product_name", T.StringType()), ("category", T.StringType()),
    ("sub_category", T.StringType()),
)
DIM_LOCATION = _schema(
    ("location_key", T.LongType()), ("country", T.StringType()),
    ("state", T.StringType()), ("city", T.StringType()),
    ("postal_code", T.StringType()), ("region", T.StringType()),
)
FACT_SALES = _schema(
    ("sales_key", T.LongType()), ("source_row_id", T.LongType()),
    ("order_id", T.StringType()), ("order_date_key", T.IntegerType()),
    ("ship_date_key", T.IntegerType()), ("customer_key", T.LongType()),
    ("product_key", T.LongType()), ("location_key", T.LongType()),
    ("ship_mode", T.StringType()), ("sales", SALES),
    ("quantity", T.IntegerType()), ("discount", DISCOUNT), ("profit", SALES),
)

TABLES: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_location": DIM_LOCATION,
    "fact_sales": FACT_SALES,
}

# Maximum text lengths of the warehouse columns, enforced before publishing.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "dim_date": {"month_name": 12, "day_of_week": 12},
    "dim_customer": {"customer_id": 20, "segment": 30},
    "dim_product": {"product_id": 30, "category": 50, "sub_category": 50},
    "dim_location": {"country": 100, "state": 100, "city": 100,
                     "postal_code": 20, "region": 50},
    "fact_sales": {"order_id": 30, "ship_mode": 30},
}
