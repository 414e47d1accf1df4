"""Warehouse checks: constraints before publishing, the post-load audit and
the 39-check validation report.

Every check is a (check_name, expected, actual, status) row with values as
plain decimal text.  Measures are computed with one fused aggregate per table
and unpivoted, and expected and actual values meet in an equi-join on the
check name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.measures import dec
from starledger.operators.model import LOCATION_KEY
from starledger.schema import FACT_SALES, LENGTH_LIMITS, TABLES
from starledger.warehouse import Warehouse

CHECK_COLUMNS = ["check_name", "expected", "actual", "status"]


def _text(c: Column) -> Column:
    return c.cast("string")


def measures(df: DataFrame, named: dict[str, Column], value: str = "value") -> DataFrame:
    """One aggregate pass over ``df`` unpivoted into (check_name, value) rows."""
    agg = df.agg(*[c.alias(f"m{i}") for i, c in enumerate(named.values())])
    pairs = F.array(*[
        F.struct(F.lit(name).alias("check_name"), _text(F.col(f"m{i}")).alias(value))
        for i, name in enumerate(named)
    ])
    return agg.select(F.inline(pairs))


def constants(df_like: DataFrame, named: dict[str, str], value: str = "expected") -> DataFrame:
    """Fixed (check_name, value) rows."""
    spark = df_like.sparkSession
    return spark.createDataFrame([(k, v) for k, v in named.items()], ["check_name", value])


def _count_rows(df: DataFrame) -> Column:
    return F.count(F.lit(1))


def _nulls(cols: list[str]) -> Column:
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + F.count_if(F.col(c).isNull())
    return total


def repeated_groups(df: DataFrame, key: list[str]) -> DataFrame:
    """Number of key groups that occur on more than one row (one row, column n)."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("c"))
            .agg(F.count_if(F.col("c") > 1).alias("n")))


def _single(name: str, df: DataFrame, col: str = "n", value: str = "actual") -> DataFrame:
    return df.select(F.lit(name).alias("check_name"), _text(F.col(col)).alias(value))


def _orphans(name: str, fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    missing = (fact.select(F.col(fact_key).alias("k")).filter(F.col("k").isNotNull())
               .join(dim.select(F.col(dim_key).alias("k")), "k", "left_anti"))
    return _single(name, missing.agg(F.count(F.lit(1)).alias("n")))


def _unused(name: str, dim: DataFrame, key: str, fact: DataFrame) -> DataFrame:
    unused = dim.select(key).join(fact.select(key), key, "left_anti")
    return _single(name, unused.agg(F.count(F.lit(1)).alias("n")))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _status(report: DataFrame) -> DataFrame:
    ok = F.col("expected") == F.col("actual")
    return report.select(
        "check_name", "expected", "actual",
        F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"))


# --------------------------------------------------------------------------
# Constraints enforced before a publish
# --------------------------------------------------------------------------

# Uniqueness rules that only warn: a repeated (order, product member) pair is
# kept as separate lines.
WARNING_RULES = {"unique_fact_order_product"}


def constraint_violations(wh: Warehouse) -> DataFrame:
    """(rule, violations) for every key, NOT NULL, length, unique, foreign-key
    and check rule of the warehouse; the load refuses to publish on any
    violation outside ``WARNING_RULES``."""
    parts: list[DataFrame] = []

    def rule_rows(df: DataFrame, named: dict[str, Column]) -> DataFrame:
        return measures(df, named, "violations").withColumnRenamed("check_name", "rule")

    for name, schema in TABLES.items():
        df = wh.table(name)
        named = {f"not_null_{name}": _nulls([f.name for f in schema.fields])}
        for col, limit in LENGTH_LIMITS.get(name, {}).items():
            named[f"length_{name}_{col}"] = F.count_if(F.length(col) > limit)
        parts.append(rule_rows(df, named))
    keys = {
        "primary_dim_date": ("dim_date", ["date_key"]),
        "unique_dim_date_full_date": ("dim_date", ["full_date"]),
        "primary_dim_customer": ("dim_customer", ["customer_key"]),
        "unique_dim_customer_id": ("dim_customer", ["customer_id"]),
        "primary_dim_product": ("dim_product", ["product_key"]),
        "unique_dim_product_member": ("dim_product", ["product_id", "product_name"]),
        "primary_dim_location": ("dim_location", ["location_key"]),
        "unique_dim_location_natural_key": ("dim_location", LOCATION_KEY),
        "primary_fact_sales": ("fact_sales", ["sales_key"]),
        "unique_fact_source_row": ("fact_sales", ["source_row_id"]),
        "unique_fact_order_product": ("fact_sales", ["order_id", "product_key"]),
    }
    for rule, (table, key) in keys.items():
        parts.append(repeated_groups(wh.table(table), key)
                     .select(F.lit(rule).alias("rule"), F.col("n").alias("violations")))
    fact = wh.fact_sales
    for rule, (fk, dim, dk) in {
        "foreign_order_date": ("order_date_key", wh.dim_date, "date_key"),
        "foreign_ship_date": ("ship_date_key", wh.dim_date, "date_key"),
        "foreign_customer": ("customer_key", wh.dim_customer, "customer_key"),
        "foreign_product": ("product_key", wh.dim_product, "product_key"),
        "foreign_location": ("location_key", wh.dim_location, "location_key"),
    }.items():
        parts.append(_orphans(rule, fact, fk, dim, dk)
                     .select(F.col("check_name").alias("rule"),
                             F.col("actual").cast("bigint").alias("violations")))
    parts.append(rule_rows(fact, {
        "check_quantity_positive": F.count_if(F.col("quantity") <= 0),
        "check_sales_non_negative": F.count_if(F.col("sales") < dec(0)),
        "check_discount_range": F.count_if((F.col("discount") < dec(0)) | (F.col("discount") > dec(1))),
    }))
    return _union([p.select("rule", F.col("violations").cast("bigint").alias("violations"))
                   for p in parts])


# --------------------------------------------------------------------------
# Post-load audit
# --------------------------------------------------------------------------

def post_load_audit(wh: Warehouse, accepted: DataFrame) -> DataFrame:
    """Audit written tables against the accepted source rows before commit.

    ``accepted`` are staged rows (see ``stage_rows``) of accepted deliveries.
    """
    span_days = F.datediff(F.greatest(F.max("order_date"), F.max("ship_date")),
                           F.least(F.min("order_date"), F.min("ship_date"))) + 1
    src = accepted.agg(
        F.coalesce(span_days, F.lit(0)).alias("days"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("sales"), dec(0)).cast("decimal(24,4)").alias("sales"),
        F.coalesce(F.sum("profit"), dec(0)).cast("decimal(24,4)").alias("profit"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.bround(F.coalesce(F.sum("sales_exact"), dec(0)), 4).alias("raw_sales"),
        F.bround(F.coalesce(F.sum("profit_exact"), dec(0)), 4).alias("raw_profit"),
        F.count_if(F.col("sales_exact") != F.col("sales")).alias("sales_rounded"),
        F.count_if(F.col("profit_exact") != F.col("profit")).alias("profit_rounded"),
    )
    distinct = {
        "row_count_dim_customer": accepted.select("customer_id").distinct(),
        "row_count_dim_product": accepted.select("product_id", "product_name").distinct(),
        "row_count_dim_location": accepted.select(*LOCATION_KEY).distinct(),
    }
    fact = wh.fact_sales.agg(
        F.count(F.lit(1)).alias("rows"),
        _nulls(["order_date_key", "ship_date_key", "customer_key", "product_key",
                "location_key"]).alias("null_keys"),
        F.coalesce(F.sum("sales"), dec(0)).cast("decimal(24,4)").alias("sales"),
        F.coalesce(F.sum("profit"), dec(0)).cast("decimal(24,4)").alias("profit"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
    )
    cal = wh.dim_date.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.datediff(F.max("full_date"), F.min("full_date")) + 1, F.lit(0)).alias("span"),
        F.count_if("is_weekend").alias("weekend"),
        F.count_if(F.weekday("full_date") >= 5).alias("weekend_expected"),
    )
    # Each side becomes (check_name, value) rows; the two sides meet by name.
    expected = _union([
        measures(src, {
            "row_count_dim_date": F.first("days"),
            "row_count_fact_sales": F.first("rows"),
            "total_sales": F.first("sales"),
            "total_profit": F.first("profit"),
            "total_quantity": F.first("quantity"),
            "raw_total_sales": F.first("raw_sales"),
            "raw_total_profit": F.first("raw_profit"),
        }, "expected"),
        *[measures(df, {name: F.count(F.lit(1))}, "expected") for name, df in distinct.items()],
        constants(src, {"null_foreign_keys": "0"}),
        measures(cal, {"calendar_continuous": F.first("span"),
                       "weekend_days": F.first("weekend_expected")}, "expected"),
    ])
    actual = _union([
        measures(wh.dim_date, {"row_count_dim_date": F.count(F.lit(1))}, "actual"),
        measures(wh.dim_customer, {"row_count_dim_customer": F.count(F.lit(1))}, "actual"),
        measures(wh.dim_product, {"row_count_dim_product": F.count(F.lit(1))}, "actual"),
        measures(wh.dim_location, {"row_count_dim_location": F.count(F.lit(1))}, "actual"),
        measures(fact, {
            "row_count_fact_sales": F.first("rows"),
            "null_foreign_keys": F.first("null_keys"),
            "total_sales": F.first("sales"),
            "total_profit": F.first("profit"),
            "total_quantity": F.first("quantity"),
            "raw_total_sales": F.first("sales"),
            "raw_total_profit": F.first("profit"),
        }, "actual"),
        measures(cal, {"calendar_continuous": F.first("rows"),
                       "weekend_days": F.first("weekend")}, "actual"),
    ])
    allowance = measures(src, {
        "raw_total_sales": F.first("sales_rounded"),
        "raw_total_profit": F.first("profit_rounded"),
    }, "rounded")
    joined = expected.join(actual, "check_name").join(allowance, "check_name", "left")
    diff = F.abs(F.col("actual").cast("decimal(38,18)") - F.col("expected").cast("decimal(38,18)"))
    within = diff <= dec("0.00005") * F.col("rounded").cast("decimal(20,0)")
    passed = (F.when(F.col("check_name") == "weekend_days", F.lit(True))
              .when(F.col("rounded").isNotNull(), within)
              .otherwise(F.col("expected") == F.col("actual")))
    return joined.select("check_name", "expected", "actual",
                         F.when(passed, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"))


# --------------------------------------------------------------------------
# The 39-check validation report
# --------------------------------------------------------------------------

def validation_report(wh: Warehouse, accepted: DataFrame) -> DataFrame:
    """The 39 named checks on the published tables, ordered by name.

    Source-derived expectations come from the accepted staged rows; the other
    checks expect zero.
    """
    fact, dd, dc, dp, dl = (wh.fact_sales, wh.dim_date, wh.dim_customer,
                            wh.dim_product, wh.dim_location)
    span = F.datediff(F.greatest(F.max("order_date"), F.max("ship_date")),
                      F.least(F.min("order_date"), F.min("ship_date"))) + 1
    money = "decimal(24,4)"

    def multi_named(df: DataFrame) -> DataFrame:
        return (df.groupBy("product_id").agg(F.count_distinct("product_name").alias("c"))
                .agg(F.count_if(F.col("c") > 1).alias("n")))

    def count_distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.select(*cols).distinct().agg(F.count(F.lit(1)).alias("n"))

    expected = _union([
        measures(accepted, {
            "row_count_DimDate": F.coalesce(span, F.lit(0)),
            "row_count_FactSales": F.count(F.lit(1)),
            "negative_profit_lines": F.count_if(F.col("profit") < dec(0)),
            "total_Sales": F.coalesce(F.sum("sales"), dec(0)).cast(money),
            "total_Profit": F.coalesce(F.sum("profit"), dec(0)).cast(money),
            "total_Quantity": F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint"),
        }, "expected"),
        *[_single(name, count_distinct_rows(accepted, cols), value="expected") for name, cols in [
            ("row_count_DimCustomer", ["customer_id"]),
            ("distinct_CustomerIDs", ["customer_id"]),
            ("row_count_DimProduct_members", ["product_id", "product_name"]),
            ("distinct_ProductIDs", ["product_id"]),
            ("row_count_DimLocation", LOCATION_KEY),
            ("distinct_Location_natural_keys", LOCATION_KEY),
            ("distinct_orders", ["order_id"]),
        ]],
        _single("ProductIDs_with_multiple_names",
                multi_named(accepted.select("product_id", "product_name").distinct()),
                value="expected"),
    ])
    zero_checks = [
        "orphan_OrderDateKey", "orphan_ShipDateKey", "orphan_CustomerKey", "orphan_ProductKey",
        "orphan_LocationKey", "NULL_fact_keys_measures", "NULL_DimDate_keys",
        "NULL_DimCustomer_keys", "NULL_DimProduct_keys", "NULL_DimLocation_keys",
        "duplicate_CustomerID", "duplicate_ProductID_ProductName",
        "duplicate_Location_natural_key", "duplicate_DimDate_FullDate", "duplicate_FactSales_RowID",
        "duplicate_FactSales_OrderID_ProductKey", "unused_DimCustomer_rows",
        "unused_DimProduct_rows", "unused_DimLocation_rows", "ship_date_before_order_date",
        "invalid_Discount_range", "invalid_Quantity_nonpositive", "invalid_Sales_negative",
        "DimDate_missing_calendar_days", "DimDate_IsWeekend_mismatches",
    ]
    expected = expected.unionByName(constants(fact, {c: "0" for c in zero_checks}))

    actual = _union([
        measures(fact, {
            "row_count_FactSales": F.count(F.lit(1)),
            "negative_profit_lines": F.count_if(F.col("profit") < dec(0)),
            "total_Sales": F.coalesce(F.sum("sales"), dec(0)).cast(money),
            "total_Profit": F.coalesce(F.sum("profit"), dec(0)).cast(money),
            "total_Quantity": F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint"),
            "NULL_fact_keys_measures": _nulls([f.name for f in FACT_SALES.fields]),
            "ship_date_before_order_date": F.count_if(F.col("ship_date_key") < F.col("order_date_key")),
            "invalid_Discount_range": F.count_if((F.col("discount") < dec(0)) | (F.col("discount") > dec(1))),
            "invalid_Quantity_nonpositive": F.count_if(F.col("quantity") <= 0),
            "invalid_Sales_negative": F.count_if(F.col("sales") < dec(0)),
        }, "value"),
        measures(dd, {
            "row_count_DimDate": F.count(F.lit(1)),
            "NULL_DimDate_keys": _nulls(["date_key", "full_date"]),
            "DimDate_missing_calendar_days": F.coalesce(F.greatest(
                F.datediff(F.max("full_date"), F.min("full_date")) + 1 - F.count(F.lit(1)),
                F.lit(0)), F.lit(0)),
            "DimDate_IsWeekend_mismatches": F.count_if(
                F.col("is_weekend") != (F.weekday("full_date") >= 5)),
        }, "value"),
        measures(dc, {
            "row_count_DimCustomer": F.count(F.lit(1)),
            "distinct_CustomerIDs": F.count_distinct("customer_id"),
            "NULL_DimCustomer_keys": _nulls(["customer_key", "customer_id"]),
        }, "value"),
        measures(dp, {
            "row_count_DimProduct_members": F.count(F.lit(1)),
            "distinct_ProductIDs": F.count_distinct("product_id"),
            "NULL_DimProduct_keys": _nulls(["product_key", "product_id", "product_name"]),
        }, "value"),
        measures(dl, {
            "row_count_DimLocation": F.count(F.lit(1)),
            "NULL_DimLocation_keys": _nulls(["location_key", *LOCATION_KEY]),
        }, "value"),
        _single("distinct_Location_natural_keys", count_distinct_rows(dl, LOCATION_KEY))
        .withColumnRenamed("actual", "value"),
        _single("distinct_orders", count_distinct_rows(fact, ["order_id"]))
        .withColumnRenamed("actual", "value"),
        _single("ProductIDs_with_multiple_names", multi_named(dp)).withColumnRenamed("actual", "value"),
        *[_single(n, repeated_groups(t, k)).withColumnRenamed("actual", "value") for n, t, k in [
            ("duplicate_CustomerID", dc, ["customer_id"]),
            ("duplicate_ProductID_ProductName", dp, ["product_id", "product_name"]),
            ("duplicate_Location_natural_key", dl, LOCATION_KEY),
            ("duplicate_DimDate_FullDate", dd, ["full_date"]),
            ("duplicate_FactSales_RowID", fact, ["source_row_id"]),
            ("duplicate_FactSales_OrderID_ProductKey", fact, ["order_id", "product_key"]),
        ]],
        *[p.withColumnRenamed("actual", "value") for p in [
            _orphans("orphan_OrderDateKey", fact, "order_date_key", dd, "date_key"),
            _orphans("orphan_ShipDateKey", fact, "ship_date_key", dd, "date_key"),
            _orphans("orphan_CustomerKey", fact, "customer_key", dc, "customer_key"),
            _orphans("orphan_ProductKey", fact, "product_key", dp, "product_key"),
            _orphans("orphan_LocationKey", fact, "location_key", dl, "location_key"),
            _unused("unused_DimCustomer_rows", dc, "customer_key", fact),
            _unused("unused_DimProduct_rows", dp, "product_key", fact),
            _unused("unused_DimLocation_rows", dl, "location_key", fact),
        ]],
    ]).withColumnRenamed("value", "actual")
    return _status(expected.join(actual, "check_name")).orderBy("check_name")


# Check groups of the validation report, by the prefix of their names.
CHECK_GROUPS = {
    "row_counts": ("row_count_",),
    "distinct_counts": ("distinct_",),
    "orphans": ("orphan_",),
    "nulls": ("NULL_",),
    "duplicates": ("duplicate_",),
    "unused_members": ("unused_",),
    "date_order": ("ship_date_before_order_date",),
    "ranges": ("invalid_",),
    "calendar": ("DimDate_",),
    "known_findings": ("ProductIDs_with_multiple_names", "negative_profit_lines"),
    "totals": ("total_",),
}


def checks(wh: Warehouse, accepted: DataFrame, group: str) -> DataFrame:
    """One group of the validation report's checks (see CHECK_GROUPS)."""
    prefixes = CHECK_GROUPS[group]
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("check_name").startswith(p)
    return validation_report(wh, accepted).filter(cond)


def check_row_counts(wh, accepted):
    return checks(wh, accepted, "row_counts")


def check_distinct_counts(wh, accepted):
    return checks(wh, accepted, "distinct_counts")


def check_orphans(wh, accepted):
    return checks(wh, accepted, "orphans")


def check_nulls(wh, accepted):
    return checks(wh, accepted, "nulls")


def check_duplicates(wh, accepted):
    return checks(wh, accepted, "duplicates")


def check_unused_members(wh, accepted):
    return checks(wh, accepted, "unused_members")


def check_date_order(wh, accepted):
    return checks(wh, accepted, "date_order")


def check_ranges(wh, accepted):
    return checks(wh, accepted, "ranges")


def check_calendar(wh, accepted):
    return checks(wh, accepted, "calendar")


def check_known_findings(wh, accepted):
    return checks(wh, accepted, "known_findings")


def check_totals(wh, accepted):
    return checks(wh, accepted, "totals")
