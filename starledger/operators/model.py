"""Dimensional modelling: four dimensions, key lookups and the sales fact.

Surrogate keys are dense (1..n) in binary order of the natural key, assigned
with the distributed index of ``starledger.operators.ordered``.  Conflicting
attributes stop the load before anything is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.values import date_key
from starledger.operators.ordered import dense_index
from starledger.schema import DIM_CUSTOMER, DIM_DATE, DIM_LOCATION, DIM_PRODUCT, FACT_SALES

#: Dimensions of up to this many members are broadcast to the lines: some 200 MB of keys at most.
BROADCAST_MEMBERS = 2_000_000


class LoadError(RuntimeError):
    """The load found a problem that must stop the publish."""


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def attribute_conflicts(lines: DataFrame, key: list[str], attrs: list[str]) -> DataFrame:
    """Keys whose lines carry more than one value of an attribute.

    min and max are partial aggregates, so a key held by a large share of the
    lines costs no more than any other key.
    """
    aggs = []
    for a in attrs:
        aggs += [F.min(a).alias(f"min_{a}"), F.max(a).alias(f"max_{a}")]
    differs = F.lit(False)
    for a in attrs:
        differs = differs | (F.col(f"min_{a}") != F.col(f"max_{a}"))
    return lines.groupBy(*key).agg(*aggs).filter(differs)


def assert_no_conflicts(lines: DataFrame, key: list[str], attrs: list[str], what: str) -> None:
    found = attribute_conflicts(lines, key, attrs).limit(5).collect()
    if found:
        sample = ", ".join(str(tuple(r[k] for k in key)) for r in found)
        raise LoadError(f"{what}: {sample}")


def row_id_conflicts(lines: DataFrame) -> DataFrame:
    """Row ids that occur in more than one accepted delivery."""
    return (
        lines.groupBy("source_row_id")
        .agg(F.min("file_id").alias("first_file"), F.max("file_id").alias("last_file"))
        .filter(F.col("first_file") != F.col("last_file"))
    )


Keep = Callable[[DataFrame], DataFrame]


def _numbered(members: DataFrame, order: list[str], key: str, keep: Keep | None) -> DataFrame:
    """Members with their key; ``keep`` stores them first, since numbering reads them several times."""
    return dense_index(keep(members) if keep else members, order, key)


def dim_customer(lines: DataFrame, keep: Keep | None = None) -> DataFrame:
    """One row per customer id; key order is the binary order of the id."""
    base = lines.groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name"), F.min("segment").alias("segment"))
    return _conform(_numbered(base, ["customer_id"], "customer_key", keep), DIM_CUSTOMER)


def dim_product(lines: DataFrame, keep: Keep | None = None) -> DataFrame:
    """One row per product member: a product id with one trimmed name."""
    base = lines.groupBy("product_id", "product_name").agg(
        F.min("category").alias("category"), F.min("sub_category").alias("sub_category"))
    return _conform(_numbered(base, ["product_id", "product_name"], "product_key", keep), DIM_PRODUCT)


LOCATION_KEY = ["country", "state", "city", "postal_code"]


def dim_location(lines: DataFrame, keep: Keep | None = None) -> DataFrame:
    """One row per (country, state, city, postal code); region of its first row."""
    base = lines.groupBy(*LOCATION_KEY).agg(
        F.min_by("region", F.struct("file_id", "sheet_row")).alias("region"))
    return _conform(_numbered(base, LOCATION_KEY, "location_key", keep), DIM_LOCATION)


def dim_date(lines: DataFrame) -> DataFrame:
    """Gap-free calendar over every order and ship date of the lines.

    The range is one aggregate row; the days are generated from it, so the
    size is the span in days, independent of the number of lines.
    """
    bounds = lines.agg(
        F.least(F.min("order_date"), F.min("ship_date")).alias("lo"),
        F.greatest(F.max("order_date"), F.max("ship_date")).alias("hi"),
    ).filter(F.col("lo").isNotNull())
    return calendar_days(bounds)


def calendar_days(bounds: DataFrame) -> DataFrame:
    """Expand (lo, hi) date bounds into calendar rows."""
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    d = F.col("full_date")
    return _conform(days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ), DIM_DATE)


def fact_sales(lines: DataFrame, customers: DataFrame, products: DataFrame,
               locations: DataFrame, rows: int | None = None) -> DataFrame:
    """The sales fact: one row per accepted line with five resolved keys.

    Dimension lookups are many-to-one left joins on unique natural keys, so
    they never change the row count.  Dimensions of up to ``BROADCAST_MEMBERS``
    are broadcast, so that the lines are shuffled for larger ones only; these
    come last, when the lines have lost the text of the others.  ``sales_key``
    numbers the lines 1..n in (file_id, sheet_row) order.
    """
    keyed = lines
    for dim, on in ((locations.select("location_key", *LOCATION_KEY), LOCATION_KEY),
                    (products.select("product_key", "product_id", "product_name"), ["product_id", "product_name"]),
                    (customers.select("customer_key", "customer_id"), ["customer_id"])):
        keyed = keyed.join(F.broadcast(dim) if dim.count() <= BROADCAST_MEMBERS else dim, on, "left")
    keyed = (
        keyed.withColumn("order_date_key", date_key("order_date"))
        .withColumn("ship_date_key", date_key("ship_date"))
    )
    numbered = dense_index(keyed, ["file_id", "sheet_row"], "sales_key", total=rows, keys=lines)
    return _conform(numbered, FACT_SALES)


def lookup_keys(df: DataFrame, dim: DataFrame, on: list[str], key: str) -> DataFrame:
    """Many-to-one left lookup of ``key`` from ``dim`` on ``on``, with its checks.

    Raises LoadError when the dimension repeats a natural key (which would
    multiply lines) or when a line finds no key.  Both checks are aggregates;
    the join itself is left to adaptive execution.
    """
    repeated = dim.groupBy(*on).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").limit(1).count()
    if repeated:
        raise LoadError(f"dimension repeats natural keys on {on}")
    out = df.join(dim.select(key, *on), on, "left")
    missing = out.filter(F.col(key).isNull()).limit(1).count()
    if missing:
        raise LoadError(f"lines without a {key}")
    return out
