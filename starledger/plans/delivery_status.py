"""What became of every delivery and its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.text import strip_outer
from starledger.functions.values import parse_day
from starledger.plans.load import stage
from starledger.schema import ORIGIN
from starledger.sources.store import WarehouseStore

#: The month of a file, a folder of its name.
FILE_MONTH = "(?:^|/)([0-9]{4}-[0-9]{2})/"


def write_delivery_status(files: DataFrame, lines: DataFrame, store: WarehouseStore) -> DataFrame:
    """Write one row per delivery with its ``status``: current, refused by the load's rules, or superseded by a later one."""
    version = store.new_version()
    acceptance = stage(store.spark, files, lines, store, version)[-1]
    status = F.when(F.col("accepted").isNull(), "superseded").when(F.col("accepted"), "current").otherwise("refused")
    return store.write(version, "delivery_status", files.select("file_id", "file_name").join(
        acceptance.select("file_id", "accepted"), "file_id", "left").select("file_id", "file_name", status.alias("status")))


def order_lines_by_status(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines of all deliveries per order month and status, late ones of current deliveries apart.

    A line is late when its order month lies before the month of its file.
    Copies of a sheet row count once, and lines without a readable order date
    have a null month.
    """
    filed = F.try_to_date(F.concat(F.regexp_extract("file_name", FILE_MONTH, 1), F.lit("-01")), "yyyy-MM-dd")
    rows = (lines.select(*ORIGIN, F.trunc(parse_day(strip_outer("order_date")), "month").alias("order_month"))
            .dropDuplicates(ORIGIN).join(deliveries.withColumn("filed", filed), "file_id"))
    late = F.coalesce(F.col("order_month") < F.col("filed"), F.lit(False))
    status = F.when((F.col("status") == "current") & F.col("late"), "late").otherwise(F.col("status"))
    return rows.withColumn("late", late).groupBy("order_month", status.alias("status")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("late").alias("late_lines"))
