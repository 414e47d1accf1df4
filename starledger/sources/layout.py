"""File layout of the published fact for selective reads.

The fact is written partitioned by order year, range-partitioned and sorted
by (order_date_key, sales_key) so each file covers a narrow date range, and
with Parquet bloom filters on the customer, product and location keys.  Date
filters prune partitions and row groups by min/max statistics; key lookups
skip row groups through the bloom filters.  Registered as a catalog table,
its statistics are refreshed with ANALYZE TABLE for the cost-based planner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.schema import FACT_SALES
from starledger.warehouse import Warehouse

BLOOM_KEYS = ["customer_key", "product_key", "location_key"]


def cluster_fact(wh: Warehouse, path: str, ranges: int | None = None,
                 table: str | None = None) -> DataFrame:
    """Write the clustered fact to ``path`` and return it read back (same rows as the fact)."""
    spark = wh.fact_sales.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    fact = wh.fact_sales.withColumn("order_year", (F.col("order_date_key") / 10000).cast("int"))
    writer = (fact.repartitionByRange(n, "order_date_key", "sales_key")
              .sortWithinPartitions("order_date_key", "customer_key", "product_key")
              .write.mode("errorifexists").partitionBy("order_year"))
    for key in BLOOM_KEYS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
    writer.parquet(path)
    name = table or f"fact_sales_clustered_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS "
              f"order_date_key, ship_date_key, customer_key, product_key, location_key")
    return spark.table(name).select(*FACT_SALES.fieldNames())
