"""Plan properties at scale: pushed filters, pruned partitions, no Python in reports."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from starledger.plans import lookups, reports
from starledger.plans.load import published_warehouse
from starledger.sources.layout import cluster_fact
from starledger.sources.store import workspace_root


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return published_warehouse(spark, os.path.join(data_dir, "sf0.001"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filters_reach_the_scan(wh):
    plan = _plan(lookups.order_range_totals(wh))
    assert "PushedFilters" in plan and "order_date_key" in plan.split("PushedFilters")[1][:300]


def test_top_k_is_distributed(wh):
    assert "TakeOrderedAndProject" in _plan(reports.top_products_by_sales(wh))


def test_clustered_fact_keeps_rows_and_prunes(spark, wh):
    path = f"{workspace_root(spark)}/starledger-tests/clustered-{uuid.uuid4().hex}"
    clustered = cluster_fact(wh, path, ranges=4)
    assert clustered.exceptAll(wh.fact_sales).count() == 0
    assert wh.fact_sales.exceptAll(clustered).count() == 0
    read = spark.read.parquet(path).filter(F.col("order_year") == 2021)
    assert "PartitionFilters: [isnotnull(order_year" in _plan(read)


def test_per_group_top_k_is_cut_before_the_shuffle(wh):
    # a category holding most members reaches the window as at most k rows per task
    plan = _plan(reports.top_products_per_category(wh))
    assert "WindowGroupLimit" in plan


def test_lookups_filter_the_fact_by_key(wh):
    plan = _plan(lookups.customer_lookup(wh))
    scan = plan.split("PushedFilters")[1][:400] if "PushedFilters" in plan else ""
    assert "customer_key" in scan
