"""Ready-to-run jobs: each takes a Spark session and a source folder.

A source folder holds the raw tables as Parquet (``export_files``,
``order_lines`` and ``kpi_requests``).  Report jobs read the warehouse
published from that folder, loading and publishing it first when no
committed version matches the current source and code.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import cleaning, profile, quality, reconcile
from starledger.plans import (
    behaviour, delivery_status, drilldown, history, incremental, kpi_functions, kpis, lookups, reports, rewrites, views)
from starledger.plans import business_report as findings
from starledger.operators.model import LoadError
from starledger.plans.load import (
    MEMBERS, STAGED, clean_deliveries, code_digest, publish_load, published, published_warehouse, store_for)
from starledger.sources import exports, fingerprints, layout
from starledger.sources.store import WarehouseStore, workspace_root


def _wh(spark: SparkSession, source_dir: str):
    return published_warehouse(spark, source_dir)


# -- load and its by-products ----------------------------------------------

def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published sales fact of the full load."""
    return _wh(spark, source_dir).fact_sales


def dim_customer(spark, source_dir):
    return _wh(spark, source_dir).dim_customer


def dim_product(spark, source_dir):
    return _wh(spark, source_dir).dim_product


def dim_location(spark, source_dir):
    return _wh(spark, source_dir).dim_location


def dim_date(spark, source_dir):
    return _wh(spark, source_dir).dim_date


def export_acceptance(spark, source_dir):
    return published(spark, source_dir).acceptance


def rejected_lines(spark, source_dir):
    return published(spark, source_dir).rejected


def cleaning_log(spark, source_dir):
    return cleaning.cleaning_log(published(spark, source_dir).accepted)


def control_totals(spark, source_dir):
    return cleaning.control_totals(published(spark, source_dir).accepted)


def post_load_audit(spark, source_dir):
    return published(spark, source_dir).audit


# -- reports ----------------------------------------------------------------

def executive_kpis(spark, source_dir):
    return reports.executive_kpis(_wh(spark, source_dir))


def category_performance(spark, source_dir):
    return reports.category_performance(_wh(spark, source_dir))


def top_products_by_sales(spark, source_dir):
    return reports.top_products_by_sales(_wh(spark, source_dir))


def top_products_by_profit(spark, source_dir):
    return reports.top_products_by_profit(_wh(spark, source_dir))


def loss_making_products(spark, source_dir):
    return reports.loss_making_products(_wh(spark, source_dir))


def unprofitable_categories(spark, source_dir):
    return reports.unprofitable_categories(_wh(spark, source_dir))


def top_cities(spark, source_dir):
    return reports.top_cities(_wh(spark, source_dir))


def state_performance(spark, source_dir):
    return reports.state_performance(_wh(spark, source_dir))


def top_customers(spark, source_dir):
    return reports.top_customers(_wh(spark, source_dir))


def frequent_customers(spark, source_dir):
    return reports.frequent_customers(_wh(spark, source_dir))


def segment_performance(spark, source_dir):
    return reports.segment_performance(_wh(spark, source_dir))


def annual_trend(spark, source_dir):
    return reports.annual_trend(_wh(spark, source_dir))


def quarterly_trend(spark, source_dir):
    return reports.quarterly_trend(_wh(spark, source_dir))


def monthly_trend(spark, source_dir):
    return reports.monthly_trend(_wh(spark, source_dir))


def discount_bands(spark, source_dir):
    return reports.discount_bands(_wh(spark, source_dir))


def ship_mode_performance(spark, source_dir):
    return reports.ship_mode_performance(_wh(spark, source_dir))


def shipping_delay(spark, source_dir):
    return reports.shipping_delay(_wh(spark, source_dir))


def loss_lines_by_state(spark, source_dir):
    return reports.loss_lines_by_state(_wh(spark, source_dir))


def category_discount_profit(spark, source_dir):
    return reports.category_discount_profit(_wh(spark, source_dir))


def loss_making_cities(spark, source_dir):
    return reports.loss_making_cities(_wh(spark, source_dir))


def top_products_per_category(spark, source_dir):
    return reports.top_products_per_category(_wh(spark, source_dir))


def sales_growth(spark, source_dir):
    return reports.sales_growth(_wh(spark, source_dir))


def running_totals(spark, source_dir):
    return reports.running_totals_by_month(_wh(spark, source_dir))


def moving_average(spark, source_dir):
    return reports.moving_average(_wh(spark, source_dir))


def customer_spend_tiers(spark, source_dir):
    return reports.customer_spend_tiers(_wh(spark, source_dir))


def repeat_customer_mix(spark, source_dir):
    return reports.repeat_customer_mix(_wh(spark, source_dir))


def abc_classes(spark, source_dir):
    return reports.abc_classes(_wh(spark, source_dir))


def top_customer_decile(spark, source_dir):
    return reports.top_customer_decile(_wh(spark, source_dir))


def below_category_average(spark, source_dir):
    return reports.below_category_average(_wh(spark, source_dir))


def loss_share_by_subcategory(spark, source_dir):
    return reports.loss_share_by_subcategory(_wh(spark, source_dir))


def loss_share_by_state(spark, source_dir):
    return reports.loss_share_by_state(_wh(spark, source_dir))


def loss_share_by_product(spark, source_dir):
    return reports.loss_share_by_product(_wh(spark, source_dir))


def products_bought_together(spark, source_dir):
    return behaviour.products_bought_together(_wh(spark, source_dir))


def customer_retention(spark, source_dir):
    return behaviour.customer_retention(_wh(spark, source_dir))


def business_report(spark, source_dir):
    return findings.business_report(_wh(spark, source_dir))


def order_lines_by_status(spark, source_dir):
    """Write the status of every delivery, then count the lines of all deliveries by order month and status."""
    lines = exports.order_lines(spark, source_dir)
    deliveries = delivery_status.write_delivery_status(exports.export_files(spark, source_dir), lines, new_store(spark, "status"))
    return delivery_status.order_lines_by_status(lines, deliveries)


# -- views ------------------------------------------------------------------

def vw_sales_detail(spark, source_dir):
    wh = _wh(spark, source_dir)
    return views.register_views(wh)["vw_sales_detail"]


def vw_order_summary(spark, source_dir):
    return views.vw_order_summary(_wh(spark, source_dir))


def vw_monthly_kpis(spark, source_dir):
    return views.vw_monthly_kpis(_wh(spark, source_dir))


def vw_customer_kpis(spark, source_dir):
    return views.vw_customer_kpis(_wh(spark, source_dir))


def vw_product_performance(spark, source_dir):
    return views.vw_product_performance(_wh(spark, source_dir))


def vw_category_region_profitability(spark, source_dir):
    return views.vw_category_region_profitability(_wh(spark, source_dir))


def dashboard_drilldown(spark, source_dir):
    return drilldown.dashboard_drilldown(_wh(spark, source_dir))


# -- KPI routines -------------------------------------------------------------

def calculate_kpis(spark, source_dir):
    return kpis.calculate_kpis(_wh(spark, source_dir), exports.kpi_requests(spark, source_dir))


def kpi_by_period(spark, source_dir):
    return kpis.kpi_by_period(_wh(spark, source_dir), exports.kpi_requests(spark, source_dir))


def kpi_routines_in_sql(spark, source_dir):
    """KPIs overall and per year, quarter and month, through the routines' SQL functions."""
    return kpi_functions.kpi_overview(_wh(spark, source_dir))


# -- versions of the warehouse ------------------------------------------------

def new_store(spark: SparkSession, purpose: str) -> WarehouseStore:
    """A store in a folder of its own, below the shared workspace."""
    return WarehouseStore(spark, f"{workspace_root(spark)}/starledger/{purpose}/{uuid.uuid4().hex}")


def create_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create an empty warehouse, load it and create it afresh; the rows of each table at every opening."""
    store, counts = new_store(spark, "created"), []

    def open_and_count() -> None:
        wh = store.open_latest()
        counts.append({name: df.count() for name, df in wh.tables().items()})

    store.create()
    open_and_count()
    publish_load(spark, exports.export_files(spark, source_dir), exports.order_lines(spark, source_dir), store, source_dir)
    open_and_count()
    store.create()
    open_and_count()
    tables = [(name, [f"{c} {kind}" for c, kind in df.dtypes], *(c[name] for c in counts))
              for name, df in store.open_latest().tables().items()]
    return spark.createDataFrame(tables, "table_name string, columns array<string>, created_rows bigint, "
                                         "loaded_rows bigint, recreated_rows bigint")


def remove_old_versions(spark: SparkSession, source_dir: str, keep: int = 2,
                        cutoffs: tuple[str | None, ...] = ("2022-01-01", "2023-01-01", None)) -> DataFrame:
    """Publish a version of the deliveries before each cutoff, then keep only the newest.

    One row per published version: its fact rows when published, and those read
    from it after the removal.  A load that fails publishes nothing.  The loads
    share the cleaned rows, so every delivery is cleaned once.
    """
    store, published_lines = new_store(spark, "renewed"), {}
    files, lines = exports.export_files(spark, source_dir), exports.order_lines(spark, source_dir)
    known = [files if cutoff is None else files.filter(F.col("exported_at") < F.lit(cutoff).cast("timestamp_ntz"))
             for cutoff in cutoffs]
    cleaned = clean_deliveries(known, lines, store)
    for cutoff, seen in zip(cutoffs, known):
        try:
            load = publish_load(spark, seen, lines, store, str(cutoff), cleaned=cleaned)
        except LoadError:
            continue
        published_lines[load.version] = load.warehouse.fact_sales.count()
    removed = store.remove_old_versions(keep, intermediate=(STAGED, MEMBERS))
    rows = [(i, n, version not in removed, None if version in removed else store.open(version).fact_sales.count())
            for i, (version, n) in enumerate(published_lines.items(), 1)]
    return spark.createDataFrame(rows, "version int, published_lines bigint, kept boolean, readable_lines bigint")


def _history(spark: SparkSession, source_dir: str) -> history.History:
    return history.load_history(exports.export_files(spark, source_dir), exports.order_lines(spark, source_dir),
                                exports.read_table(spark, source_dir, "warehouse_loads"), new_store(spark, "history"))


def monthly_restatements(spark, source_dir):
    """The order months that each published version of the warehouse restated."""
    return history.monthly_restatements(_history(spark, source_dir))


def kpi_requests_answered_at(spark, source_dir):
    """KPI requests answered from the version that was published when their batch was asked."""
    return history.kpi_requests_answered_at(_history(spark, source_dir),
                                            exports.read_table(spark, source_dir, "kpi_batch_requests"))


# -- lookups ----------------------------------------------------------------
# Lookups without a stated default use the values of the warehouse's first
# fact line, so they always hit existing data.

def order_range_totals(spark, source_dir):
    return lookups.order_range_totals(_wh(spark, source_dir))


def ship_range_totals(spark, source_dir):
    return lookups.ship_range_totals(_wh(spark, source_dir))


def customer_lookup(spark, source_dir):
    return lookups.customer_lookup(_wh(spark, source_dir))


def product_lookup(spark, source_dir):
    wh = _wh(spark, source_dir)
    first = wh.fact_sales.filter("sales_key = 1").join(wh.dim_product, "product_key")
    return lookups.product_lookup(wh, first.select("product_id").scalar())


def _first_detail(wh):
    return views.vw_sales_detail(wh).filter("sales_key = 1")  # pushed down to the fact's scan


def state_category_slice(spark, source_dir):
    wh = _wh(spark, source_dir)
    first = _first_detail(wh)
    return lookups.state_category_slice(wh, first.select("state").scalar(),
                                        first.select("product_category").scalar())


def state_category_totals(spark, source_dir):
    wh = _wh(spark, source_dir)
    first = _first_detail(wh)
    return lookups.state_category_totals(wh, first.select("state").scalar(),
                                         first.select("product_category").scalar())


def order_detail_lines(spark, source_dir):
    wh = _wh(spark, source_dir)
    first = wh.fact_sales.filter("sales_key = 1")
    return lookups.order_detail_lines(wh, first.select("order_id").scalar())


def month_lines(spark, source_dir):
    return lookups.month_lines(_wh(spark, source_dir))


def below_average_products(spark, source_dir):
    return lookups.below_average_products(_wh(spark, source_dir))


# -- profiling of the raw source ----------------------------------------------

def raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw cells of the current deliveries, copies of a sheet row dropped."""
    current = exports.current_deliveries(exports.export_files(spark, source_dir))
    return exports.current_rows(exports.order_lines(spark, source_dir), current)


def profile_columns(spark, source_dir):
    return profile.profile_columns(raw_rows(spark, source_dir))


def profile_columns_approx(spark, source_dir):
    return profile.profile_columns_approx(raw_rows(spark, source_dir))


def profile_types(spark, source_dir):
    return profile.profile_types(raw_rows(spark, source_dir))


def profile_duplicates(spark, source_dir):
    return profile.profile_duplicates(raw_rows(spark, source_dir))


def profile_key_repetition(spark, source_dir):
    return profile.profile_key_repetition(raw_rows(spark, source_dir))


def profile_dependencies(spark, source_dir):
    return profile.profile_dependencies(raw_rows(spark, source_dir))


def profile_order_consistency(spark, source_dir):
    return profile.profile_order_consistency(raw_rows(spark, source_dir))


def profile_dates(spark, source_dir):
    return profile.profile_dates(raw_rows(spark, source_dir))


def profile_numeric(spark, source_dir):
    return profile.profile_numeric(raw_rows(spark, source_dir))


def profile_rules(spark, source_dir):
    return profile.profile_rules(raw_rows(spark, source_dir))


def profile_whitespace(spark, source_dir):
    return profile.profile_whitespace(raw_rows(spark, source_dir))


def profile_domains(spark, source_dir):
    return profile.profile_domains(raw_rows(spark, source_dir))


def profile_head_tail(spark, source_dir):
    return profile.profile_head_tail(raw_rows(spark, source_dir))


def profile_report(spark, source_dir):
    """Profile the raw source and write the report to the shared workspace.

    It runs on the raw tables only, so it can (and should) run before a load.
    """
    report = profile.profile_report(raw_rows(spark, source_dir))
    store = store_for(spark, source_dir)
    path = f"{store.root}/profiles/{store.new_version()}"
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# -- checks on the published warehouse -----------------------------------------

def validation_report(spark, source_dir):
    result = published(spark, source_dir)
    return quality.validation_report(result.warehouse, result.accepted)


def reconcile_groups(spark, source_dir):
    result = published(spark, source_dir)
    return reconcile.reconcile_groups(result.accepted, result.warehouse)


def reconcile_rows(spark, source_dir):
    result = published(spark, source_dir)
    return reconcile.reconcile_rows(result.accepted, result.warehouse)


def reconciliation_report(spark, source_dir):
    result = published(spark, source_dir)
    return reconcile.reconciliation_report(result.accepted, result.warehouse)


def require_reconciled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the reconciliation report, then raise ReconciliationError if any check failed."""
    path = f"{workspace_root(spark)}/starledger/reports/reconciliation-{uuid.uuid4().hex}"
    reconciliation_report(spark, source_dir).write.parquet(path)
    report = spark.read.parquet(path)
    failed = reconcile.failed_checks(report)
    if failed:
        raise reconcile.ReconciliationError(f"{failed} reconciliation checks failed; see {path}")
    return report


def check_view_grain(spark, source_dir):
    wh = _wh(spark, source_dir)
    return reconcile.check_view_grain(wh, {n: f(wh) for n, f in views.VIEWS.items()})


def compare_results(spark, source_dir):
    """The four hand-written rewrites, each compared with its original form."""
    return rewrites.compare_rewrites(_wh(spark, source_dir))


# -- layout, manifests and incremental merges ----------------------------------

def cluster_fact(spark, source_dir):
    """The published fact rewritten in its read-optimised layout, read back."""
    wh = _wh(spark, source_dir)
    store = store_for(spark, source_dir)
    return layout.cluster_fact(wh, f"{store.root}/clustered/{store.new_version()}")


def source_fingerprints(spark, source_dir):
    """Manifest of every delivery (its digest) and every storage file behind the source."""
    return fingerprints.source_fingerprints(spark, source_dir)


def merge_new_deliveries(spark, source_dir, cutoff: str = "2022-01-01 00:00:00"):
    """Warehouse loaded up to the cutoff, then brought up to date by merges.

    Its folder stays the same for a source and a cutoff, so a run after a stop
    goes on where the last one committed, and later runs merge only what is new.
    """
    tag = hashlib.sha1(f"{cutoff} {code_digest()}".encode()).hexdigest()[:16]
    return incremental.merge_new_deliveries(spark, source_dir, f"{store_for(spark, source_dir).root}/merges/{tag}", cutoff)
