"""The full load: current deliveries to a published, audited warehouse.

Steps, each a Spark job over distributed data:

1. pick the current delivery of every file name and take its rows, with
   repeated copies of a sheet row dropped;
2. stage the rows (trimmed, typed, with the rules each breaks) and write them
   once, so every later step reads the staged table instead of re-cleaning;
3. write the quarantine (rejected_lines) and the acceptance decision;
4. stop on a row id shared by two accepted deliveries, or a customer or
   product member with conflicting attributes;
5. write the four dimensions, then the fact, into a new version folder;
6. enforce the constraints and run the post-load audit on the written files;
7. check that the source did not change, then commit the version.

Nothing is visible to readers until step 7, and a rerun publishes a new
version with identical tables.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import acceptance as acc
from starledger.operators import model
from starledger.operators.cleaning import stage_rows
from starledger.operators.model import LoadError
from starledger.operators.quality import WARNING_RULES, constraint_violations, post_load_audit
from starledger.schema import DIM_CUSTOMER, DIM_DATE, DIM_LOCATION, DIM_PRODUCT, FACT_SALES
from starledger.sources import exports
from starledger.sources.fingerprints import manifest_changes, manifest_digest, source_fingerprints
from starledger.sources.store import WarehouseStore, workspace_root
from starledger.warehouse import Warehouse

ACCEPTANCE = "export_acceptance"
REJECTED = "rejected_lines"
STAGED = "staged_rows"
MEMBERS = "members"  # of the dimensions, before they get their keys
MANIFEST = "source_manifest"
AUDIT_SCHEMA = "check_name string, expected string, actual string, status string"


@dataclass
class LoadResult:
    """A published (or attempted) load and the tables it wrote."""

    version: str
    warehouse: Warehouse
    staged: DataFrame
    acceptance: DataFrame
    rejected: DataFrame
    audit: DataFrame | None
    fingerprint: str

    @property
    def accepted(self) -> DataFrame:
        """Staged rows of accepted deliveries."""
        return acc.accepted_rows(self.staged, self.acceptance)


# Modules whose code decides what a load publishes.
_LOAD_CODE = ["functions", "operators", "sources", "schema.py", "warehouse.py", "plans/load.py", "plans/incremental.py"]


def code_digest() -> str:
    """Digest of the load code, so a stored version is reused only by code that
    would publish the same tables."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha256()
    for part in _LOAD_CODE:
        path = os.path.join(root, part)
        files = [path] if os.path.isfile(path) else sorted(
            os.path.join(folder, n) for folder, _, names in os.walk(path) for n in names)
        for name in files:
            if name.endswith(".py"):
                with open(name, "rb") as fh:
                    h.update(os.path.relpath(name, root).encode())
                    h.update(fh.read())
    return h.hexdigest()[:16]


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Short text identifying the source tables and the load code."""
    row = manifest_digest(source_fingerprints(spark, source_dir, with_digest=False)).first()
    return f"{row['entries']}-{row['digest']}-{code_digest()}"


def store_for(spark: SparkSession, source_dir: str) -> WarehouseStore:
    """The default store of a source folder, under the shared workspace."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:16]
    return WarehouseStore(spark, f"{workspace_root(spark)}/starledger/warehouses/{tag}")


def clean_deliveries(known: list[DataFrame], lines: DataFrame, store: WarehouseStore) -> DataFrame:
    """Staged rows of every delivery that is current in one of several lists of files, each cleaned once.

    They are written under a version of their own, which is never committed.
    """
    current = reduce(DataFrame.union, [exports.current_deliveries(files).select("file_id") for files in known]).distinct()
    return store.write(store.new_version(), STAGED, stage_rows(exports.current_rows(lines, current)))


def stage(spark: SparkSession, files: DataFrame, lines: DataFrame, store: WarehouseStore, version: str,
          cleaned: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Write staged rows, quarantine and acceptance; return them read back."""
    current = exports.current_deliveries(files)
    if cleaned is None:
        rows = stage_rows(exports.current_rows(lines, current))
    else:
        rows = cleaned.join(current.select("file_id"), "file_id", "left_semi")
    staged = store.write(version, STAGED, rows)
    rejected = store.write(version, REJECTED, acc.rejected_lines(staged).distinct())
    acceptance = store.write(version, ACCEPTANCE,
                             acc.export_acceptance(current, staged, rejected))
    return current, staged, rejected, acceptance


def check_accepted(accepted: DataFrame) -> None:
    """Raise LoadError on conflicts that make the accepted rows unloadable.

    The three conflict searches run as one job: their first offenders are
    unioned under a label and collected together.
    """
    def first(df: DataFrame, label: str, key: list[str]) -> DataFrame:
        return df.limit(5).select(F.lit(label).alias("problem"),
                                  F.concat_ws(" / ", *[F.col(k).cast("string") for k in key]).alias("key"))

    found = (
        first(model.row_id_conflicts(accepted), "row id in two accepted deliveries", ["source_row_id"])
        .unionByName(first(model.attribute_conflicts(accepted, ["customer_id"], ["customer_name", "segment"]),
                           "customer with two names or segments", ["customer_id"]))
        .unionByName(first(model.attribute_conflicts(accepted, ["product_id", "product_name"],
                                                     ["category", "sub_category"]),
                           "product member with two categories or sub-categories",
                           ["product_id", "product_name"]))
    ).collect()
    if found:
        raise LoadError("; ".join(f"{r['problem']}: {r['key']}" for r in found))


def build_tables(accepted: DataFrame, store: WarehouseStore, version: str,
                 rows: int | None = None) -> Warehouse:
    """Write the four dimensions and the fact of ``version``; return them read back.

    ``rows`` is the number of accepted lines, if known.
    """
    def keep(name: str):
        return lambda members: store.write(version, f"{MEMBERS}/{name}", members)

    customers = store.write(version, "dim_customer", model.dim_customer(accepted, keep("customers")), DIM_CUSTOMER)
    products = store.write(version, "dim_product", model.dim_product(accepted, keep("products")), DIM_PRODUCT)
    locations = store.write(version, "dim_location", model.dim_location(accepted, keep("locations")), DIM_LOCATION)
    dates = store.write(version, "dim_date", model.dim_date(accepted), DIM_DATE)
    fact = store.write(version, "fact_sales",
                       model.fact_sales(accepted, customers, products, locations, rows), FACT_SALES)
    return Warehouse(dates, customers, products, locations, fact)


def publish_load(spark: SparkSession, files: DataFrame, lines: DataFrame, store: WarehouseStore,
                 fingerprint: str, manifest=None, cleaned: DataFrame | None = None) -> LoadResult:
    """Load raw export tables into a new version of ``store`` and commit it.

    ``manifest`` is an optional callable returning the source manifest; it is
    taken before and after the load, and any difference aborts the commit.
    ``cleaned`` are the rows of ``clean_deliveries``, if several loads share them.
    Raises LoadError when a rule or check fails; nothing is committed then.
    """
    version = store.new_version()
    before = store.write(version, MANIFEST, manifest()) if manifest else None
    _, staged, rejected, acceptance = stage(spark, files, lines, store, version, cleaned)
    accepted = acc.accepted_rows(staged, acceptance)
    check_accepted(accepted)

    accepted_count = acceptance.filter("accepted").agg(F.sum("rows")).first()[0] or 0
    wh = build_tables(accepted, store, version, int(accepted_count))
    # Constraints and the audit are computed in one job over the written files.
    violations = (constraint_violations(wh)
                  .filter((F.col("violations") > 0) & ~F.col("rule").isin(*WARNING_RULES))
                  .select(F.lit("constraint").alias("kind"), F.col("rule").alias("check_name"),
                          F.col("violations").cast("string").alias("expected"),
                          F.lit(None).cast("string").alias("actual"), F.lit("FAIL").alias("status")))
    audit_rows = post_load_audit(wh, accepted).select(F.lit("audit").alias("kind"), "*")
    checked = violations.unionByName(audit_rows).collect()
    broken = [r for r in checked if r["kind"] == "constraint"]
    if broken:
        raise LoadError("constraint violations: "
                        + ", ".join(f"{r['check_name']}={r['expected']}" for r in broken))
    audit = store.write(version, "post_load_audit", spark.createDataFrame(
        [tuple(r)[1:] for r in checked if r["kind"] == "audit"], AUDIT_SCHEMA))
    failed = [r for r in checked if r["kind"] == "audit" and r["status"] != "PASS"]
    if failed:
        raise LoadError("post-load audit failed: " + ", ".join(r["check_name"] for r in failed))
    if manifest:
        moved = manifest_changes(before, manifest(), ["kind", "key"]).limit(5).collect()
        if moved:
            raise LoadError("source changed during the load: " + ", ".join(r["key"] for r in moved))
    audited = {r["check_name"]: r["actual"] for r in checked if r["kind"] == "audit"}
    rows = {t: int(audited[f"row_count_{t}"]) for t in ["dim_date", "dim_customer", "dim_product",
                                                         "dim_location", "fact_sales"]}
    store.commit(version, fingerprint, rows)
    wh = Warehouse(**wh.tables(), rows=rows)
    return LoadResult(version, wh, staged, acceptance, rejected, audit, fingerprint)


def load_warehouse(spark: SparkSession, source_dir: str, store: WarehouseStore | None = None,
                   fingerprint: str | None = None) -> LoadResult:
    """Run the full load of ``source_dir`` and publish it; raise LoadError on failure."""
    store = store or store_for(spark, source_dir)
    return publish_load(
        spark, exports.export_files(spark, source_dir), exports.order_lines(spark, source_dir),
        store, fingerprint or source_fingerprint(spark, source_dir),
        manifest=lambda: source_fingerprints(spark, source_dir))


def open_version(store: WarehouseStore, head) -> LoadResult:
    """A committed version read back with its staging tables."""
    spark = store.spark
    version = head["version"]
    wh = store.open(version, head["rows"])

    def read(name: str) -> DataFrame:
        return spark.read.parquet(store.table_path(version, name))

    return LoadResult(version, wh, read(STAGED), read(ACCEPTANCE), read(REJECTED),
                      read("post_load_audit"), head["fingerprint"])


_PUBLISHED: dict[tuple[str, str], LoadResult] = {}


def published(spark: SparkSession, source_dir: str) -> LoadResult:
    """The published warehouse of ``source_dir``, loading it when needed.

    A committed version whose fingerprint matches the current source and code
    is reused; otherwise the load runs and publishes a new one.  The source is
    looked at on every call, so a long session sees new deliveries.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir))
    fingerprint = source_fingerprint(spark, source_dir)
    if key in _PUBLISHED and _PUBLISHED[key].fingerprint == fingerprint:
        return _PUBLISHED[key]
    store = store_for(spark, source_dir)
    head = store.latest(fingerprint)
    if head is not None:
        result = open_version(store, head)
    else:
        result = load_warehouse(spark, source_dir, store, fingerprint)
    _PUBLISHED[key] = result
    return result


def published_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return published(spark, source_dir).warehouse
