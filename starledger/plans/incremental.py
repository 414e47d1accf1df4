"""Incremental load: bring a warehouse up to date by merging later deliveries.

A merge takes the deliveries that are current now and weren't at the last merge.
It cleans and judges only those, as the full load does, and writes their fact
lines and a summary of the customers, product members, places and days in them.
A manifest with one row per file name says which delivery counts, so a newer
delivery replaces all that its name contributed, and a refused one leaves nothing.

Dimensions are put together from the summaries of the deliveries that count.  A
member keeps its surrogate key as long as any line uses it, a new one gets a key
that was never used before, and one without lines disappears.

One small record at the end commits lines, dimensions and manifest together.  A
merge that stops before leaves folders that no manifest names; the next run finds
the same deliveries still to be merged.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.operators import model
from starledger.operators.acceptance import accepted_rows, export_acceptance, rejected_lines
from starledger.operators.cleaning import stage_rows
from starledger.operators.model import LOCATION_KEY, LoadError
from starledger.operators.ordered import dense_index
from starledger.plans.common import key_date
from starledger.schema import DIM_CUSTOMER, DIM_LOCATION, DIM_PRODUCT, FACT_SALES
from starledger.sources import exports
from starledger.warehouse import Warehouse

MERGE_COMMIT = T.StructType([
    T.StructField("merge", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("highest_keys", T.MapType(T.StringType(), T.LongType())),
    T.StructField("committed_at", T.StringType()),
])

NATURAL_FACT = ["source_row_id", "file_name", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
                "product_id", "product_name", *LOCATION_KEY, "sales", "quantity", "discount", "profit"]

#: Dimensions with their natural key, their attributes and their schema.
DIMENSIONS = {
    "dim_customer": (["customer_id"], ["customer_name", "segment"], DIM_CUSTOMER),
    "dim_product": (["product_id", "product_name"], ["category", "sub_category"], DIM_PRODUCT),
    "dim_location": (LOCATION_KEY, ["region"], DIM_LOCATION),
}


class MergeState:
    """Fact lines and summaries by merge, manifests, dimensions and commit records under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def head(self):
        """The last commit record, or None."""
        try:
            commits = (self.spark.read.schema(MERGE_COMMIT).option("recursiveFileLookup", "true")
                       .json(f"{self.root}/_commits"))
        except AnalysisException:
            return None
        found = commits.orderBy(F.col("merge").desc()).limit(1).collect()
        return found[0] if found else None

    def write(self, path: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{self.root}/{path}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{path}")

    def read(self, folder: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{folder}/{name}")

    def contributions(self, name: str, manifest: DataFrame) -> DataFrame:
        """What the deliveries that count have written to ``name`` in whichever merge."""
        counted = manifest.filter("accepted").select("file_id", "folder")
        return self.spark.read.parquet(f"{self.root}/{name}").join(counted, ["file_id", "folder"], "left_semi")

    def commit(self, number: int, folder: str, highest: dict[str, int]) -> None:
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        record = self.spark.createDataFrame([(number, folder, highest, now)], MERGE_COMMIT)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{number:09d}")


def _summaries(lines: DataFrame) -> dict[str, DataFrame]:
    """The members and days of each delivery's lines, with the first line of each member."""
    first = F.min("sheet_row").alias("first_row")
    found = {name: lines.groupBy("file_id", *key, *attributes).agg(first) for name, (key, attributes, _) in DIMENSIONS.items()}
    return found | {"days": lines.groupBy("file_id").agg(
        F.least(F.min("order_date"), F.min("ship_date")).alias("lo"),
        F.greatest(F.max("order_date"), F.max("ship_date")).alias("hi"))}


def _check(state: MergeState, manifest: DataFrame, new_lines: DataFrame) -> None:
    """Raise LoadError if the merged lines contradict each other in a way that stops a full load, too."""
    problems = {}
    for name in ("dim_customer", "dim_product"):
        key, attributes, _ = DIMENSIONS[name]
        problems[f"{name} with two values"] = model.attribute_conflicts(
            state.contributions(name, manifest), key, attributes).select(F.concat_ws(" / ", *key).alias("key"))
    known = state.contributions("row_ids", manifest).select("source_row_id", F.col("file_id").alias("other"))
    problems["row id in two accepted deliveries"] = new_lines.join(known, "source_row_id").filter(
        "file_id != other").select(F.col("source_row_id").cast("string").alias("key"))
    for problem, keys in problems.items():
        found = [r["key"] for r in keys.limit(5).collect()]
        if found:
            raise LoadError(f"{problem}: {', '.join(found)}")


def _dimension(state: MergeState, name: str, manifest: DataFrame, previous, highest: int) -> DataFrame:
    """The members in use: known ones with their keys, new ones numbered on from the highest key ever given."""
    key, attributes, schema = DIMENSIONS[name]
    number = schema.fieldNames()[0]
    place = F.struct("file_id", "first_row")
    members = state.contributions(name, manifest).groupBy(*key).agg(*(F.min_by(a, place).alias(a) for a in attributes))
    if previous is None:
        return dense_index(members, key, number).select(*schema.fieldNames())
    keys = state.read(previous["folder"], name).select(number, *key)
    new = dense_index(members.join(keys, key, "left_anti"), key, number).withColumn(number, F.col(number) + highest)
    return members.join(keys, key).unionByName(new).select(*schema.fieldNames())


def merge(state: MergeState, files: DataFrame, lines: DataFrame, until: str | None = None) -> bool:
    """Merge the deliveries exported up to ``until`` (default: all); False if there was nothing to merge."""
    if until is not None:
        files = files.filter(F.col("exported_at") <= F.lit(until).cast("timestamp_ntz"))
    previous, current = state.head(), exports.current_deliveries(files)
    if previous is not None:
        manifest = state.read(previous["folder"], "manifest")
        current = current.join(manifest.select("file_id", "sha256"), ["file_id", "sha256"], "left_anti")
        if current.isEmpty():
            return False
    number = previous["merge"] + 1 if previous else 0
    folder = f"merge-{number:09d}-{uuid.uuid4().hex[:8]}"

    staged = state.write(f"{folder}/staged", stage_rows(exports.current_rows(lines, current)))
    verdict = export_acceptance(current, staged, rejected_lines(staged)).join(current.select("file_id", "sha256"), "file_id")
    changes = verdict.select("file_name", "file_id", "sha256", "accepted", F.lit(folder).alias("folder"))
    if previous is not None:
        changes = manifest.join(changes, "file_name", "left_anti").unionByName(changes)
    manifest = state.write(f"{folder}/manifest", changes)
    accepted = accepted_rows(staged, manifest.filter(F.col("folder") == folder))
    for name, summary in (_summaries(accepted) | {"row_ids": accepted.select("file_id", "source_row_id")}).items():
        state.write(f"{name}/folder={folder}", summary)
    _check(state, manifest, accepted.select("file_id", "source_row_id"))

    highest = dict(previous["highest_keys"]) if previous else {}
    dimensions = {}
    for name in DIMENSIONS:
        dimensions[name] = state.write(f"{folder}/{name}", _dimension(state, name, manifest, previous, highest.get(name, 0)))
        top = dimensions[name].agg(F.max(dimensions[name].columns[0])).first()[0]
        highest[name] = max(highest.get(name, 0), top or 0)
    start = highest.get("fact_sales", 0)
    fact = model.fact_sales(accepted, *dimensions.values()).withColumn("sales_key", F.col("sales_key") + start)
    written = state.write(f"fact_sales/folder={folder}", fact.join(accepted.select("source_row_id", "file_id"), "source_row_id"))
    highest["fact_sales"] = max(start, written.agg(F.max("sales_key")).first()[0] or 0)
    state.commit(number, folder, highest)
    return True


def merged_warehouse(state: MergeState) -> Warehouse:
    """The warehouse after the last commit."""
    head = state.head()
    manifest = state.read(head["folder"], "manifest")
    span = state.contributions("days", manifest).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).filter("lo IS NOT NULL")
    return Warehouse(dim_date=model.calendar_days(span), **{n: state.read(head["folder"], n) for n in DIMENSIONS},
                     fact_sales=state.contributions("fact_sales", manifest).select(*FACT_SALES.fieldNames()))


def merged_fact(state: MergeState) -> DataFrame:
    """The merged fact by natural values, one row per line of an accepted current delivery."""
    wh, manifest = merged_warehouse(state), state.read(state.head()["folder"], "manifest")
    named = state.contributions("fact_sales", manifest).join(manifest.select("file_id", "file_name"), "file_id")
    rows = named.join(wh.dim_customer, "customer_key").join(wh.dim_product, "product_key").join(wh.dim_location, "location_key")
    return rows.withColumns({"order_date": key_date("order_date_key"), "ship_date": key_date("ship_date_key")}).select(*NATURAL_FACT)


def merge_new_deliveries(spark: SparkSession, source_dir: str, root: str, cutoff: str = "2022-01-01 00:00:00") -> DataFrame:
    """Load the deliveries up to ``cutoff``, then merge the later ones; return the merged fact.

    Running again with the same ``root`` goes on after the last commit.
    """
    state = MergeState(spark, root)
    files, lines = exports.export_files(spark, source_dir), exports.order_lines(spark, source_dir)
    if state.head() is None:
        merge(state, files, lines, cutoff)
    merge(state, files, lines)
    return merged_fact(state)
