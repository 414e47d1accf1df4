"""Versioned, all-or-nothing storage of the warehouse on any Hadoop file system.

Parquet has no multi-table transactions, so a publish writes every table of
a load into a fresh version folder, audits the written files and only then
writes one small commit record.  Readers resolve the newest commit once and
read that version; a stopped or failed load leaves an uncommitted folder
that no reader ever sees.  This assumes one writer per store at a time.

Commit records are written with Spark's own output committer, so a record is
visible only once it is complete, on local disks and object stores alike.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.schema import TABLES
from starledger.warehouse import Warehouse

COMMIT = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("rows", T.MapType(T.StringType(), T.LongType())),
])


def workspace_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/")


class WarehouseStore:
    """Version folders and commit records under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._begun: list[str] = []

    # -- layout -----------------------------------------------------------
    def version_path(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def table_path(self, version: str, name: str) -> str:
        return f"{self.version_path(version)}/{name}"

    def new_version(self) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"{stamp}-{uuid.uuid4().hex[:8]}"
        self._begun.append(version)
        return version

    # -- writing ----------------------------------------------------------
    def write(self, version: str, name: str, df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
        """Write one table of a version and return it read back from storage."""
        path = self.table_path(version, name)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def commit(self, version: str, fingerprint: str, rows: dict[str, int]) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).isoformat()
        record = self.spark.createDataFrame([(version, now, fingerprint, rows)], COMMIT)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{version}")

    def remove_old_versions(self, keep: int = 2, intermediate: tuple[str, ...] = ()) -> list[str]:
        """Free the storage of all but the newest ``keep`` versions; return the committed versions that went.

        Versions that never were committed go too, and so do the tables named in
        ``intermediate``, which only the load itself reads.  A version's commit
        record goes first: a stop on the way leaves no record without its files,
        and the next call removes the rest.  Only versions begun through this
        object are touched, never those of another run.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        commits = self.commits()
        committed = sorted(r["version"] for r in commits.select("version").collect()) if commits is not None else []
        kept = set(committed[-keep:])
        for version in self._begun:
            if version in kept:
                for name in intermediate:
                    self._delete(self.table_path(version, name))
            else:
                self._delete(f"{self.root}/_commits/{version}")
                self._delete(self.version_path(version))
        return [v for v in committed if v in self._begun and v not in kept]

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = target.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if files.exists(target) and not files.delete(target, True):
            raise OSError(f"cannot delete {path}")

    # -- reading ----------------------------------------------------------
    def commits(self) -> DataFrame | None:
        try:
            return (self.spark.read.schema(COMMIT).option("recursiveFileLookup", "true")
                    .json(f"{self.root}/_commits"))
        except AnalysisException:
            return None

    def latest(self, fingerprint: str | None = None):
        """Newest commit record, optionally for one source fingerprint."""
        commits = self.commits()
        if commits is None:
            return None
        if fingerprint is not None:
            commits = commits.filter(F.col("fingerprint") == fingerprint)
        found = commits.orderBy(F.col("version").desc()).limit(1).collect()
        return found[0] if found else None

    def open(self, version: str, rows: dict[str, int] | None = None) -> Warehouse:
        tables = {n: self.spark.read.schema(s).parquet(self.table_path(version, n))
                  for n, s in TABLES.items()}
        return Warehouse(**tables, rows=dict(rows or {}))

    def open_latest(self) -> Warehouse:
        head = self.latest()
        if head is None:
            raise FileNotFoundError(f"no committed warehouse under {self.root}")
        return self.open(head["version"], head["rows"])

    def create(self) -> Warehouse:
        """Commit a version whose five tables are empty, and open it."""
        version, rows = self.new_version(), dict.fromkeys(TABLES, 0)
        for name, schema in TABLES.items():
            self.write(version, name, self.spark.createDataFrame([], schema), schema)
        self.commit(version, "created", rows)
        return self.open(version, rows)
