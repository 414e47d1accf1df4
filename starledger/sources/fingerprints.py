"""Source manifests: what the load read, so a change during the load is caught.

Two kinds of manifest are kept.  The delivery manifest comes from the export
table itself (one SHA-256 per delivered workbook); the file manifest lists the
storage files behind a table (path, size, modification time), read with the
``binaryFile`` source without opening the files.  For a folder of raw
workbooks, ``file_manifest(..., with_digest=True)`` hashes every file on the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def delivery_manifest(files: DataFrame) -> DataFrame:
    """(file_id, file_name, exported_at, sha256) of every delivery."""
    return files.select("file_id", "file_name", "exported_at", "sha256")


def file_manifest(spark: SparkSession, path: str | list[str], with_digest: bool = False,
                  glob: str | None = None) -> DataFrame:
    """(path, length, modified[, sha256]) of every file under ``path``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    cols = [F.col("path"), F.col("length"), F.col("modificationTime").alias("modified")]
    if with_digest:
        cols.append(F.sha2(F.col("content"), 256).alias("sha256"))
    return df.select(*cols)


def manifest_changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Entries that changed, appeared or vanished between two manifests.

    A full outer join on ``key``; every other column is compared.
    """
    values = [c for c in before.columns if c not in key]
    b = before.select(*key, F.struct(*values).alias("before"))
    a = after.select(*key, F.struct(*values).alias("after"))
    joined = b.join(a, key, "full")
    change = (F.when(F.col("before").isNull(), F.lit("appeared"))
              .when(F.col("after").isNull(), F.lit("vanished"))
              .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("changed")))
    return joined.withColumn("change", change).filter(F.col("change").isNotNull())


def manifest_digest(manifest: DataFrame) -> DataFrame:
    """Order-independent digest of a manifest: row count and a sum of row hashes.

    The sum is taken as a decimal so that it cannot overflow.
    """
    h = F.xxhash64(*[F.col(c) for c in manifest.columns]).cast("decimal(38,0)")
    return manifest.agg(F.count(F.lit(1)).alias("entries"),
                        F.coalesce(F.sum(h), F.lit(0).cast("decimal(38,0)")).alias("digest"))


def source_fingerprints(spark: SparkSession, source_dir: str, with_digest: bool = True) -> DataFrame:
    """Manifest of the export deliveries plus the storage files that a load reads.

    One row per entry: kind ('delivery' or 'file'), key, and its fingerprint
    text.  A storage file's fingerprint holds the SHA-256 of its bytes; without
    ``with_digest`` its size and time of change stand in, and no file is opened.
    Comparing two manifests with ``manifest_changes`` on (kind, key) tells
    whether the source moved under a load.  Other tables in the folder do not count.
    """
    from starledger.sources.exports import export_files

    deliveries = delivery_manifest(export_files(spark, source_dir)).select(
        F.lit("delivery").alias("kind"),
        F.col("file_id").cast("string").alias("key"),
        F.concat_ws("|", "file_name", F.col("exported_at").cast("string"), "sha256").alias("fingerprint"))
    folder = source_dir.rstrip("/")
    storage = file_manifest(spark, [f"{folder}/{t}.parquet" for t in ("export_files", "order_lines")], with_digest)
    known = [F.col(c).cast("string") for c in storage.columns if c != "path"]
    return deliveries.unionByName(storage.select(
        F.lit("file").alias("kind"), F.col("path").alias("key"), F.concat_ws("|", *known).alias("fingerprint")))
