"""The raw export tables and the choice of each file's current delivery.

``export_files`` holds one row per delivered file (a file name can be
delivered several times); ``order_lines`` holds the decoded sheet rows of
every delivery.  A load only ever looks at the latest delivery of each file
name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.schema import COLUMNS, ORIGIN

BROADCAST_KEYS = 200_000  # a few MB


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a source folder, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def export_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "export_files")


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_lines")


def kpi_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "kpi_requests")


def current_deliveries(files: DataFrame) -> DataFrame:
    """One row per file name: its latest delivery and how many deliveries it had.

    The latest is the greatest exported_at, ties going to the larger file_id.
    ``max_by`` is a plain aggregate, so the work is a partial aggregation per
    task followed by one small shuffle on file_name.
    """
    latest = F.max_by(
        F.struct("file_id", "exported_at", "declared_rows", "header", "sha256"),
        F.struct("exported_at", "file_id"),
    )
    return (
        files.groupBy("file_name")
        .agg(latest.alias("d"), F.count(F.lit(1)).alias("deliveries"))
        .select("file_name", "d.*", "deliveries")
    )


def current_rows(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Sheet rows of current deliveries, raw, with repeated copies dropped.

    Rows equal in (file_id, sheet_row) are copies of one sheet row, so one of
    each is kept.  Only the two narrow key columns are grouped to find the
    repeated keys, and they are counted first: without any, the rows are taken
    as they are, and up to ``BROADCAST_KEYS`` are broadcast.  So the wide rows
    are shuffled only where a large number of keys repeats, whatever size
    Spark would have guessed for the list.
    """
    rows = lines.select(*ORIGIN, *COLUMNS).join(current.select("file_id"), "file_id", "left_semi")
    repeated = (rows.groupBy(*ORIGIN).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select(*ORIGIN))
    keys = repeated.count()
    if not keys:
        return rows
    if keys <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    single = rows.join(repeated, ORIGIN, "left_anti")
    copies = rows.join(repeated, ORIGIN, "left_semi").dropDuplicates(ORIGIN)
    return single.unionByName(copies)


class ContractError(ValueError):
    """A source does not have the expected columns or row count."""


def check_contract(df: DataFrame, columns: list[str], rows: int | None = None) -> DataFrame:
    """Require exactly ``columns`` in that order and, optionally, ``rows`` rows.

    Fronts any reader (Parquet, CSV, workbooks); returns ``df`` unchanged.
    """
    if list(df.columns) != list(columns):
        raise ContractError(f"expected columns {columns}, found {df.columns}")
    if rows is not None:
        found = df.agg(F.count(F.lit(1))).first()[0]
        if found != rows:
            raise ContractError(f"expected {rows} rows, found {found}")
    return df
