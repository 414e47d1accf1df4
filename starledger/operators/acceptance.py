"""Which deliveries a load accepts, and the quarantine of rule-breaking rows.

A delivery is refused as a whole: when its header differs from the expected
21 names, when it holds a different number of rows than the sender declared,
or when any of its rows breaks a load rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.text import strip_outer
from starledger.operators.cleaning import DUPLICATE_ROW_ID
from starledger.schema import HEADER


def rejected_lines(staged: DataFrame) -> DataFrame:
    """One row per (file_id, sheet_row, rule) broken, with the raw row id cell.

    Repeated row ids are found with an aggregate on (file_id, source_row_id):
    map-side partial counts keep even a hugely repeated id cheap, and only the
    repeated keys travel back to the rows through a join.
    """
    per_row = staged.select(
        "file_id", "sheet_row", F.col("row_id_text").alias("row_id"),
        F.explode("rules").alias("rule"))
    repeated = (
        staged.filter(F.col("source_row_id").isNotNull())
        .groupBy("file_id", "source_row_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select("file_id", "source_row_id")
    )
    duplicated = (
        staged.join(repeated, ["file_id", "source_row_id"], "left_semi")
        .select("file_id", "sheet_row", F.col("row_id_text").alias("row_id"),
                F.lit(DUPLICATE_ROW_ID).alias("rule"))
    )
    return per_row.unionByName(duplicated)


def export_acceptance(current: DataFrame, staged: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per file name: current delivery, counts, verdict and reasons."""
    rows = staged.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    broken = rejected.groupBy("file_id").agg(F.collect_set("rule").alias("rule_reasons"))
    header_ok = F.coalesce(
        F.transform("header", lambda h: strip_outer(h)) == F.array(*[F.lit(h) for h in HEADER]),
        F.lit(False))
    n = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    reasons = F.array_sort(F.array_distinct(F.concat(
        F.when(~header_ok, F.array(F.lit("header"))).otherwise(F.array().cast("array<string>")),
        F.when(n != F.col("declared_rows"), F.array(F.lit("row_count")))
        .otherwise(F.array().cast("array<string>")),
        F.coalesce(F.col("rule_reasons"), F.array().cast("array<string>")),
    )))
    return (
        current.join(rows, "file_id", "left")
        .join(broken, "file_id", "left")
        .select(
            "file_name", "file_id", F.col("deliveries").cast("bigint").alias("deliveries"),
            n.alias("rows"), "declared_rows",
            (F.size(reasons) == 0).alias("accepted"), reasons.alias("reasons"))
    )


def accepted_rows(staged: DataFrame, acceptance: DataFrame) -> DataFrame:
    """Staged rows of accepted deliveries only."""
    ok = acceptance.filter("accepted").select("file_id")
    return staged.join(ok, "file_id", "left_semi")
