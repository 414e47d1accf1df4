"""Small raw exports built by the tests.

Every row here is made up for the tests: invented order lines that sit on
rounding, band and tier boundaries, plus copies with one fault each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.schema import COLUMNS, HEADER

# Seven invented rows: boundaries, ties, rounding and a month gap.
EDGE_ROWS = [
    ["1", "O1", "2020-01-31", "2020-02-04", "Standard Class", "C1", "Ada", "Consumer", "XX", "Alpha", "S1",
     "01001", "North", "P1", "Furniture", "Chairs", "Chair", "3000", "2", "0", "650"],
    ["2", "O1", "2020-01-31", "2020-02-04", "Standard Class", "C1", "Ada", "Consumer", "XX", "Alpha", "S1",
     "01001", "North", "P2", "Technology", "Phones", "Phone ", "1000", "1", "0.2", "100"],
    ["3", "O2", "2020-02-29", "2020-02-29", "Same Day", "C1", "Ada", "Consumer", "XX", "Alpha", "S1",
     "01002.0", "North", "P2", "Technology", "Phones", "Phone", "1000", "1", "0.2001", "-50"],
    ["4", "O3", "2020-04-01", "2020-04-03", "First Class", "C2", "Bo", "Corporate", "XX", "Alpha", "S2",
     "20002", "South", "P1", "Furniture", "Chairs", "Chair Mk2", "999.99995", "3", "0.4", "-700"],
    ["5", "O4", "2020-12-31", "2021-01-03", "Second Class", "C3", "Cy", "Home Office", "XX", "Beta", "S2",
     "20003", "South", "P3", "Office", "Paper", "Pad", "2.00005", "1", "0.8", "-0.0025"],
    ["6", "O5", "2021-01-15", "2021-01-19", "Standard Class", "C3", "Cy", "Home Office", "XX", "Beta", "S2",
     "20003", "South", "P4", "Office", "Paper", "Sample", "0", "1", "1", "0"],
    ["7", "O5", "2021-01-15", "2021-01-19", "Standard Class", "C3", "Cy", "Home Office", "XX", "Beta", "S2",
     "20003", "South", "P5", "Technology", "Phones", "Dock", "100", "1", "0", "50"],
]

FILES_SCHEMA = ("file_id bigint, file_name string, exported_at string, declared_rows int, "
                "header array<string>, sha256 string")
LINES_SCHEMA = "file_id bigint, sheet_row int, " + ", ".join(f"{c} string" for c in COLUMNS)


def export(spark: SparkSession, deliveries: list[dict]) -> tuple[DataFrame, DataFrame]:
    """export_files and order_lines tables from a list of deliveries.

    Each delivery: file_id, file_name, exported_at, rows (lists of 21 cells),
    and optionally header and declared_rows.
    """
    files, lines = [], []
    for d in deliveries:
        rows = d["rows"]
        files.append((d["file_id"], d["file_name"], d["exported_at"], d.get("declared_rows", len(rows)),
                      d.get("header", HEADER), d.get("sha256", f"{d['file_id']:064d}")))
        for i, r in enumerate(rows):
            lines.append((d["file_id"], i + 2, *r))
    f = spark.createDataFrame(files, FILES_SCHEMA).withColumn(
        "exported_at", F.col("exported_at").cast("timestamp_ntz"))
    ol = spark.createDataFrame(lines, LINES_SCHEMA)
    return f, ol


def one_file(rows, file_id: int = 1, name: str = "exports/a.xlsx", when: str = "2024-01-01 00:00:00",
             **extra) -> dict:
    return {"file_id": file_id, "file_name": name, "exported_at": when, "rows": rows, **extra}


def with_cell(row: list[str], column: str, value) -> list:
    out = list(row)
    out[COLUMNS.index(column)] = value
    return out


def plan(df: DataFrame) -> str:
    """The physical plan, to see what is shuffled or computed again."""
    return df._jdf.queryExecution().executedPlan().toString()
