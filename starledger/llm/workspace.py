"""Intermediate tables in the folder that the whole cluster shares.

Iterative jobs write what they need again as Parquet under
``spark.checkpoint.dir``: lineage stays short, a lost executor costs only its
own tasks, and every executor can read the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starledger.sources.store import workspace_root


class Workspace:
    """Tables of one run, in a folder that no other run uses."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{workspace_root(spark)}/starledger/work/{job}-{uuid.uuid4().hex}"
        self._count = 0

    def folder(self, name: str) -> str:
        """A path below this run's folder that has not been handed out before."""
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back from storage."""
        path = self.folder(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
