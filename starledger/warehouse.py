"""The five-table warehouse as a small holder of DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from starledger.schema import TABLES


@dataclass(frozen=True)
class Warehouse:
    """Four dimensions and the sales fact, plus known row counts.

    ``rows`` holds row counts measured when the tables were written; joins use
    them to decide whether a dimension is small enough to broadcast.
    """

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_location: DataFrame
    fact_sales: DataFrame
    rows: dict[str, int] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in TABLES}

    def register(self) -> None:
        """Expose the five tables to ``spark.sql`` under their names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
