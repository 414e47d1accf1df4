"""Exact scores between vectors of whole numbers, computed block by block.

Some searches compare a stated set of queries with all rows of a table.  Here
both are dealt into blocks by hash, and every pair of blocks meets in one task,
which then holds a bounded number of vectors, however large the table and
however common a label or a vector.  Neither side is broadcast or gathered.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows and queries that meet in one task.
ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
#: Whole numbers up to this size are exact as doubles.
_EXACT = 2.0 ** 53


def scaled_vector(vector: Column, factor: int) -> Column:
    """floor(factor * x) of every component; null for a vector that is null or empty or has a component without such a value."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * factor).try_cast("int"))
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (
        F.abs(x.cast("double")) < F.lit(2.0 ** 31 / factor)))
    return F.when(usable, scaled)


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix, in a type that keeps their inner products exact."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    full = flat.reshape(len(vectors), -1)
    largest = float(np.abs(flat.astype(np.float64)).max(initial=0))
    return full.astype(np.float64 if largest * largest * full.shape[1] < _EXACT else np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties going to smaller ids."""
    if len(scores) > k:
        close = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return close[np.lexsort((ids[close], -scores[close]))[:k]]
    return np.lexsort((ids, -scores))


def meet_in_blocks(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
                   schema: str) -> DataFrame:
    """Let every query meet every row with a ``vector`` of its length, and union what ``search`` returns.

    ``search`` takes a block of queries and a block of rows.  Repeated rows are
    dropped first, so that copies cannot fill a block.
    """
    queries, rows = queries.distinct(), rows.distinct()
    query_blocks = 1 + queries.count() // QUERIES_PER_BLOCK
    row_blocks = 1 + rows.count() // ROWS_PER_BLOCK

    def dealt(df: DataFrame, own: str, other: str, blocks: int, copies: int) -> DataFrame:
        """``df`` with its block, repeated for every block of the other side."""
        return df.select("*", F.size("vector").alias("length"), F.pmod(F.xxhash64(*df.columns), F.lit(blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<bigint>")).alias(other))

    asked = dealt(queries, "query_block", "row_block", query_blocks, row_blocks).withColumn("asks", F.lit(True))
    given = dealt(rows, "row_block", "query_block", row_blocks, query_blocks).withColumn("asks", F.lit(False))

    def run(cell: pa.Table) -> pa.Table:
        asks = cell["asks"]
        block, answers = cell.filter(asks), cell.filter(pc.invert(asks))
        return search(block, answers) if block.num_rows and answers.num_rows else pa.schema([]).empty_table()

    return (asked.unionByName(given, allowMissingColumns=True).groupBy("length", "row_block", "query_block")
            .applyInArrow(run, schema))
