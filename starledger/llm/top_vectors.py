"""The rows with the highest inner products, found by Fagin's threshold algorithm.

For each dimension the rows of a block are listed in order of their value.  A
query reads all lists at once, from the end where its own sign makes
contributions large.  Rows met for the first time are scored in full.  No row
that is still unread can score more than the values at which the lists stand
would together, so the search ends once that bound is below the k-th result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.vectors import best, matrix, meet_in_blocks

#: Rows read from each list before the first look at the bound; doubled every time.
FIRST_DEPTH = 16


class SortedLists:
    """Vectors with their rows listed by value for each dimension, in both directions."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        rising = np.argsort(vectors.T, axis=1, kind="stable").astype(np.int32)
        self.rows = np.stack([rising, rising[:, ::-1]])
        self.values = np.stack([np.take_along_axis(vectors.T, order, axis=1) for order in self.rows])

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of the k best rows but those with the id ``own``, and how many rows were scored."""
        used = np.flatnonzero(query)
        falling = (query[used] > 0).astype(np.intp)
        seen = self.ids == own
        excluded = int(seen.sum())
        ids, scores, start, depth = self.ids[:0], self.vectors[:0, 0], 0, FIRST_DEPTH
        while not seen.all():
            met = np.ones(len(seen), bool)
            if len(used):  # a query of zeros has no list to read: all rows score 0
                met[:] = False
                met[self.rows[falling, used, start:depth]] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            ids = np.concatenate([ids, self.ids[new]])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            kept = best(scores, ids, k)
            ids, scores = ids[kept], scores[kept]
            if depth < len(seen) and len(ids) == k and self.values[falling, used, depth - 1] @ query[used] < scores[-1]:
                break
            start, depth = depth, 2 * depth
        return ids, scores, int(seen.sum()) - excluded


def top_matches(queries: DataFrame, rows: DataFrame, key: str, vector: str, k: int) -> DataFrame:
    """For every query the k rows with the highest inner product.

    Vectors are arrays of whole numbers.  Returns ``query_id``, ``rank`` from 1,
    ``key`` and ``score``; ties go to the smaller key.  A query does not meet rows
    that have its own key.  Rows and queries with a null key or vector take no
    part, vectors of different lengths don't meet, and repeated rows count once.
    With fewer than k rows all are returned, and empty tables give no rows.
    """
    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        lists = SortedLists(matrix(block["vector"]), block["id"].to_numpy())
        found = []
        for own, query in zip(asked["id"].to_numpy(), matrix(asked["vector"]).astype(lists.vectors.dtype)):
            ids, scores, _ = lists.top(query, own, k)
            found.append((np.full(len(ids), own), ids, scores.astype(np.int64)))
        return pa.table(dict(zip(["query_id", "id", "score"], map(np.concatenate, zip(*found)))))

    sides = [df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<int>").alias("vector"))
             .filter("id is not null and vector is not null") for df in (queries, rows)]
    found = meet_in_blocks(*sides, search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
