"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

A block keeps its vectors as columns, one for each dimension.  An anchor reads
the columns in descending order of its own magnitudes and adds up scores for all
rows still in play.  The smallest and largest value of every unread column bound
what a score can still gain or lose.  A row leaves once these bounds keep it out
of every score window, or once enough others in its windows are sure to beat it.
After the last column the remaining scores are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.vectors import best, matrix, meet_in_blocks
from starledger.llm.workspace import Workspace

#: Columns read between two looks at the bounds.
STRIDE = 8


class Columns:
    """The vectors of a block, stored by dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.columns, self.ids = np.ascontiguousarray(vectors.T), ids
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, query: np.ndarray, alive: np.ndarray, windows: list[tuple[float, float]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window the ids and scores of the k best rows in it, among those marked in ``alive``."""
        order = np.argsort(-np.abs(query), kind="stable")
        ends = np.array([query * self.low, query * self.high])[:, order]
        loss, gain = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
        rows = np.flatnonzero(alive)
        scores = np.zeros(len(rows), self.columns.dtype)
        for start in range(0, len(order), STRIDE):
            read = order[start:start + STRIDE]
            for dimension in read:
                scores += query[dimension] * self.columns[dimension, rows]
            least, most = scores + loss[start + len(read)], scores + gain[start + len(read)]
            wanted = np.zeros(len(rows), bool)
            for low, high in windows:
                possible = (most >= low) & (least <= high)
                sure = least[(least >= low) & (most <= high)]
                if len(sure) >= k:
                    possible &= most >= np.partition(sure, -k)[-k]
                wanted |= possible
            rows, scores = rows[wanted], scores[wanted]
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            inside = inside[best(scores[inside], self.ids[rows[inside]], k)]
            found.append((self.ids[rows[inside]], scores[inside].astype(np.int64)))
        return found


def _columns(block: pa.Table) -> tuple[Columns, np.ndarray]:
    return Columns(matrix(block["vector"]), block["id"].to_numpy()), block["label"].to_numpy()


def _first(df: DataFrame, by: list[str], score: str, key: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), key)
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _find_positives(anchors: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        columns, labels = _columns(block)
        found = []
        for own, label, query in zip(asked["id"].to_numpy(), asked["label"].to_numpy(),
                                     matrix(asked["vector"]).astype(columns.columns.dtype)):
            (ids, scores), = columns.scan(query, (labels == label) & (columns.ids != own), [(-np.inf, np.inf)], k)
            found.append((np.full(len(ids), own), ids, scores))
        return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score"], map(np.concatenate, zip(*found)))))

    found = meet_in_blocks(anchors, rows, search, "anchor_id long, positive_id long, positive_score long")
    return _first(found, ["anchor_id"], "positive_score", "positive_id", k).drop("rank")


def mine_hard_negatives(anchors: DataFrame, rows: DataFrame, key: str, label: str, vector: str, positives: int = 5,
                        negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For every anchor and each of its best positives the highest-scoring negatives in a window.

    Scores are inner products with the anchor; vectors are arrays of whole
    numbers.  Positives are the ``positives`` best other rows of the anchor's
    label.  Negatives have another label and score from ``low`` to ``high``
    percent of the positive, so a negative score has none.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; ties go to smaller keys.  Rows with a null key, label or
    vector take no part, vectors of different lengths don't meet, and repeated
    rows count once.  Empty tables and anchors without positives give no rows.
    """
    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        columns, labels = _columns(block)
        found = []
        for own, mine, partners, query in zip(asked["id"].to_numpy(), asked["label"].to_numpy(), asked["positives"].to_pylist(),
                                              matrix(asked["vector"]).astype(columns.columns.dtype)):
            # Whole scores within low..high percent; a score above 0 is needed for a window to exist.
            windows = [(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in partners]
            for p, (ids, scores) in zip(partners, columns.scan(query, labels != mine, windows, negatives)):
                found.append((np.full(len(ids), own), np.full(len(ids), p["positive_id"]), ids,
                              np.full(len(ids), p["positive_score"]), scores))
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found)))))

    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                         F.col(vector).cast("array<int>").alias("vector")).dropna()

    anchors, rows = usable(anchors), usable(rows)
    space = Workspace(rows.sparkSession, "hard-negatives")
    pairs = space.save("positives", _find_positives(anchors, rows, positives))
    partners = pairs.groupBy(F.col("anchor_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))  # few for each anchor
    found = meet_in_blocks(anchors.join(partners, "id"), rows, search,
                           "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
