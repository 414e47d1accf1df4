"""Shards of equal row counts on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) of a ring of 64-bit hashes, and a
row belongs to the first point at or after its own hash.  A shard takes no more
than its quota; rows beyond it continue clockwise to the next point whose shard
has room.  The quotas add up to the number of rows, so the counts of two shards
differ by one at most, and most rows still stay where a plain ring puts them.

Spark counts the rows between neighbouring points.  The walk around the ring
needs only these counts (their number is shards times points, whatever the
data's size) and yields a short list of runs: rows a to b of this arc go to that
shard.  Ranking the rows of each arc and looking up their run places them all.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VIRTUAL_NODES = 64
_RUNS = "run_arc int, run_from long, run_to long, run_shard int, run_slot long"


def ring_points(n_shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """All points of the ring as (signed 64-bit position, shard), in clockwise order."""
    def position(shard: int, node: int) -> int:
        digest = hashlib.sha256(f"shard {shard} node {node}".encode()).digest()
        return int.from_bytes(digest[:8], "big", signed=True)

    return sorted((position(s, v), s) for s in range(n_shards) for v in range(virtual_nodes))


def arc_of(position: Column, points: list[int]) -> Column:
    """The index of the first of the sorted ``points`` at or after ``position``, and 0 beyond the last.

    A binary search that adds up halving steps as long as the point before the new place is smaller.
    """
    steps = [1 << i for i in reversed(range(len(points).bit_length()))]
    places = F.lit(points)
    before = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: at + F.when(
        F.get(places, at + step - 1) < position, step).otherwise(0))
    return before % len(points)


def walk_ring(counts: dict[int, int], owners: list[int], n_shards: int) -> list[tuple[int, int, int, int, int]]:
    """Give the rows of every arc to shards with room.

    ``counts`` holds rows per arc and ``owners`` the shard at the end of each
    arc.  A shard first takes rows of its own arcs, clockwise; what is left
    over then continues clockwise.  Returns runs (arc, first rank, rank after
    the last, shard, slot of the first row).
    """
    total = sum(counts.values())
    quota = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    filled, runs, waiting = [0] * n_shards, [], []

    def place(arc: int, start: int, end: int, shard: int) -> int:
        taken = min(end - start, quota[shard] - filled[shard])
        if taken:
            runs.append((arc, start, start + taken, shard, filled[shard]))
            filled[shard] += taken
        return start + taken

    for arc in sorted(counts):
        start = place(arc, 0, counts[arc], owners[arc])
        if start < counts[arc]:
            waiting.append((arc, start))
    for arc, start in waiting:
        step = arc
        while start < counts[arc]:
            step = (step + 1) % len(owners)
            start = place(arc, start, counts[arc], owners[step])
    return runs


def assign_shards(df: DataFrame, key: str, n_shards: int, spread: Column | None = None,
                  virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``spread`` places rows whose key is null and orders rows of an equal key; it
    defaults to a hash of the whole row.  Repeated rows are placed one by one,
    and an empty table stays empty.  Input columns named ``shard`` or ``slot``
    are replaced.
    """
    points = ring_points(n_shards, virtual_nodes)
    df = df.drop("shard", "slot")
    row = F.struct(*(F.col(f"`{c}`") for c in df.columns))
    spread = F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)) if spread is None else spread
    placed = df.select(row.alias("row"), spread.alias("spread"),
                       F.when(F.col(key).isNull(), spread).otherwise(F.xxhash64(key)).alias("position"))
    placed = placed.withColumn("arc", arc_of(F.col("position"), [p for p, _ in points]))

    counts = {r["arc"]: r["count"] for r in placed.groupBy("arc").count().collect()}  # one row per ring point
    runs = walk_ring(counts, [s for _, s in points], n_shards)
    runs = df.sparkSession.createDataFrame(runs, _RUNS)

    order = Window.partitionBy("arc").orderBy("position", "spread")
    ranked = placed.withColumn("rank", F.row_number().over(order).cast("long") - 1)
    inside = ((F.col("arc") == F.col("run_arc")) & (F.col("rank") >= F.col("run_from"))
              & (F.col("rank") < F.col("run_to")))
    return (ranked.join(F.broadcast(runs), inside)  # a run ends its arc or fills its shard: few rows
            .select("row.*", F.col("run_shard").alias("shard"),
                    (F.col("run_slot") + F.col("rank") - F.col("run_from")).alias("slot")))
