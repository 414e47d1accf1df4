"""Global order without a single partition.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
These operators split the order into ranges instead:

1. a bounded sample of the sort key (about ``SAMPLE_PER_RANGE`` rows per
   range, so its size depends on the range count, not on the data) gives
   fixed range bounds, which become literals of the plan;
2. each row's range is a deterministic function of its key, so any number of
   evaluations, retries or lost executors assign it to the same range;
3. a per-range summary (one row per range) gives each range its offset, and
   it is broadcast back; the numbering inside a range is a window partitioned
   by range.

Spark's own ``repartitionByRange`` samples anew on every evaluation, so two
branches of one plan may split differently; fixing the bounds first avoids it.
Sort keys must be unique, so that positions and running sums are well
defined; descending numeric keys are written with a leading ``-``.

The bounds become a balanced tree of comparisons, which stays small up to
``MAX_TREE_RANGES`` ranges.  Larger inputs take the sorted path instead: a
global sort (Spark's range partitioning, balanced by its own sample), each
row's position within its sorted partition, and the positions written once
to the shared workspace, so that every later read sees the same split; the
per-partition counts of the stored table give the offsets.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_PER_RANGE = 64
MIN_ROWS_PER_RANGE = 200_000
MAX_TREE_RANGES = 1024
ROWS_PER_SORTED_PARTITION = 2_000_000
_POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits
_SEED = 20260110


def _sort_columns(order: list[str]) -> list[tuple[str, Column]]:
    cols = []
    for i, spec in enumerate(order):
        if spec.startswith("-"):
            cols.append((f"_k{i}", -F.col(spec[1:])))
        else:
            cols.append((f"_k{i}", F.col(spec)))
    return cols


def _range_count(df: DataFrame, total: int, ranges: int | None) -> int:
    if ranges:
        return max(1, ranges)
    most = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(max(most, MAX_TREE_RANGES), math.ceil(total / MIN_ROWS_PER_RANGE)))


def _bounds(keyed: DataFrame, names: list[str], total: int, ranges: int) -> list[tuple]:
    """Up to ranges-1 increasing split points drawn from a bounded sample."""
    if ranges <= 1 or total == 0:
        return []
    fraction = min(1.0, SAMPLE_PER_RANGE * ranges / total)
    sample = sorted(tuple(r) for r in keyed.select(*names).sample(False, fraction, _SEED).collect())
    if not sample:
        return []
    picks = []
    for j in range(1, ranges):
        value = sample[min(len(sample) - 1, (j * len(sample)) // ranges)]
        if not picks or value > picks[-1]:
            picks.append(value)
    return picks


def _range_of(names: list[str], types: list, bounds: list[tuple]) -> Column:
    """Index of the range holding the key: the number of bounds below or at it.

    A balanced tree of comparisons, so each row makes about log2(ranges) of them.
    """
    key = F.struct(*[F.col(n) for n in names])

    def literal(b: tuple) -> Column:
        return F.struct(*[F.lit(v).cast(t).alias(n) for v, t, n in zip(b, types, names)])

    def tree(lo: int, hi: int) -> Column:
        # ranges lo..hi (inclusive); bounds[i] separates range i and i+1
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key <= literal(bounds[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return tree(0, len(bounds))


def _sorted_ranges(keyed: DataFrame, names: list[str], parts: int, scratch: str | None) -> DataFrame:
    """Rows with ``_range`` = their sorted partition, stored once so it stays fixed."""
    from starledger.sources.store import workspace_root

    spark = keyed.sparkSession
    path = scratch or f"{workspace_root(spark)}/starledger/scratch/{uuid.uuid4().hex}"
    mid = F.monotonically_increasing_id()
    placed = (keyed.repartitionByRange(parts, *names).sortWithinPartitions(*names)
              .withColumn("_range", F.shiftright(mid, _POSITION_BITS)))
    placed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _prepare(df: DataFrame, order: list[str], ranges: int | None, scratch: str | None = None,
             sort: bool | None = None, total: int | None = None, keys: DataFrame | None = None):
    sort_cols = _sort_columns(order)
    names = [n for n, _ in sort_cols]
    keyed = df.withColumns({n: c for n, c in sort_cols})
    known = keyed if keys is None else keys.withColumns({n: c for n, c in sort_cols})
    total = known.count() if total is None else total
    n = _range_count(keyed, total, ranges)
    if sort is None and n > MAX_TREE_RANGES and ranges is None:
        # a bound that points at the sorted path is replaced by the true size
        total = known.count()
        n = _range_count(keyed, total, ranges)
    if sort or (sort is None and n > MAX_TREE_RANGES):
        parts = ranges or max(1, math.ceil(total / ROWS_PER_SORTED_PARTITION))
        stored = _sorted_ranges(keyed, names, parts, scratch)
        return stored, stored, names, parts
    bounds = _bounds(known, names, total, n)
    types = [keyed.schema[n].dataType for n in names]
    place = _range_of(names, types, bounds)
    return keyed.withColumn("_range", place), known.withColumn("_range", place), names, len(bounds) + 1


def dense_index(df: DataFrame, order: list[str], name: str, ranges: int | None = None,
                sort: bool | None = None, total: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a unique key.

    Equivalent to ``row_number() over (order by ...)`` but distributed.
    ``total``, when known, is an upper bound on the row count and saves
    counting the input; it only sizes the ranges, so any bound is correct.
    ``keys``, when given, has the same sort keys as ``df`` and is cheaper to
    read: the ranges are then sized from it, and ``df`` is evaluated once.
    """
    return running_totals(df, order, {}, index=name, ranges=ranges, sort=sort, total=total, keys=keys)


def running_totals(df: DataFrame, order: list[str], values: dict[str, str],
                   index: str | None = None, ranges: int | None = None,
                   sort: bool | None = None, total: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Add inclusive running sums over a global order, and optionally a row index.

    ``values`` maps each output column to the column it accumulates.  ``sort``
    forces (True) or forbids (False) the stored sorted path; by default it is
    taken when the input needs more than ``MAX_TREE_RANGES`` ranges.  ``keys``
    (see ``dense_index``) needs the accumulated columns too.
    """
    parted, known, names, n = _prepare(df, order, ranges, sort=sort, total=total, keys=keys)
    inside = Window.partitionBy("_range").orderBy(*names)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if n == 1:
        # one range (small input): no offsets to add, and no join to plan
        result = parted.withColumn("_off", F.lit(0))
        for out, src in values.items():
            result = result.withColumn(out, F.sum(src).over(upto))
    else:
        sizes = known.groupBy("_range").agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.sum(src).alias(f"_t_{out}") for out, src in values.items()])
        earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.select(
            "_range",
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
            *[F.sum(f"_t_{out}").over(earlier).alias(f"_o_{out}") for out in values])
        result = parted.repartitionByRange(n, "_range").join(F.broadcast(offsets), "_range")
        for out, src in values.items():
            local = F.sum(src).over(upto)
            result = result.withColumn(out, F.coalesce(F.col(f"_o_{out}") + local, local))
    if index:
        result = result.withColumn(index, (F.col("_off") + F.row_number().over(inside)).cast("bigint"))
    return result.drop("_range", "_off", *names, *[f"_o_{out}" for out in values])
