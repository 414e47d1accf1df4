"""Mix sources to target weights by systematic sampling.

Every document of a source is expected the same number of times: the source's
target size over its actual size.  Laid end to end, these expected copies form
a line; after one random offset, a document is emitted once for each whole
number that its stretch of the line crosses.  Documents lie on the line in
order of size, so what a source yields misses its target by little more than
one document.

The line is built from cells (source, size class, salt): counting the cells
gives each one its place on the line, and ranking within cells does the rest.
A source that holds most of the corpus is therefore spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.workspace import Workspace

SALTS = 32
_OFFSET_STEPS = 1 << 20


def target_sizes(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size).

    Sources in code point order, null last, take the weights in turn and divide
    ``share`` times the total size among them.  No target exceeds ``most``
    times its source's size: the excess goes to the others by weight.  That is
    a common level times the weight, cut at the limit.  Taking the sources off
    in the order in which they reach their limits raises the level of the rest
    until it is the common one, and lowers it from there on.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    place = F.row_number().over(by_name) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), place % len(weights))
    rows = (sources.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("left", F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("sharing", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.col("sharing")))
    target = F.least(F.col("limit"), F.max("level").over(everything) * F.col("weight"))
    return rows.withColumn("target", target).select("source", "source_size", "target")


def mix_sources(df: DataFrame, source: str, size: Column, weights: list[float], share: float = 1.5,
                most: float = 2.0, seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes a row).

    A null source is a source of its own and a null size is 0; a source
    without any size yields nothing.  Repeated rows are sampled one by one.
    Input columns with the added names are replaced.  Equal input gives equal
    output: the offset is a hash of the seed and the source's name.
    """
    space = Workspace(df.sparkSession, "mix")
    columns = [c for c in df.columns if c not in ("size", "source_size", "target", "copies")]
    whole = F.xxhash64(*(F.col(f"`{c}`") for c in df.columns))
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col(source).alias("source"),
                     F.coalesce(size, F.lit(0)).cast("long").alias("size"), whole.alias("tie"))
    rows = (rows.withColumn("class", F.when(F.col("size") > 0, F.floor(F.log2("size") * 4)).otherwise(-1))
            .withColumn("salt", F.pmod("tie", F.lit(SALTS))))
    cell = ["source", "class", "salt"]
    cells = space.save("cells", rows.groupBy(*cell).agg(F.count("*").alias("n"), F.sum("size").alias("sizes")))
    sources = target_sizes(cells.groupBy("source").agg(F.sum("sizes").alias("source_size")), weights, share, most)

    earlier = Window.partitionBy("source").orderBy("class", "salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cells.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
              .select(*(F.col(c).alias(f"cell_{c}") for c in cell), "start", "source_size", "target"))

    rank = F.row_number().over(Window.partitionBy(*cell).orderBy("size", "tie")) - 1
    same_cell = (F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("class") == F.col("cell_class"))
                 & (F.col("salt") == F.col("cell_salt")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    crossed = (F.floor(offset + (F.col("place") + 1) * F.col("expected"))
               - F.floor(offset + F.col("place") * F.col("expected")))
    return (rows.withColumn("rank", rank).join(starts, same_cell)
            .withColumn("place", F.col("start") + F.col("rank")).withColumn("expected", expected)
            .select("row.*", "size", "source_size", "target",
                    F.least(crossed, F.ceil("expected")).cast("int").alias("copies")))
