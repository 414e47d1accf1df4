"""The distributed index and running sums equal plain single-partition windows."""

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from starledger.operators.ordered import dense_index, running_totals


def _data(spark, n=3000):
    rng = random.Random(3)
    # many ties in the value and one value held by a third of the rows
    rows = [(i, Decimal(rng.choice([rng.randint(0, 50), 7])).scaleb(-2)) for i in range(n)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "k bigint, v decimal(10,2)").repartition(7)


def test_index_equals_row_number(spark):
    df = _data(spark)
    for ranges in (1, 5, 16):
        got = dense_index(df, ["-v", "k"], "i", ranges=ranges)
        want = df.withColumn("i", F.row_number().over(Window.orderBy(F.col("v").desc(), "k")))
        assert got.select("k", "v", "i").exceptAll(want.select("k", "v", "i")).count() == 0
        assert got.count() == df.count()


def test_running_sums_equal_window(spark):
    df = _data(spark)
    got = running_totals(df, ["-v", "k"], {"run": "v"}, index="i", ranges=9)
    w = Window.orderBy(F.col("v").desc(), "k").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "v", F.sum("v").over(w).alias("run"),
                     F.row_number().over(Window.orderBy(F.col("v").desc(), "k")).alias("i"))
    assert got.select("k", "v", "run", "i").exceptAll(want).count() == 0


def test_repeated_evaluation_is_stable(spark):
    df = _data(spark)
    got = dense_index(df, ["k"], "i", ranges=6)
    first = {r["k"]: r["i"] for r in got.collect()}
    second = {r["k"]: r["i"] for r in got.collect()}
    assert first == second and sorted(first.values()) == list(range(1, df.count() + 1))


def test_empty_input(spark):
    df = spark.createDataFrame([], "k bigint, v decimal(10,2)")
    assert dense_index(df, ["k"], "i").count() == 0


def test_sorted_path_equals_row_number(spark):
    df = _data(spark)
    got = running_totals(df, ["-v", "k"], {"run": "v"}, index="i", ranges=6, sort=True)
    w = Window.orderBy(F.col("v").desc(), "k")
    want = df.select("k", "v", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
                     F.row_number().over(w).alias("i"))
    assert got.select("k", "v", "run", "i").exceptAll(want).count() == 0
    assert got.count() == df.count()


def test_ranges_come_from_the_given_keys(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    keys = spark.range(0, 3000, 3)
    rows = keys.withColumn("double", F.col("id") * 2).mapInArrow(counted, "id long, double long")
    numbered = dense_index(rows, ["id"], "n", ranges=5, keys=keys).collect()
    assert sorted((r["n"], r["id"], r["double"]) for r in numbered) == [(i + 1, 3 * i, 6 * i) for i in range(1000)]
    assert read.value <= 2000  # once for the ranges of the shuffle, once for the result
