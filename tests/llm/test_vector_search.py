import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm import jobs, vectors
from starledger.llm.hard_negatives import mine_hard_negatives
from starledger.llm.top_vectors import SortedLists, top_matches

NAN, INF = float("nan"), float("inf")


def expected_matches(rows: dict[int, list[int]], asked: list[int], k: int) -> list[tuple]:
    found = []
    for q in asked:
        scores = [(-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q and len(v) == len(rows[q])]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def expected_negatives(rows: dict[int, tuple[int, list[int]]], anchors: list[int]) -> list[tuple]:
    found = []
    for a in anchors:
        label, query = rows[a]
        ranked = sorted((-sum(x * y for x, y in zip(query, v)), i, lab) for i, (lab, v) in rows.items())
        for p, positive in [(-s, i) for s, i, lab in ranked if lab == label and i != a][:5]:
            fitting = [(-s, i) for s, i, lab in ranked if lab != label and 30 * p <= -100 * s <= 90 * p]
            found += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(fitting[:10], 1)]
    return found


def vectors_with_ties(n: int, dimensions: int, seed: int) -> list[list[int]]:
    """Made-up vectors with few distinct values, so that many scores are equal."""
    return np.random.default_rng(seed).integers(-3, 4, (n, dimensions)).tolist()


def test_threshold_search_stops_early_and_stays_exact():
    made = np.random.default_rng(5).normal(size=(4000, 3)).round(2)
    lists = SortedLists(made, np.arange(4000))
    ids, scores, scored = lists.top(made[7], 7, 5)
    order = [i for i in np.lexsort((np.arange(4000), -(made @ made[7]))) if i != 7][:5]
    assert ids.tolist() == order and np.allclose(scores, (made @ made[7])[order])
    assert scored < 1000


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(vectors, "ROWS_PER_BLOCK", 40)
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 7)


def test_top_matches_equal_brute_force_over_many_blocks(spark, small_blocks):
    rows = dict(enumerate(vectors_with_ties(150, 4, 1))) | {900: [0, 0, 0, 0], 901: [1, 2], 902: [3, 4], 903: [5]}
    table = spark.createDataFrame([*rows.items(), (3, rows[3]), (None, [1, 1, 1, 1]), (904, None)],
                                  "name long, vector array<int>").withColumn("id", F.lit("clash"))
    asked = [i for i in rows if i % 5 == 0 or i > 800]
    found = top_matches(table.filter(F.col("name").isin(asked)), table, "name", "vector", 6)
    assert sorted(map(tuple, found.collect())) == sorted(expected_matches(rows, asked, 6))


def test_hard_negatives_equal_brute_force_over_many_blocks(spark, small_blocks):
    rows = {i: (i % 3, v) for i, v in enumerate(vectors_with_ties(150, 12, 2))} | {900: (8, [1] * 12)}
    table = spark.createDataFrame([(i, *r) for i, r in rows.items()] + [(2, *rows[2]), (905, None, [1] * 12), (906, 1, None)],
                                  "name long, label int, vector array<int>").withColumn("rank", F.lit(7))
    anchors = [i for i in rows if i % 10 == 0]
    found = mine_hard_negatives(table.filter("name % 10 = 0"), table, "name", "label", "vector")
    expected = expected_negatives(rows, anchors)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], "name long, label int, vector array<int>")
    assert top_matches(empty, empty, "name", "vector", 5).isEmpty()
    assert mine_hard_negatives(empty, empty, "name", "label", "vector").isEmpty()


def test_scaled_vectors_leave_out_missing_and_endless_components(spark):
    made = [([0.5, -0.001],), ([NAN, 1.0],), ([INF],), ([None, 1.0],), (None,), ([],), ([1e30],)]
    found = spark.createDataFrame(made, "v array<float>").select(vectors.scaled_vector(F.col("v"), 256)).collect()
    assert [r[0] for r in found] == [[128, -1], None, None, None, None, None, None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_search_all_embeddings(spark, data_dir, folder):
    table = spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet").collect()
    rows = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in table
            if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    found = jobs.nearest_embeddings(spark, f"{data_dir}/{folder}").select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, found.collect())) == sorted(expected_matches(rows, [i for i in rows if i % 50 == 0], 5))
    labels = {r["vec_id"]: r["label"] for r in table if r["label"] is not None}
    labelled = {i: ((labels[i] + 1) % 10 if i % 7 == 0 else labels[i], v) for i, v in rows.items() if i in labels}
    mined = jobs.mine_embeddings(spark, f"{data_dir}/{folder}")
    assert sorted(map(tuple, mined.collect())) == sorted(
        expected_negatives(labelled, [i for i in labelled if i % 100 == 0]))
