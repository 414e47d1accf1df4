"""Balance, stability and odd rows of sharding and source mixing."""

import bisect
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starledger.llm.mixing import mix_sources
from starledger.llm.sharding import arc_of, assign_shards

SCHEMA = "doc_id long, source string, words int, shard string, size string, copies string"


def table(spark, rows):
    return spark.createDataFrame([(i, s, w, "a", "b", "c") for i, s, w in rows], SCHEMA)


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, None, 1) for i in range(500)] + [(None, str(i), 1) for i in range(250)] + [(7, "again", 1)] * 253
    placed = assign_shards(table(spark, rows), "doc_id", 7).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == len(rows) and sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {143, 144}


def test_another_shard_moves_a_minority(spark):
    rows = table(spark, [(i, None, 1) for i in range(4000)])
    before = {r.doc_id: r.shard for r in assign_shards(rows, "doc_id", 10).collect()}
    after = {r.doc_id: r.shard for r in assign_shards(rows, "doc_id", 11).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.45 * len(before)  # dealing anew would move ten elevenths


def test_few_and_no_rows(spark):
    assert Counter(r.shard for r in assign_shards(table(spark, [(1, None, 1)]), "doc_id", 5).collect()).total() == 1
    assert assign_shards(table(spark, []), "doc_id", 5).count() == 0


def targets(sizes, weights=(3, 1, 2)):
    """Share out by weight again and again until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = 2 * sizes[s]
            left -= full[s]


def test_mix_meets_its_targets(spark):
    rows = [(i, "big", 10 + i % 90) for i in range(3000)] + [(i, "a", i % 50) for i in range(400)]
    rows += [(i, None, 20) for i in range(300)] + [(i, "Z", 5) for i in range(100)] + [(1, "none", None), (1, "none", 0)]
    mixed = mix_sources(table(spark, rows), "source", F.col("words"), [3, 1, 2])
    assert mixed.columns == ["doc_id", "source", "words", "shard", "size", "source_size", "target", "copies"]
    found = mixed.collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r.words or 0
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    wanted = targets({s: sizes[s] for s in target})
    assert len(found) == len(rows) and all(abs(target[s] - wanted[s]) < 1e-6 for s in wanted)
    assert all(abs(taken[s] - target[s]) <= 300 for s in target) and max(r.copies for r in found) == 2
    assert sorted(map(str, found)) == sorted(map(str, mixed.collect()))


def test_nothing_to_mix(spark):
    assert mix_sources(table(spark, []), "source", F.col("words"), [1]).count() == 0
    assert mix_sources(table(spark, [(1, "a", None)]), "source", F.col("words"), [1]).first().copies == 0


def test_arcs_equal_a_plain_search(spark):
    for points in ([5], [-9, 0, 3], sorted({hash(i * 7919) % 997 for i in range(100)})):
        found = spark.range(-20, 1010).select("id", arc_of(F.col("id"), points)).collect()
        assert all(arc == bisect.bisect_left(points, p) % len(points) for p, arc in found)
