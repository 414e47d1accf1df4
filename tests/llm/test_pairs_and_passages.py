"""Near-duplicate linking and benchmark decontamination against plain brute force."""

import random
import re

import numpy as np

from starledger.llm.decontamination import contaminated, find_passages
from starledger.llm.near_duplicates import (
    WORDS, join_keys, link_components, minimum_hashes, minimum_keys, parity_bits, parity_distance)

SCHEMA = "doc_id long, text string, size long, node string, n_hit string"


def rows_of(spark, texts):
    return spark.createDataFrame([(i, t, i, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def edited_copies(seed: int, groups: int = 25) -> list[str | None]:
    """Made-up texts: originals, copies with more or fewer changed words, a shared passage, odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefghij", k=r.randint(1, 6)))
    passage = " ".join(word() for _ in range(60))
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two three", "one two three", "\x1c odd \x85"]
    for _ in range(groups):
        words = [word() for _ in range(r.choice([4, 7, 12, 40, 150, 600]))]
        texts.append(" ".join(words))
        for _ in range(r.randint(0, 6)):
            copy = list(words)
            for _ in range(int(len(words) * r.choice([0, 0.01, 0.02, 0.03, 0.06]))):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy).upper() if r.random() < 0.2 else " ".join(copy))
        texts.append(passage + " " + " ".join(word() for _ in range(r.randint(1, 80))))
    return texts


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_equal_brute_force(spark):
    texts = edited_copies(3)
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    changed = True
    pairs = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    assert len(pairs) > 50
    while changed:
        changed = False
        for i, j in pairs:
            low = min(root[i], root[j])
            changed |= root[i] != low or root[j] != low
            root[i] = root[j] = low
    found = link_components(rows_of(spark, texts), "doc_id", "text").collect()
    assert sorted(map(tuple, found)) == [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_parity_distance_never_exceeds_the_difference():
    r = np.random.default_rng(7)
    for size in (1, 16, 17, 300, 5_000):
        a = np.unique(r.integers(0, 2 ** 64, size, np.uint64))
        for changed in (0, 1, size // 10, size):
            b = np.unique(np.concatenate([a[changed:], r.integers(0, 2 ** 64, changed * 2, np.uint64)]))
            apart = parity_distance(parity_bits(a), parity_bits(b))
            assert apart <= len(np.setxor1d(a, b)) and (changed or apart == 0)


def test_similar_sets_share_as_many_keys_as_promised():
    r = np.random.default_rng(11)
    for size in (1, 5, 30, 146, 900):
        for density, words in ((1, None), (1, 96), (4, None)):
            common = r.integers(0, 2 ** 64, size, np.uint64)
            for own, other in ((size // 3, 0), (0, size // 3), (size // 6, size // 6)):
                a, b = (np.unique(np.concatenate([common, r.integers(0, 2 ** 64, n, np.uint64)])) for n in (own, other))
                mine, theirs = (join_keys(s, words=words, density=density) for s in (a, b))
                met = np.isin(mine[0], theirs[0])
                # The sets meet in the size bands they have in common, one at least.
                enough = [met[mine[1] == kind].sum() >= mine[2][mine[1] == kind][0] for kind in np.unique(mine[1])
                          if met[mine[1] == kind].any()]
                assert enough and all(enough)


def test_sets_of_any_size_meet_similar_ones_on_few_keys():
    r = np.random.default_rng(13)
    orders = minimum_hashes(75, WORDS)
    for size in (7, 70, 1_400):
        for _ in range(300):
            a, other, unrelated = r.integers(0, 2 ** 64, (3, size), np.uint64)
            b = np.concatenate([a[:size * 6 // 7], other[size * 6 // 7:]])  # a similarity of exactly 0.75
            keys = minimum_keys(a, orders)
            assert len(keys) == len(set(keys)) == WORDS <= 50
            assert np.isin(keys, minimum_keys(b, orders)).any()
            assert not np.isin(keys, minimum_keys(unrelated, orders)).any()


def test_no_documents_and_repeated_rows(spark):
    assert link_components(rows_of(spark, []), "doc_id", "text").count() == 0
    twice = rows_of(spark, ["a b c"]).union(rows_of(spark, ["a b c"]))
    assert [tuple(r) for r in link_components(twice, "doc_id", "text").collect()] == [(0, 1, 0)] * 2


def test_passages_equal_brute_force(spark):
    r = random.Random(5)
    text = lambda n: " ".join(r.choices(["ab", "Cd", "é1", "x", "yz"], k=n))
    items = [text(40), text(20), text(13), text(3), None, "", "..."]
    items.append(items[0])
    cut = [i.split() for i in items[:3]]
    texts = [text(r.randint(0, 120)) + ", " + " ".join(r.choice(cut)[:r.randint(10, 40)]) + "; " + text(5)
             for _ in range(60)] + [None, "", "?!", items[3], " ".join(cut[0])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    expected = []
    for doc, t in enumerate(texts):
        own, hit, named = words(t), set(), set()
        for i, item in enumerate(map(words, items)):
            n = min(13, len(item))
            windows = {tuple(item[a:a + n]) for a in range(len(item) - n + 1)} if n else set()
            for a in range(len(own) - n + 1):
                if tuple(own[a:a + n]) in windows:
                    hit |= set(range(a, a + n))
                    named.add(i)
        expected.append((doc, len(own), len(hit), sorted(named), bool(hit) and 20 * len(hit) >= len(own)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = find_passages(rows_of(spark, texts), "text", benchmark, "item_id", "text")
    assert found.columns == ["doc_id", "text", "size", "node", "n_words", "n_hit", "matches"]
    got = [(x.doc_id, x.n_words, x.n_hit, sorted({m.item_id for m in x.matches}), x.hit)
           for x in found.withColumn("hit", contaminated()).collect()]
    assert got == expected
    whole = next(x for x in found.collect() if x.doc_id == len(texts) - 1)
    assert max(m.length for m in whole.matches if m.item_id == 0) == 40  # the longest match, not its windows


def test_empty_benchmark_matches_nothing(spark):
    empty = spark.createDataFrame([], "item_id int, text string")
    assert [r.n_hit for r in find_passages(rows_of(spark, ["a b"]), "text", empty, "item_id", "text").collect()] == [0]


def test_copies_that_resemble_only_their_original(spark):
    # Made-up texts: 60 copies of one long text, each with 60 other words replaced.
    pick = random.Random(3)
    original = [f"w{i}" for i in range(700)]
    texts = [" ".join(original)]
    for copy in range(60):
        words = list(original)
        for start in pick.sample(range(0, 700, 10), 6):
            words[start:start + 10] = [f"c{copy}-{start + i}" for i in range(10)]
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    assert all(100 * len(sets[0] & s) >= 75 * len(sets[0] | s) for s in sets)
    assert sum(100 * len(a & b) >= 75 * len(a | b) for a in sets[1:] for b in sets[1:]) < 200
    unrelated = " ".join(original[:100] + [f"u{i}" for i in range(600)])
    rows = rows_of(spark, [unrelated, *texts])
    for words in (96, None):
        found = {r["doc_id"]: r["component_id"] for r in link_components(rows, "doc_id", "text", words=words).collect()}
        assert found == {0: 0} | dict.fromkeys(range(1, 62), 1)
