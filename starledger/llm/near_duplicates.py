"""Link documents whose sets of word n-grams overlap, by joining keys that similar sets share.

**Keys.** A minimum hash of a set is the element that comes first in some random order,
and two sets with Jaccard similarity J have the same one with chance J.  A key joins
several of them, so that sets which merely quote the same passage rarely share one.
How many is chosen so that a link right at the limit of similarity is lost with a
chance of 1e-8; closer ones are safer still.  Documents meet in an equi-join on keys.

With ``words=None`` the keys are parity sketches instead, and no link can be lost.  The
hash range is cut into P equal parts, and a set's sketch has one 64-bit word for each
part: the XOR of the hashes that fall into it.  An element that only one of two sets
has changes one word at most.  Sets of a and b elements with similarity J differ in at
most ``(1 - J) / (1 + J) * (a + b)`` elements.  Sets of similar size (a size band) use
the same P, so that more words are filled than can differ.  A set that happens to fill
too few words is also joined on its single elements.

**Verify.** Candidates are first compared by parity bits, a finer sketch with one
bit for each part.  Its Hamming distance never exceeds the symmetric difference
either, so no similar pair is lost, and few others remain.  Those are compared by
their whole sets: each set with its nearest candidate, then, where that has not
connected them, with the others.

A key shared by many sets is not expanded to all pairs.  One of its sets is
compared with the others, then eight times as many, and so on, beginning with
those whose keys are shared most: the original of many copies comes first and
links them at once, even if the copies don't resemble each other.  Sets already
known to be connected need no comparison, and a set leaves once it has fewer
undecided keys than two similar sets must share, as chance meetings through a
common passage soon do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.components import connected_components
from starledger.llm.tokens import BLANK_SEPARATED, chunks, hash_words, mix, ngrams
from starledger.llm.workspace import Workspace

NGRAM = 5
PERCENT = 75
#: Keys of a set, each of four minimum hashes at the default similarity.
WORDS = 50
#: The chance of losing a link right at the limit of similarity.
LOST = 1e-8


def bands(size: int, percent: int) -> list[int]:
    """Upper ends of the size bands in which a set meets sets of similar size."""
    top = 1
    while top < size:
        top = max(top + 1, top * 3 // 2)
    return [top, max(top + 1, top * 3 // 2)] if size * 100 // percent > top else [top]


def join_keys(elements: np.ndarray, percent: int = PERCENT, words: int | None = None,
              density: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys on which a set (sorted distinct hashes) meets similar sets.

    Keys come in kinds (second array): the words of each size band's sketch and,
    where too few are filled, the single elements.  The third array says how many
    keys of its kind a key's set shares at least with any similar set.  A sketch has
    ``density`` parts an element, of which the first ``words`` are used.
    """
    size, found = len(elements), []
    for band, top in enumerate(bands(size, percent) if size else []):
        parts = top * density
        joined = min(parts, words or parts)
        ends = np.arange(1, joined + 1) * (2.0 ** 64 / parts)
        cuts = np.searchsorted(elements, ends[ends < 2.0 ** 64].astype(np.uint64))
        cuts = np.concatenate([[0], cuts, np.full(len(ends) - len(cuts), size)])
        filled = np.flatnonzero(np.diff(cuts))
        salt = np.uint64(top * 1_000_003)
        apart = differ = (100 - percent) * (size + min(top, size * 100 // percent)) // (100 + percent)
        if joined < parts:
            # Most filled words differ if the other set is a part of this one.
            chance = 1 - math.exp(-(100 - percent) / 100 * size / parts)
            differ = min(apart, math.ceil(joined * chance + 6 * math.sqrt(joined * chance * (1 - chance))))
        if len(filled):
            sketch = np.bitwise_xor.reduceat(mix(elements[:cuts[-1]]), cuts[:-1][filled])
            found.append((mix(sketch + salt * (filled.astype(np.uint64) + np.uint64(1))), 2 * band,
                          max(1, len(filled) - differ)))
        if len(filled) <= differ:
            found.append((mix(elements ^ mix(np.array([salt]))), 2 * band + 1, size - apart))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = [len(k) for k, _, _ in found]
    return (np.concatenate([k for k, _, _ in found]), np.repeat([kind for _, kind, _ in found], sizes),
            np.repeat([least for _, _, least in found], sizes))


def minimum_hashes(percent: int, words: int) -> np.ndarray:
    """Multipliers that put elements in random orders: a row for each key, a column for each of its minimum hashes.

    There are ``words`` keys, or more where even single minimum hashes would lose links.
    """
    alike = min(percent, 99) / 100
    words = max(words, math.ceil(math.log(LOST) / math.log(1 - alike)))
    joined = math.floor(math.log(1 - LOST ** (1 / words)) / math.log(alike))
    random = np.random.default_rng(5).integers(0, 2 ** 31, (words, max(1, joined)), np.uint32)
    return random * np.uint32(2) + np.uint32(1)


def minimum_keys(elements: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """A key for each row of ``minimum_hashes``; none for the empty set."""
    if not len(elements):
        return np.empty(0, np.uint64)
    high, flat = (elements >> np.uint64(32)).astype(np.uint32), orders.ravel()
    least = np.full(len(flat), 2 ** 32 - 1, np.uint32)
    for i in range(0, len(high), 256):
        np.minimum(least, (high[i:i + 256, None] * flat).min(axis=0), out=least)
    keys = np.arange(1, len(orders) + 1, dtype=np.uint64)
    for column in least.reshape(orders.shape).T:
        keys = mix(keys ^ column) + np.uint64(1)
    return keys


def ngram_sets(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text."""
    words = hash_words(texts, BLANK_SEPARATED)
    for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
        yield np.unique(ngrams(words.hashes[begin:end], n))


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether the Jaccard similarity of two sorted sets reaches ``percent``."""
    if not len(a) or not len(b) or min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    common = int((b[at] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def parity_bits(elements: np.ndarray) -> np.ndarray:
    """How often elements fall into each of 2^k equal parts of the hash range, modulo 2; four parts an element or more."""
    power = max(6, (4 * len(elements) - 1).bit_length())
    counts = np.bincount((elements >> np.uint64(64 - power)).astype(np.int64), minlength=1 << power)
    return np.packbits(counts.astype(np.uint8) & 1)


def parity_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Parts whose parity differs, at most the symmetric difference; the longer sketch is folded to the length of the other."""
    if len(a) < len(b):
        a, b = b, a
    while len(a) > len(b):
        bits = np.unpackbits(a)
        a = np.packbits(bits[::2] ^ bits[1::2])
    return int(np.bitwise_count(a ^ b).sum())


def _identity(elements: np.ndarray) -> int | None:
    """A number for the whole set; null for the empty one."""
    if not len(elements):
        return None
    total = np.bitwise_xor.reduce(mix(elements)) + np.uint64(len(elements))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _sketcher(n: int, percent: int, words: int | None):
    orders = None if words is None else minimum_hashes(percent, words)

    def keys_of(elements: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if orders is None:
            return join_keys(elements, percent)
        keys = minimum_keys(elements, orders)
        return keys, np.zeros(len(keys), np.int64), np.ones(len(keys), np.int64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, keys, kinds, shared = [], [], [], [], []
            for _, texts in chunks(batch.column("text")):
                for elements in ngram_sets(texts, n):
                    own, kind, least = keys_of(elements)
                    nodes.append(_identity(elements))
                    sizes.append(len(elements))
                    keys.append(own.astype(np.int64))
                    kinds.append(kind.astype(np.int32))
                    shared.append(least.astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "size": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.int64()),
                "keys": pa.array(keys, pa.list_(pa.int64())), "kinds": pa.array(kinds, pa.list_(pa.int32())),
                "shared": pa.array(shared, pa.list_(pa.int32()))})

    return sketch


def _identifier(n: int):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [_identity(s) for _, texts in chunks(batch.column("text")) for s in ngram_sets(texts, n)]
            yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "text": batch.column("text")})

    return identify


def _set_maker(n: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, texts in chunks(batch.column("text")) for s in ngram_sets(texts, n)]
            yield pa.RecordBatch.from_pydict({
                "node": batch.column("node"), "size": pa.array(map(len, sets), pa.int64()),
                "bits": pa.array([parity_bits(s).tobytes() for s in sets], pa.binary()),
                "elements": pa.array([s.astype(">u8").tobytes() for s in sets], pa.binary())})

    return make


def _near(percent: int):
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = zip(batch.column("bits_a"), batch.column("bits_b"))
            apart = np.array([parity_distance(*(np.frombuffer(x.as_buffer(), np.uint8) for x in pair)) for pair in bits],
                             np.int64)
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            kept = pa.array(apart * (100 + percent) <= sizes * (100 - percent))
            yield pa.RecordBatch.from_pydict({"a": batch.column("a"), "b": batch.column("b"),
                                              "apart": pa.array(apart)}).filter(kept)

    return near


def _verifier(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("elements_a"), batch.column("elements_b"))
            linked = [similar(*(np.frombuffer(x.as_buffer(), ">u8").astype(np.uint64) for x in pair), percent)
                      for pair in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return verify


def _members(sketches: DataFrame) -> DataFrame:
    """One row for each key of each set, whose root is the set itself."""
    return sketches.select("node", F.explode(F.arrays_zip("keys", "kinds", "shared")).alias("k")).select(
        F.col("k.keys").alias("key"), "node", F.col("k.kinds").alias("kind"), F.col("k.shared").alias("shared"),
        F.col("node").alias("root"))


def _undecided(members: DataFrame) -> DataFrame:
    """Members of keys that still hold several components, if they have enough such keys.

    ``weight`` counts the members of all keys of a set.
    """
    by_key, by_set = Window.partitionBy("key"), Window.partitionBy("node", "kind")
    for _ in range(2):
        members = members.drop("weight").withColumns({
            "low": F.min("root").over(by_key), "high": F.max("root").over(by_key), "size": F.count("*").over(by_key)})
        members = members.filter("low < high").withColumns({
            "undecided": F.count("*").over(by_set), "weight": F.sum("size").over(by_set)})
        members = members.filter("undecided >= shared").drop("low", "high", "size", "undecided")
    return members


def link_components(df: DataFrame, key: str, text: str, n: int = NGRAM, percent: int = PERCENT,
                    words: int | None = WORDS) -> DataFrame:
    """Group rows whose texts are linked, directly or through others.

    Two rows are linked if their sets of distinct word n-grams have a Jaccard
    similarity of ``percent`` / 100 or more; a text of fewer words has its whole
    word sequence as the only element.  Returns for every row ``key``,
    ``n_shingles`` (size of the set) and ``component_id``, the smallest key of
    its component.  Null and empty texts have no elements and link with nothing,
    so they keep their own key.  ``words`` is the number of keys on which a set
    meets others; None makes sure of every link at several times the shuffle.  Rows with null keys take part; a component of
    such rows alone has a null id.  Repeated keys are separate rows.
    """
    space = Workspace(df.sparkSession, "near-duplicates")
    source = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    rows = space.save("sketches", source.mapInArrow(
        _sketcher(n, percent, words), f"id {id_type}, size long, node long, keys array<long>, kinds array<int>, shared array<int>"))

    sketches = rows.filter("node is not null").groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("keys", "kinds", "shared")))
    members = space.save("members", _undecided(_members(sketches)))
    texts = source.mapInArrow(_identifier(n), "node long, text string")
    sets = space.save("sets", texts.join(members.select("node").distinct(), "node", "left_semi")
                      .groupBy("node").agg(F.first("text").alias("text"))
                      .mapInArrow(_set_maker(n), "node long, size long, bits binary, elements binary"))

    def with_both(pairs: DataFrame, *columns: str) -> DataFrame:
        """Pairs with columns of both sets; each end is looked up by itself, so that only sets of pairs travel."""
        pairs = space.save("pairs", pairs)
        a, b = (pairs.join(sets.select(F.col("node").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns)), end)
                for end in "ab")
        return a.join(b, ["a", "b"]).select("a", "b", *(f"{c}_{end}" for c in columns for end in "ab"))

    def verified(pairs: DataFrame) -> DataFrame:
        return space.save("links", with_both(pairs, "elements").mapInArrow(_verifier(percent), "a long, b long"))

    roots, leads = space.save("roots", members.select("node", F.col("node").alias("root")).limit(0)), 1

    def joined(links: DataFrame) -> DataFrame:
        """The roots after adding links; a known component takes part as a star around its root."""
        if links.isEmpty():
            return roots
        return connected_components(roots.filter("node != root").toDF("a", "b").union(links), space)

    while not members.isEmpty():
        rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("weight"), "node"))
        first = members.withColumn("rank", rank).filter(F.col("rank") <= leads).select(
            "key", F.col("node").alias("a"), F.col("root").alias("root_a"))
        pairs = members.join(first, "key").filter("root != root_a").select("a", F.col("node").alias("b")).distinct()
        near = space.save("near", with_both(pairs, "size", "bits").mapInArrow(_near(percent), "a long, b long, apart long"))
        if not near.isEmpty():
            nearest = near.groupBy("b").agg(F.min_by("a", F.struct("apart", "a")).alias("a")).select("a", "b")
            roots = joined(verified(nearest))
            others = (near.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left")
                      .filter("coalesce(root_a, a) != coalesce(root_b, b)").join(nearest, ["a", "b"], "left_anti"))
            roots = joined(verified(others))
        # The leads have met every other member of their keys.
        rest = (members.join(first.select("key", F.col("a").alias("node")), ["key", "node"], "left_anti").drop("root")
                .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
        members = space.save("members", _undecided(rest.select(*members.columns)))
        leads *= 8

    rows = rows.select("id", "size", "node")
    rows = rows.join(roots, "node", "left").withColumn("node", F.coalesce("root", "node"))
    smallest = rows.filter("node is not null").groupBy("node").agg(F.min("id").alias("smallest"))
    return rows.join(smallest, "node", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("smallest")).alias("component_id"))
