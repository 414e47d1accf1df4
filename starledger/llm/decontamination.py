"""Find benchmark passages in a training corpus with suffix arrays.

Each task reads its documents in shards and sorts their suffixes.  Every suffix
of every benchmark item is then searched in the sorted array by bisection,
which gives all places where its next words occur verbatim.  Places that follow
one another in both texts join to the longest matches.

A suffix can only match while its words occur in the benchmark at all, so words
are numbered by the benchmark's vocabulary, and suffixes that run into a
foreign word before the shortest possible match are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.tokens import LETTERS_AND_DIGITS, chunks, hash_words

WINDOW = 13

#: Benchmark text that is searched in one pass over the corpus.
BLOCK_BYTES = 32 << 20

_SPAN = ("item_start", "start", "length")


class Suffixes(NamedTuple):
    """The distinct windows of the items in order, and where each one begins.

    Window i has the entries ``first[i]`` to ``first[i + 1]`` of ``item``, ``start``
    and ``length``.  ``keys`` and ``last`` bound the suffixes that begin with it.
    """

    vocabulary: np.ndarray
    keys: np.ndarray
    last: np.ndarray
    first: np.ndarray
    item: np.ndarray
    start: np.ndarray
    length: np.ndarray
    shortest: int


def _keys(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int, fill: int = 0) -> np.ndarray:
    """The next words from each start as byte strings that sort like the word numbers."""
    rows = np.concatenate([words, np.zeros(window, words.dtype)])[starts[:, None] + np.arange(window)]
    rows[np.arange(window) >= lengths[:, None]] = fill
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * window}").ravel()


def item_suffixes(texts: list[str | None], window: int = WINDOW) -> Suffixes:
    """The item suffixes that begin a window: ``window`` words, or the whole of a shorter item."""
    data = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    found = hash_words(data, LETTERS_AND_DIGITS)
    vocabulary = np.unique(found.hashes)
    numbers = (np.searchsorted(vocabulary, found.hashes) + 1).astype(np.uint32)
    sizes = np.diff(found.bounds)
    windows = np.where(sizes > 0, np.maximum(1, sizes - window + 1), 0)
    item = np.repeat(np.arange(len(texts)), windows)
    start = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    length = np.minimum(window, sizes)[item]
    keys = _keys(numbers, found.bounds[:-1][item] + start, length, window)
    last = _keys(numbers, found.bounds[:-1][item] + start, length, window, fill=0xFFFFFFFF)
    order = np.argsort(keys, kind="stable")
    distinct, first = np.unique(keys[order], return_index=True)
    return Suffixes(vocabulary, distinct, last[order][first], np.append(first, len(order)), item[order],
                    start[order], length[order], int(length.min(initial=window)))


def find_matches(texts: list[bytes], items: Suffixes, window: int = WINDOW) -> tuple[np.ndarray, pd.DataFrame]:
    """The number of words of each text, and all longest matches with the items.

    Matches have ``text`` and ``item`` (indexes), ``start`` and ``item_start``
    (in words) and ``length``.
    """
    found = hash_words(texts, LETTERS_AND_DIGITS)
    n_words = np.diff(found.bounds)
    number = np.searchsorted(items.vocabulary, found.hashes)
    number[number == len(items.vocabulary)] = 0
    known = items.vocabulary[number] == found.hashes if len(items.vocabulary) else np.zeros(len(number), bool)
    words = np.insert(np.where(known, number + 1, 0).astype(np.uint32), found.bounds[1:], 0)  # a 0 ends each text

    # The suffix array of this shard.
    foreign = np.flatnonzero(words == 0)
    reach = foreign[np.searchsorted(foreign, np.arange(len(words)))] - np.arange(len(words))
    starts = np.flatnonzero(reach >= max(1, items.shortest))
    suffixes = _keys(words, starts, reach[starts], window)
    order = np.argsort(suffixes, kind="stable")
    suffixes, starts = suffixes[order], starts[order]

    # Bisection: each item suffix has a range of equal beginnings.
    low = np.searchsorted(suffixes, items.keys, side="left")
    places, which = _ranges(low, np.searchsorted(suffixes, items.last, side="right"))
    places = starts[places]
    entries, row = _ranges(items.first[which], items.first[which + 1])
    places = places[row]
    text = np.searchsorted(found.bounds[1:] + np.arange(len(texts)), places)
    rows = pd.DataFrame({"text": text, "item": items.item[entries], "item_start": items.start[entries],
                         "start": places - found.bounds[text] - text, "length": items.length[entries]})
    return n_words, _join_steps(rows)


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of many ranges, and the index of the range of each."""
    counts = high - low
    which = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(which)) + np.repeat(low - (np.cumsum(counts) - counts), counts), which


def _join_steps(rows: pd.DataFrame) -> pd.DataFrame:
    """Join windows that advance together in text and item to their longest match."""
    rows = rows.assign(shift=rows["start"] - rows["item_start"])
    rows = rows.sort_values(["text", "item", "shift", "start"], ignore_index=True)
    new = rows[["text", "item", "shift"]].diff().ne(0).any(axis=1) | rows["start"].diff().ne(1)
    joined = rows[new].copy()
    joined["length"] += np.diff(np.append(np.flatnonzero(new), len(rows))) - 1
    return joined.drop(columns="shift")


def covered(spans: list[tuple[int, int]]) -> int:
    """How many words lie in any of the (start, length) spans."""
    total = end = 0
    for start, length in sorted(spans):
        total += max(0, start + length - max(start, end))
        end = max(end, start + length)
    return total


def find_passages(df: DataFrame, text: str, benchmark: DataFrame, item_id: str, item_text: str,
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``matches`` to every row of ``df``.

    ``matches`` lists the longest verbatim matches with benchmark items, and
    ``n_hit`` counts the words inside any of them.  A match has 13 words at
    least, or all words of a shorter item.  Null and empty texts have no words
    and match nothing, nor do such items; an item without an id keeps a null
    id.  Repeated rows are searched one by one.  ``keep`` names the columns to
    return (default: all); those with the added names are replaced.

    A benchmark beyond ``BLOCK_BYTES`` is searched in blocks, each in a pass of
    its own over the corpus.
    """
    added = ["n_words", "n_hit", "matches"]
    keep = [c for c in keep or df.columns if c not in added]
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item_text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    span = f"array<struct<item_id:{id_type},item_start:int,start:int,length:int>>"
    result = df.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*keep, text])), F.lit(0).cast("long").alias("n_words"),
                       F.lit(0).cast("long").alias("n_hit"), F.array().cast(span).alias("matches"))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_text"), F.lit(blocks)) == block).collect()
        shared = df.sparkSession.sparkContext.broadcast(
            ([r["item_id"] for r in rows], item_suffixes([r["item_text"] for r in rows])))
        names = result.columns if block < blocks - 1 else [*keep, *added]
        result = result.mapInArrow(_searcher(shared, text, names), result.select(*names).schema)
    return result


def _searcher(shared, text: str, names: list[str]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items = shared.value
        for batch in batches:
            n_words, n_hit = np.zeros(len(batch), np.int64), batch.column("n_hit").to_numpy(zero_copy_only=False).copy()
            matches = batch.column("matches").to_pylist()
            for first, texts in chunks(batch.column(text)):
                n_words[first:first + len(texts)], found = find_matches(texts, items)
                for i, own in found.groupby("text"):
                    matches[first + i] += [{"item_id": ids[m.item], **{k: getattr(m, k) for k in _SPAN}}
                                           for m in own.itertuples()]
                    n_hit[first + i] = covered([(m["start"], m["length"]) for m in matches[first + i]])
            columns = {n: batch.column(n) for n in batch.schema.names}
            columns |= {"n_words": pa.array(n_words), "n_hit": pa.array(n_hit),
                        "matches": pa.array(matches, batch.schema.field("matches").type)}
            yield pa.RecordBatch.from_pydict({n: columns[n] for n in names})

    return search


def contaminated() -> Column:
    """Whether a row of ``find_passages`` has at least a twentieth of its words in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
