"""Identify the languages of texts, also where one text mixes several.

Every word gets a score for each language from its letter trigrams.  The word's
script first narrows the candidates to languages that are written in it.  The
best sequence of languages over a text (Viterbi) pays a penalty for each switch,
so single odd words do not break a span.  The language of most words is the
text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.tokens import chunks

#: Texts that each language is learned from, at most.  Those of up to LONGEST characters come first;
#: longer ones follow while the language has no more than MOST_CHARACTERS in all.
SAMPLE = 400
LONGEST = 20_000
MOST_CHARACTERS = 1_000_000
UNKNOWN = "und"
SWITCH_PENALTY = 12.0
_BITS = 15
_FLOOR = -6.0  # no word counts more than this against a language

#: Unicode blocks of letters by script; letters elsewhere share one more script.
SCRIPTS = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)], "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)], "armenian": [(0x0530, 0x058F)], "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0x08A0, 0x08FF)], "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)], "tamil": [(0x0B80, 0x0BFF)], "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)], "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)], "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}


class Model(NamedTuple):
    """Languages, a row of trigram scores for each bucket, and whether a script (row) is used by each."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray


class Letters(NamedTuple):
    """Words of letters in a run of texts: trigram buckets, places, scripts and the bounds of each text."""

    buckets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray


@cache
def _script_table() -> np.ndarray:
    """The script number of every code point; 0 for all that is no letter."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    table = np.full(0x110000, len(SCRIPTS) + 1, np.uint8)
    for i, blocks in enumerate(SCRIPTS.values()):
        for first, last in blocks:
            table[first:last + 1] = i + 1
    return np.where(letters, table, 0).astype(np.uint8)


def find_letters(texts: list[bytes]) -> Letters:
    """Split UTF-8 texts into words of letters, in lower case."""
    wide = [t.decode("utf-8", "surrogatepass").lower().encode("utf-32-le", "surrogatepass") for t in texts]
    points = np.frombuffer(b"\n\0\0\0".join([b"", *wide, b"\n\0\0\0"]), np.uint32)
    scripts = _script_table()[points]
    inside = scripts > 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    near = np.where(inside, points, 0).astype(np.uint32)
    codes = near[:-2] * np.uint32(0x9E3779B1) + near[1:-1] * np.uint32(0x85EBCA77) + near[2:] * np.uint32(0xC2B2AE3D)
    codes = (codes ^ codes >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    buckets = np.concatenate([[0], codes >> np.uint32(32 - _BITS), [0]])  # the trigram around each place
    offsets = np.cumsum([1, *(len(w) // 4 + 1 for w in wide)])
    return Letters(buckets, starts, ends, scripts[starts], np.searchsorted(starts, offsets), offsets)


def fit(texts: list[str], languages: list[str]) -> Model:
    """Learn trigram frequencies and scripts of each language from labelled texts; without any, a model without languages."""
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros((1 << _BITS, 0), np.float32), np.zeros((len(SCRIPTS) + 2, 0), bool))
    counts = np.full((1 << _BITS, len(names)), 0.05)
    written = np.zeros((len(SCRIPTS) + 2, len(names)))
    number = np.array([names.index(n) for n in languages], int)
    for first, run in chunks(texts):
        found = find_letters(run)
        for i, (begin, end) in enumerate(zip(found.offsets[:-1], found.offsets[1:])):
            language, words = number[first + i], slice(found.bounds[i], found.bounds[i + 1])
            inside = np.zeros(end - begin + 1, np.int64)
            inside[found.starts[words] - begin] += 1
            inside[found.ends[words] - begin] -= 1
            own = found.buckets[begin:end][np.cumsum(inside)[:-1] > 0]
            counts[:, language] += np.bincount(own, minlength=1 << _BITS)
            written[:, language] += np.bincount(found.scripts[words], minlength=len(written))
    scores = np.log(counts / counts.sum(axis=0))
    scores -= scores.max(axis=1, keepdims=True)
    return Model(names, scores.astype(np.float32), written >= 0.01 * np.maximum(1, written.sum(axis=0)))


def word_scores(found: Letters, model: Model) -> np.ndarray:
    """The score of each language for every word; 0 is the best."""
    scores = np.empty((len(found.starts), len(model.languages)))
    sums = np.zeros(len(found.buckets) + 1)
    for i, own in enumerate(np.ascontiguousarray(model.scores.T)):
        np.cumsum(own[found.buckets], out=sums[1:], dtype=np.float64)
        scores[:, i] = sums[found.ends] - sums[found.starts]
    candidates = model.written[found.scripts]
    candidates |= ~candidates.any(axis=1, keepdims=True)  # a script that no language uses excludes none
    scores = np.where(candidates, scores, -np.inf)
    return np.maximum(scores - scores.max(axis=1, keepdims=True), np.where(candidates, _FLOOR, 4 * _FLOOR))


def one_language(scores: np.ndarray, bounds: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language number of texts whose best path never switches, and -1 for all others.

    A path of k stretches pays k - 1 penalties.  So none beats the language with
    the best total if no stretch gains more than half a penalty over it.
    """
    filled = np.flatnonzero(np.diff(bounds) > 0)
    result = np.full(len(bounds) - 1, -1)
    if not len(filled):
        return result
    starts, sizes = bounds[:-1][filled], np.diff(bounds)[filled]
    main = np.add.reduceat(scores, starts, axis=0).argmax(axis=1)
    own = scores[np.arange(len(scores)), np.repeat(main, sizes)]
    apart = np.repeat(np.arange(len(filled)) * (sizes.max() + 1) * -8.0 * _FLOOR, sizes)  # no sum reaches into the next text
    single = np.ones(len(filled), bool)
    for column in scores.T:
        gain = column - own
        after = np.cumsum(gain) - apart
        lowest = np.minimum.accumulate(after - gain)
        single &= np.maximum.reduceat(after - lowest, starts) <= penalty / 2
    result[filled[single]] = main[single]
    return result


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language number of every word; texts lie one after the other and advance together."""
    sizes, single = np.diff(bounds), one_language(scores, bounds, penalty)
    fixed, sizes = np.repeat(single, sizes), np.where(single < 0, sizes, 0)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")  # texts longer than t words
    best, switched = np.zeros(len(scores), np.int32), np.zeros(scores.shape, bool)
    total = np.zeros((len(sizes), scores.shape[1]))
    for t, k in enumerate(running):
        at, now = starts[:k] + t, total[:k]
        if t:
            change = now.max(axis=1, keepdims=True) - penalty
            switched[at] = now < change
            np.maximum(now, change, out=now)
        now += scores[at]
        best[at] = now.argmax(axis=1)
    path = best.copy()
    for t in range(len(running) - 2, -1, -1):
        k = running[t + 1]  # texts that go on after this word
        at = starts[:k] + t
        later = path[at + 1]
        path[at] = np.where(switched[at + 1, later], best[at], later)
    return np.where(fixed < 0, path, fixed)


def learn_languages(labelled: DataFrame, text: str, language: str) -> Model:
    """Fit a model on at most ``SAMPLE`` texts of each language, chosen by the hash of the text.

    Texts over ``LONGEST`` characters are taken, the shortest first, where a language has few others; at
    least one text of each language is.  Without labelled texts the model has no languages.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language"), F.length(text).alias("size"))
    rows = rows.filter("language is not null and size > 0")
    order = Window.partitionBy("language").orderBy(F.greatest("size", F.lit(LONGEST)), F.xxhash64("text"))
    total = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fits = (F.col("place") == 1) | (F.col("size") <= LONGEST) | (F.col("total") <= MOST_CHARACTERS)
    chosen = (rows.withColumns({"place": F.row_number().over(order), "total": total})
              .filter((F.col("place") <= SAMPLE) & fits).select("text", "language").toPandas().sort_values(["language", "text"]))
    return fit(chosen["text"].tolist(), chosen["language"].tolist())


def label_texts(texts: list[bytes], model: Model) -> tuple[list[str], np.ndarray, Letters, np.ndarray]:
    """Each text's main language and its share of the words; all words and their language numbers."""
    found = find_letters(texts)
    sizes = np.diff(found.bounds)
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), found, np.zeros(len(found.starts), int)
    path = best_path(word_scores(found, model), found.bounds)
    owner = np.repeat(np.arange(len(texts)), sizes)
    counts = np.bincount(owner * len(model.languages) + path, minlength=len(texts) * len(model.languages))
    counts = counts.reshape(len(texts), -1)
    names = [model.languages[i] if n else UNKNOWN for i, n in zip(counts.argmax(axis=1), sizes)]
    return names, counts.max(axis=1) / np.maximum(1, sizes), found, path


def identify_languages(df: DataFrame, text: Column, model: Model) -> DataFrame:
    """Add ``language``, ``language_share`` and ``spans`` to every row.

    ``spans`` lists stretches of one language with their first character and the
    one after their last.  A text that is null or has no letter is ``und`` with a
    share of 0 and no spans, as is every text if the model has no languages.
    Columns with the added names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    kind = "language string, language_share double, spans array<struct<language:string,start:int,end:int>>"

    @F.pandas_udf(kind)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            parts = [pd.DataFrame({"language": [], "language_share": [], "spans": []})]
            for _, texts in chunks(batch, (16 << 20) // max(4, len(model.languages))):
                names, shares, found, path = label_texts(texts, model)
                new = np.ones(len(path), bool)
                new[1:] = path[1:] != path[:-1]
                new[found.bounds[:-1][np.diff(found.bounds) > 0]] = True
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(path)) - 1
                cuts = np.searchsorted(first, found.bounds)
                spans = [[{"language": model.languages[path[f]], "start": int(found.starts[f] - begin),
                           "end": int(found.ends[e] - begin)} for f, e in zip(first[a:b], last[a:b])]
                         if model.languages else [] for begin, a, b in zip(found.offsets, cuts[:-1], cuts[1:])]
                parts.append(pd.DataFrame({"language": names, "language_share": shares, "spans": spans}))
            yield pd.concat(parts[1:] or parts, ignore_index=True)

    df = df.drop("language", "language_share", "spans")
    return df.withColumn("_identified", identify(text)).select(*df.columns, "_identified.*")
