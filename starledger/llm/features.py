"""Measures and hashed character n-grams of texts, for quality models."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd

from starledger.llm.tokens import CASE_KEPT, hash_words, ngrams

#: Hashed n-grams fall into 2^BITS buckets.
BITS = 16
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # any byte but the later ones of a character


def _repeated(words: np.ndarray, n: int = 3) -> tuple[int, int]:
    """Words inside n-word windows that the text holds twice or more, and windows that equal an earlier one."""
    if len(words) <= n:
        return 0, 0
    _, group, counts = np.unique(ngrams(words, n), return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), bool)
    again = counts[group] > 1
    for i in range(n):
        inside[i:len(again) + i] |= again
    return int(inside.sum()), len(group) - len(counts)


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\v\f\r")]
    return len(lines) - len(set(lines))


def measure(texts: list[bytes]) -> pd.DataFrame:
    """Counts for every text; words are runs of anything but ASCII white space."""
    found = hash_words(texts, CASE_KEPT)
    ends = np.cumsum([1, *(len(t) + 1 for t in texts)])

    def count(wanted: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(wanted[found.buffer])])[ends])

    words = [found.hashes[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:])]
    repeated = [_repeated(w) for w in words]
    blank = np.arange(256) == 0x20
    return pd.DataFrame({
        "n_words": np.diff(found.bounds), "word_chars": count(_CHARACTER & ~blank), "n_symbols": count(_SYMBOLS),
        "n_upper": count(_UPPER), "n_marks": count(_MARKS), "n_distinct": [len(np.unique(w)) for w in words],
        "n_dup_lines": [_repeated_lines(t) for t in texts], "n_repeat_words": [r[0] for r in repeated],
        "n_later_windows": [r[1] for r in repeated]})


def character_ngrams(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 4-byte n-grams of all texts, and the bounds of each text's share."""
    texts = [b" " + t + b"  " if t else b"" for t in texts]
    buffer = np.frombuffer(b"".join([*texts, b"   "]), np.uint8).astype(np.uint32)
    codes = buffer[:-3] | buffer[1:-2] << np.uint32(8) | buffer[2:-1] << np.uint32(16) | buffer[3:] << np.uint32(24)
    buckets = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    return buckets, np.cumsum([0, *map(len, texts)])


def mean_value(texts: list[bytes], values: np.ndarray, prior: int = 0) -> np.ndarray:
    """The mean value of each text's n-grams and ``prior`` zeros, given a value for each bucket."""
    buckets, bounds = character_ngrams(texts)
    sums = np.concatenate([[0.0], np.cumsum(values[buckets], dtype=np.float64)])
    return np.diff(sums[bounds]) / np.maximum(1, np.diff(bounds) + prior)
