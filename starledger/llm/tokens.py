"""Hashed words and word n-grams of many texts at once.

The texts of a batch are laid end to end in one byte buffer, where numpy finds
and hashes all words together.  A word's hash is a polynomial over random
64-bit values of its bytes, so two different words agree with a chance of about
2^-64.  Hashes do not depend on the process, the batch or the machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = 0x20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

#: Bytes of text handled together; bounds the memory of a task.
CHUNK_BYTES = 1 << 20


def byte_classes(separators: bytes, lower: bool = True) -> bytes:
    """A ``bytes.translate`` table: separators turned to spaces and A-Z lower-cased."""
    return bytes(_SPACE if b in separators else b + 32 if lower and 65 <= b <= 90 else b for b in range(256))


#: Words end at ASCII white space.
BLANK_SEPARATED = byte_classes(b" \t\n\v\f\r")
#: The same, with upper case kept.
CASE_KEPT = byte_classes(b" \t\n\v\f\r", lower=False)
#: Words are runs of digits, ASCII letters and all characters beyond ASCII.
LETTERS_AND_DIGITS = byte_classes(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                                         *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


class _Powers:
    """Powers of the base and of its inverse, as far as a buffer has needed them."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2))
            cls.up, cls.down = (np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64),
                                np.full(size - 1, b, np.uint64)])) for b in (_BASE, _BASE_INVERSE))
        return cls.up, cls.down


class Words(NamedTuple):
    """All words of some texts, in order; text i has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def chunks(texts: Iterable, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Split texts into runs of about ``limit`` bytes, each with its first index; null is empty."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text.as_py() if isinstance(text, pa.Scalar) else text
        data = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if run and size + len(data) > limit:
            yield first, run
            first, run, size = i, [], 0
        run.append(data)
        size += len(data) + 1
    if run:
        yield first, run


def hash_words(texts: list[bytes], classes: bytes) -> Words:
    """Find the words of all texts under a table of ``byte_classes`` and hash them."""
    joined = b" ".join([b"", *texts, b""]).translate(classes)
    buffer = np.frombuffer(joined, np.uint8)
    inside = buffer != _SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.upto(len(buffer))
    sums = _BYTE_VALUES[buffer]
    sums *= up[:len(buffer)]
    sums *= inside
    np.cumsum(sums, out=sums)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(hashes, np.searchsorted(starts, offsets), buffer, starts, ends)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words; fewer words are one run."""
    n = min(n, len(hashes))
    if n == 0:
        return hashes
    size = len(hashes) - n + 1
    total = hashes[:size] + np.uint64(n)
    for i in range(1, n):
        total = total * _BASE + hashes[i:i + size]
    return mix(total)
