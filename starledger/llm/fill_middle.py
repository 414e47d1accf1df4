"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut twice and written as prefix, suffix, middle (``psm``) or suffix,
prefix, middle (``spm``), each part behind its marker.  A share of the texts
stays ``plain``.

Cuts fall between units: characters, words or lines.  Every byte of the UTF-8
text gets a class that says which units start there.  A wavelet matrix over the
classes of many texts at once counts the units of each text, by adding up the
ranks of the classes at which a unit starts, and bisection on these counts finds
the bytes where both cuts lie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.tokens import chunks
from starledger.llm.wavelet import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that are cut, and percent of these with the suffix first.
CUT, SUFFIX_FIRST = 90, 20

#: Classes of bytes: within a character; a character that starts no word or line; one that starts a word, a line, or both.
_INSIDE, _CHARACTER, _WORD, _LINE, _WORD_AND_LINE = range(5)
_CLASS_BITS = 3
UNITS = {
    "character": (_CHARACTER, _WORD, _LINE, _WORD_AND_LINE),
    "word": (_WORD, _WORD_AND_LINE),
    "line": (_LINE, _WORD_AND_LINE),
}
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_RESULT = "units long, form string, prefix_units long, middle_units long, output string"


def byte_classes(buffer: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte; texts begin at ``starts``, which may lie at the end of the buffer."""
    blank = _BLANK[buffer]
    word, line = ~blank, np.zeros(len(buffer), bool)
    word[1:] &= blank[:-1]
    line[1:] = buffer[:-1] == ord("\n")
    first = starts[starts < len(buffer)]
    word[first], line[first] = ~blank[first], True
    classes = np.select([word & line, line, word], [_WORD_AND_LINE, _LINE, _WORD], _CHARACTER).astype(np.uint8)
    classes[buffer >> 6 == 0b10] = _INSIDE
    return classes


def find_cuts(texts: list[bytes], draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of every text, and the units and bytes before its two cuts.

    ``draws`` has two numbers for each text, which choose among all places
    between units, both ends included.
    """
    bounds = np.cumsum([0, *map(len, texts)])
    buffer = np.frombuffer(b"".join(texts), np.uint8)
    matrix, kinds = WaveletMatrix(byte_classes(buffer, bounds[:-1]), _CLASS_BITS), UNITS[unit]
    units = np.diff(matrix.count(kinds, bounds))
    before = np.sort(draws % (units + 1), axis=0)
    places = matrix.locate(kinds, before, *(np.broadcast_to(b, before.shape) for b in (bounds[:-1], bounds[1:])))
    return units, before, places - bounds[:-1]


def _arranger(unit: str, cut: int, suffix_first: int):
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def arrange(texts: pa.Array, *draws: pa.Array) -> pa.Array:
        numbers = np.array([d.to_numpy(zero_copy_only=False) for d in draws])
        rows = []
        for first, run in chunks(texts):
            drawn = numbers[:, first:first + len(run)]
            units, before, places = find_cuts(run, drawn[:2], unit)
            for i, text in enumerate(run):
                a, b = places[:, i]
                row = {"units": int(units[i]), "form": "plain", "output": text}
                if text and drawn[2, i] % 100 < cut and not any(m in text for m in markers):
                    parts = [markers[0] + text[:a], markers[1] + text[b:]]
                    row["form"] = "spm" if drawn[3, i] % 100 < suffix_first else "psm"
                    row["output"] = b"".join(parts[::-1] if row["form"] == "spm" else parts) + markers[2] + text[a:b]
                    row["prefix_units"], row["middle_units"] = int(before[0, i]), int(before[1, i] - before[0, i])
                rows.append(row)
        types = {"units": pa.int64(), "form": pa.string(), "prefix_units": pa.int64(), "middle_units": pa.int64()}
        fields = {name: pa.array([r.get(name) for r in rows], kind) for name, kind in types.items()}
        fields["output"] = pa.array([r["output"] for r in rows], pa.binary()).cast(pa.string(), safe=False)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return arrange


def fill_in_middle(df: DataFrame, key: Column, text: Column, epoch: int = 1, unit: str = "character",
                   cut: int = CUT, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Add ``units``, ``form``, ``prefix_units``, ``middle_units`` and ``output`` to every row.

    All choices follow from ``key`` and ``epoch`` alone: a rerun cuts a text at
    the same places, another epoch elsewhere.  Equal keys share their choices,
    and a null key counts as an empty one.  A text is left ``plain``, with null
    counts of prefix and middle, if it is null (which counts as empty) or empty,
    holds one of the markers, or isn't among the ``cut`` percent.  An empty table
    stays empty.  Input columns with the names of the new ones are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    arranged = F.arrow_udf(_arranger(unit, cut, suffix_first), _RESULT)(text.cast("string"), *draws)
    names = [f.split()[0] for f in _RESULT.split(", ")]
    kept = [F.col(f"`{c}`") for c in df.columns if c not in names]
    return df.select(*kept, arranged.alias("arranged_text")).select(
        *kept, *(F.col("arranged_text")[name].alias(name) for name in names))


def restore(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    ordered = F.when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(
        F.concat(parts[1], parts[3], parts[2]))
    return F.when(form == "plain", output).otherwise(ordered)
