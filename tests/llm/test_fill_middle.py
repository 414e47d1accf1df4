import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm import jobs
from starledger.llm.fill_middle import fill_in_middle, find_cuts, restore
from starledger.llm.wavelet import WaveletMatrix


def test_ranks_equal_plain_counts():
    symbols = np.random.default_rng(3).integers(0, 8, 1000).astype(np.uint8)
    matrix, ends = WaveletMatrix(symbols, 3), np.array([0, 1, 63, 64, 65, 512, 999, 1000])
    for symbol in range(8):
        assert matrix.rank(symbol, ends).tolist() == [int((symbols[:e] == symbol).sum()) for e in ends]


@pytest.mark.parametrize("unit, text, parts", [
    ("character", "aß漢🙂", ["a", "ß", "漢", "🙂"]),
    ("word", "one  two\nthree ", ["one  ", "two\n", "three "]),
    ("line", "a b\n\n c", ["a b\n", "\n", " c"]),
])
def test_cuts_lie_between_units(unit, text, parts):
    texts = [b"", text.encode(), b"", b"x"]
    for n in range(len(parts) + 1):
        units, before, places = find_cuts(texts, np.array([[0, n, 0, 0], [0, len(parts), 0, 1]]), unit)
        assert units.tolist() == [0, len(parts), 0, 1]
        assert before[:, 1].tolist() == [n, len(parts)]
        assert places[:, 1].tolist() == [len("".join(parts[:n]).encode()), len(text.encode())]


def plain_form(doc_id, text: str) -> tuple:
    """The same rearrangement with ordinary slices of characters."""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    draws, n = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)], len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted(d % (n + 1) for d in draws[:2])
    if draws[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_are_rearranged_and_restored(spark):
    # Made-up texts: empty, with markers and parts of markers, of many lengths and scripts, and one very long.
    texts = ["", None, "a", "<P", "<<P>", "x<S<M", "\x00\n", "ä" * 3_000_000, *("né漢🙂 <S"[i % 5:] * i for i in range(60))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(9, texts[9]), (None, "no key")]
    made = spark.createDataFrame(rows, "id long, text string").withColumn("form", F.lit("clash"))
    found = fill_in_middle(made, F.col("id"), F.col("text"))
    assert found.columns == ["id", "text", "units", "form", "prefix_units", "middle_units", "output"]
    forms = set()
    for r in found.select("*", restore(F.col("output"), F.col("form")).alias("restored")).collect():
        assert tuple(r)[2:7] == plain_form("" if r["id"] is None else r["id"], r["text"] or "")
        assert r["restored"] == (r["text"] or "")
        forms.add(r["form"])
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle(made.limit(0), F.col("id"), F.col("text")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_covers_all_documents(spark, data_dir, folder):
    texts = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in texts:
        *head, output = plain_form(doc_id, text or "")
        expected.append((doc_id, *head, sha(output), sha(text or "")))
    found = jobs.rearrange_documents(spark, f"{data_dir}/{folder}").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
