"""Select documents that read more like trusted text than like the raw corpus.

Two multinomials over hashed n-grams are counted: one over trusted documents,
one over the whole corpus.  A document's score is the log-likelihood ratio of
the two, divided by its number of n-grams so that length does not matter.  A
fixed threshold decides on every document alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.features import BITS, character_ngrams, mean_value, measure
from starledger.llm.tokens import chunks

#: Added to every bucket's count, as a share of the mean count.
SMOOTHING = 0.01
#: An average n-gram may be e^-0.5 = 0.6 times as likely in trusted text as in the corpus.
THRESHOLD = -0.5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The n-grams of a task's documents: how many in each bucket, and how many of them trusted."""
    raw, target = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
    for batch in batches:
        trusted = batch["trusted"].to_numpy(bool)
        for first, texts in chunks(batch["text"]):
            buckets, bounds = character_ngrams(texts)
            raw += np.bincount(buckets[:bounds[-1]], minlength=1 << BITS)
            chosen = np.repeat(trusted[first:first + len(texts)], np.diff(bounds))
            target += np.bincount(buckets[:bounds[-1]][chosen], minlength=1 << BITS)
    filled = np.flatnonzero(raw)
    yield pd.DataFrame({"bucket": filled, "raw": raw[filled], "target": target[filled]})


def log_ratios(documents: DataFrame, trusted: DataFrame, key: str, text: str) -> np.ndarray:
    """The log ratio of target to raw probability for every bucket.

    The target takes every trusted document, the raw counts every document.
    The documents are shuffled to the trusted keys once, at every size: a plan
    that depends on how many keys fit into memory would be harder to foresee.
    """
    ids = trusted.select(F.col(key).alias("trusted_id")).filter("trusted_id is not null").distinct()
    marked = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(
        ids.hint("merge"), F.col("id") == F.col("trusted_id"), "left")
    counts = (marked.select("text", F.col("trusted_id").isNotNull().alias("trusted"))
              .mapInPandas(_count, "bucket int, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    shares = []
    for name in ("target", "raw"):
        full = np.zeros(1 << BITS)
        full[counts["bucket"]] = counts[name]
        full += max(1.0, full.sum()) / len(full) * SMOOTHING
        shares.append(np.log(full / full.sum()))
    return shares[0] - shares[1]


def judge_documents(documents: DataFrame, trusted: DataFrame, key: str, text: str,
                    threshold: float = THRESHOLD) -> DataFrame:
    """Measures, rule verdict and selection of every document.

    Returns ``key``, the counts named in ``MEASURES``, ``base_failed`` (fewer than
    50 words, or over half of them in repeated three-word windows), ``score`` (the
    mean log ratio) and ``kept``.  Null and empty texts count 0 throughout and
    fail; without trusted documents every score comes from the raw counts
    alone.  Repeated rows are judged one by one.
    """
    ratios = documents.sparkSession.sparkContext.broadcast(log_ratios(documents, trusted, key, text))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [measure(texts)[MEASURES].assign(score=mean_value(texts, ratios.value))
                     for _, texts in chunks(batch["text"])]
            if parts:
                yield pd.concat(parts, ignore_index=True).assign(id=batch["id"].to_numpy())

    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    judged = rows.mapInPandas(judge, ", ".join([f"id {id_type}", *(f"{m} long" for m in MEASURES), "score double"]))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(F.col("id").alias(key), *MEASURES, failed.alias("base_failed"), "score",
                         (~failed & (F.col("score") >= threshold)).alias("kept"))
