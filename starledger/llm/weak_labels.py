"""A quality classifier trained without labelled documents.

Several simple labellers each look at one property of a text and vote for good,
for bad, or abstain.  How far each of them can be trusted follows from how
often they agree: expectation-maximisation finds the share of good documents
and every labeller's votes among good and among bad ones.  It needs no more
than the number of documents for each combination of votes, which Spark counts
over the whole corpus.  The resulting probabilities label a sample, on which a
linear model is trained over hashed n-grams and the labellers' properties; that
model scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.features import BITS, character_ngrams, mean_value, measure
from starledger.llm.tokens import chunks

#: name: (property, good up to, bad from); between the two the labeller abstains.
LABELLERS = {
    "symbols": (lambda m: m["n_symbols"] / m["n_words"], 0.1, 0.4),
    "unusual_characters": (lambda m: (m["n_symbols"] + m["n_marks"]) / m["word_chars"], 0.02, 0.08),
    "upper_case": (lambda m: m["n_upper"] / m["word_chars"], 0.15, 0.4),
    "shouting": (lambda m: m["n_marks"] / m["n_words"], 0.1, 0.5),
    "repeated_windows": (lambda m: m["n_later_windows"] / m["n_words"], 0.5, 0.65),
    "few_different_words": (lambda m: 1 - m["n_distinct"] / m["n_words"], 0.75, 0.85),
    "repeated_lines": (lambda m: m["n_dup_lines"] / m["n_words"], 0.05, 0.2),
}
GOOD, ABSTAIN, BAD = 0, 1, 2

#: The linear model is trained on this many documents at most, and on this many filled n-gram buckets.
#: A document fills 2^BITS buckets at most, so the second limit leaves room for 256 documents of any length.
SAMPLE = 2_500
MOST_FILLED = 256 << BITS
#: Neutral n-grams added to every text, so that a few words alone decide little.
PRIOR = 200
THRESHOLD = 0.5


def properties(measures: pd.DataFrame) -> np.ndarray:
    """One column with the property of each labeller, held back in very short texts."""
    counts = measures.assign(n_words=measures["n_words"] + 5, word_chars=measures["word_chars"] + 30)
    shares = np.stack([value(counts).to_numpy(float) for value, _, _ in LABELLERS.values()], axis=1)
    return np.where(measures["n_words"].to_numpy()[:, None] > 0, np.clip(shares, 0, 1), 0)  # no words, no evidence


def votes(measures: pd.DataFrame) -> np.ndarray:
    """One column of votes for each labeller."""
    _, good, bad = (np.array(limits) for limits in zip(*((0, g, b) for _, g, b in LABELLERS.values())))
    found = properties(measures)
    return np.where(found >= bad, BAD, np.where(found <= good, GOOD, ABSTAIN))


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Share of bad documents, and for both classes each labeller's chance of each vote.

    ``patterns`` has one row of votes for each combination and ``counts`` how
    many documents cast it.  The start assumes that labellers are right more
    often than not, which fixes which class is the bad one.
    """
    share = 0.2
    chances = np.tile(np.array([[0.90, 0.08, 0.02], [0.50, 0.10, 0.40]])[:, None, :], (1, patterns.shape[1], 1))
    each = np.arange(patterns.shape[1])
    for _ in range(rounds):
        bad = posterior(patterns, share, chances)
        for c, weight in enumerate((counts * (1 - bad), counts * bad)):
            for vote in (GOOD, ABSTAIN, BAD):
                chances[c, each, vote] = ((patterns == vote) * weight[:, None]).sum(axis=0) + 0.5
            chances[c] /= chances[c].sum(axis=1, keepdims=True)
        share = float(np.clip((counts * bad).sum() / max(1, counts.sum()), 0.001, 0.5))
    return share, chances


def posterior(patterns: np.ndarray, share: float, chances: np.ndarray) -> np.ndarray:
    """The probability that a document with these votes is bad."""
    each = np.arange(patterns.shape[1])
    logs = [np.log(p) + np.log(chances[c, each, patterns]).sum(axis=1) for c, p in enumerate((1 - share, share))]
    return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def ngram_shares(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every text the buckets that its n-grams fill, and the share of the n-grams in each."""
    buckets, bounds = character_ngrams(texts)
    for begin, end in zip(bounds[:-1], bounds[1:]):
        counts = np.bincount(buckets[begin:end], minlength=1 << BITS)
        filled = np.flatnonzero(counts)
        yield filled.astype(np.uint16), (counts[filled] / (end - begin + PRIOR)).astype(np.float32)


def fit_linear(filled: list[np.ndarray], ngrams: list[np.ndarray], shares: np.ndarray, good: np.ndarray,
               steps: int = 80) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression of the probability of being good.

    A score is the mean weight of the text's n-grams, given as ``ngram_shares``,
    plus the weighted properties and a constant.  Gradient descent with momentum
    starts from zero, so equal samples give equal weights.
    """
    rows = np.repeat(np.arange(len(filled), dtype=np.int32), [len(f) for f in filled])
    columns, values = np.concatenate(filled), np.concatenate(ngrams)
    weights, speed = np.zeros(1 << BITS), np.zeros(1 << BITS)
    own, own_speed, constant = np.zeros(shares.shape[1]), np.zeros(shares.shape[1]), 0.0
    for _ in range(steps):
        scores = np.bincount(rows, values * weights[columns], len(filled)) + shares @ own + constant
        error = (good - 1 / (1 + np.exp(-np.clip(scores, -30, 30)))) / len(filled)
        speed = 0.9 * speed + 500 * np.bincount(columns, values * error[rows], 1 << BITS)
        own_speed = 0.9 * own_speed + 5 * shares.T @ error
        weights, own, constant = weights + speed, own + own_speed, constant + 2 * error.sum()
    return weights, own, constant


def score_documents(documents: DataFrame, text: str) -> DataFrame:
    """Add ``quality``, the probability that a document is good, from 0 to 1.

    Null and empty texts score 0.  A corpus without any words scores 0
    throughout.  Repeated rows score alike; a column named ``quality`` is
    replaced.
    """
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, texts in chunks(batch["text"]):
                yield pd.DataFrame({"votes": ["".join(map(str, v)) for v in votes(measure(texts)).tolist()]})

    content = documents.select(F.col(text).alias("text")).filter(F.length("text") > 0)
    cast = content.mapInPandas(vote, "votes string").groupBy("votes").count().toPandas()  # 3^7 rows at most
    spark, documents = documents.sparkSession, documents.drop("quality")
    if cast.empty:
        return documents.withColumn("quality", F.lit(0.0))
    patterns = np.array([[int(v) for v in p] for p in cast["votes"]])
    share, chances = fit_labellers(patterns, cast["count"].to_numpy(float))

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in chunks(batch["text"]):
                measures = measure(texts)
                filled, ngrams = zip(*((f.tobytes(), n.tobytes()) for f, n in ngram_shares(texts)))
                yield pd.DataFrame({
                    "order": batch["order"].to_numpy()[first:first + len(texts)], "filled": filled, "ngrams": ngrams,
                    "shares": list(properties(measures)), "good": 1 - posterior(votes(measures), share, chances)})

    hashed = content.withColumn("order", F.xxhash64("text"))
    most = F.least(F.octet_length("text") + 3, F.lit(1 << BITS))
    heads = hashed.select("order", most.alias("filled")).distinct().orderBy("order").limit(SAMPLE).toPandas()
    last = int(heads["order"][heads["filled"].cumsum() <= MOST_FILLED].iloc[-1])
    sample = (hashed.filter(F.col("order") <= last).distinct()
              .mapInPandas(prepare, "order long, filled binary, ngrams binary, shares array<double>, good double")
              .toPandas().sort_values("order"))
    model = spark.sparkContext.broadcast(fit_linear(
        [np.frombuffer(f, np.uint16) for f in sample["filled"]], [np.frombuffer(n, np.float32) for n in sample["ngrams"]],
        np.array(sample["shares"].tolist()), sample["good"].to_numpy()))

    @F.pandas_udf("double")
    def quality(batch: pd.Series) -> pd.Series:
        weights, own, constant = model.value
        parts = [np.empty(0)]
        for _, texts in chunks(batch):
            scores = mean_value(texts, weights, PRIOR) + properties(measure(texts)) @ own + constant
            parts.append(np.where([len(t) > 0 for t in texts], 1 / (1 + np.exp(-np.clip(scores, -30, 30))), 0))
        return pd.Series(np.concatenate(parts))

    return documents.withColumn("quality", quality(F.col(text)))
