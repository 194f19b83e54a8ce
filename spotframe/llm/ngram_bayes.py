"""Multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 1 << 19


def gram_blocks(texts: Sequence[str], n: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash every lower-cased character n-gram of each whole text.

    Yields ``(owners, starts, ids)`` per block of bounded size: ``ids`` holds
    the buckets of consecutive n-grams, ``starts`` where each piece begins and
    ``owners`` the index of the text it belongs to.  Long texts are cut into
    overlapping pieces, so each of their n-grams is counted once.  The last
    places of a piece start no n-gram and hold the extra bucket ``buckets``.
    """
    pieces: list[str] = []
    owners: list[int] = []
    size = 0
    for owner, text in enumerate(texts):
        text = f" {text.lower()} "
        for start in range(0, max(len(text) - n + 1, 1), BLOCK_CHARS):
            piece = text[start : start + BLOCK_CHARS + n - 1]
            pieces.append(piece)
            owners.append(owner)
            size += len(piece)
            if size >= BLOCK_CHARS:
                yield np.array(owners), *_hash_pieces(pieces, n, buckets)
                pieces, owners, size = [], [], 0
    if pieces:
        yield np.array(owners), *_hash_pieces(pieces, n, buckets)


def _hash_pieces(pieces: list[str], n: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(piece) for piece in pieces])
    starts = np.concatenate(([0], ends[:-1]))
    mixed = codes * np.uint32(0x9E3779B1)
    for k in range(1, n):
        mixed[:-k] = (mixed[:-k] ^ codes[k:]) * np.uint32(0x85EBCA6B + 2 * k)
    mixed ^= mixed >> np.uint32(15)
    ids = (mixed % np.uint32(buckets)).astype(np.int32)
    for k in range(1, n):
        ids[np.maximum(ends - k, starts)] = buckets
    return starts, ids


@dataclass
class NgramBayes:
    """Log priors and an n-gram bucket by class matrix of log probabilities."""

    classes: list[str]
    priors: np.ndarray
    weights: np.ndarray
    n: int

    def log_likelihoods(self, texts: Sequence[str]) -> np.ndarray:
        """Log prior plus log likelihood of every text (rows) under every class (columns)."""
        total = np.tile(self.priors, (len(texts), 1))
        for owners, starts, ids in gram_blocks(texts, self.n, len(self.weights) - 1):
            for k in range(len(self.classes)):
                sums = np.add.reduceat(self.weights[:, k][ids], starts, dtype=np.float64)
                np.add.at(total[:, k], owners, sums)
        return total

    def posteriors(self, texts: Sequence[str], temperature: float = 1.0) -> np.ndarray:
        return normalised(self.log_likelihoods(texts) / temperature)

    @cached_property
    def expected(self) -> tuple[np.ndarray, np.ndarray]:
        """Mean and deviation, by class, of the log probability of one of the class's own n-grams."""
        logs = self.weights[:-1].astype(np.float64)
        mean = (np.exp(logs) * logs).sum(axis=0)
        return mean, np.sqrt((np.exp(logs) * (logs - mean) ** 2).sum(axis=0))

    def typical(self, texts: Sequence[str], likelihoods: np.ndarray, margin: float = 2.5, deviations: float = 3.0) -> np.ndarray:
        """Whether each text's n-grams are about as likely as those that its best class was learned from.

        Their mean log probability may lie ``margin`` and ``deviations``
        standard errors below the expected one, so short texts may stray more.
        """
        best = likelihoods.argmax(axis=1)
        grams = np.array([max(len(text.lower()) + 3 - self.n, 1) for text in texts])
        mean, deviation = self.expected
        found = (likelihoods.max(axis=1) - self.priors[best]) / grams
        return found >= mean[best] - margin - deviations * deviation[best] / np.sqrt(grams)


def normalised(likelihoods: np.ndarray) -> np.ndarray:
    """Probabilities that add up to 1 in each row."""
    scaled = np.exp(likelihoods - likelihoods.max(axis=1, keepdims=True))
    return scaled / scaled.sum(axis=1, keepdims=True)


def fit_ngram_bayes(
    labelled: DataFrame, text: str, label: str, n: int = 3, buckets: int = 1 << 16, smoothing: float = 0.5
) -> NgramBayes | None:
    """Learn from every row of ``labelled`` with a non-null label; None when there is none.

    Each task adds up its own n-gram counts and passes on one row per class
    and used bucket.  The driver receives the classes by buckets matrix only.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            for name, rows in batch.groupby("label"):
                documents[name] = documents.get(name, 0) + len(rows)
                total = counts.setdefault(name, np.zeros(buckets + 1, dtype=np.int64))
                for _, _, ids in gram_blocks(rows["text"].tolist(), n, buckets):
                    total += np.bincount(ids, minlength=buckets + 1)
        for name, total in counts.items():
            total[buckets] = documents[name]
            used = np.flatnonzero(total)
            yield pd.DataFrame({"label": name, "bucket": used, "n": total[used]})

    rows = labelled.select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("string").alias("label")
    ).where(F.col("label").isNotNull())
    sums = (
        rows.mapInPandas(count, "label string, bucket int, n long")
        .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    if sums.empty:
        return None
    classes = sorted(sums["label"].unique())
    matrix = np.zeros((buckets + 1, len(classes)))
    matrix[sums["bucket"], [classes.index(name) for name in sums["label"]]] = sums["n"]
    documents, grams = matrix[-1], matrix[:-1] + smoothing
    weights = np.vstack([np.log(grams / grams.sum(axis=0)), np.zeros(len(classes))])
    return NgramBayes(classes, np.log(documents / documents.sum()), np.asfortranarray(weights, dtype=np.float32), n)
