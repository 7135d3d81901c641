"""Toxicity from a sparse logistic regression over hashed words and word pairs.

The features of a text are its distinct words, neighbouring pairs and pairs with
one word between them. FTRL-proximal learning gives each feature its own rate
and sets most weights to exactly zero, so the model sent to executors is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.llm.labelled import is_fold, training_rows
from voltaframe.llm.shingles import PUNCTUATION_AND_SPACE, mix, word_hashes
from voltaframe.sources.tables import read_table

N_BUCKETS = 1 << 20


def _buckets(words: np.ndarray) -> np.ndarray:
    near = mix(words[:-1] * np.uint64(3) + words[1:])
    skip = mix(words[:-2] * np.uint64(5) + words[2:])
    return np.unique(np.concatenate([words, near, skip]) % np.uint64(N_BUCKETS)).astype(np.uint32)


def features(text: str | None) -> np.ndarray:
    """Distinct buckets of a text's words and pairs; none for a null or empty text."""
    return _buckets(next(word_hashes([text], PUNCTUATION_AND_SPACE)))


@dataclass(frozen=True)
class SparseWeights:
    bias: float
    buckets: np.ndarray
    values: np.ndarray

    def dense(self) -> np.ndarray:
        weights = np.zeros(N_BUCKETS)
        weights[self.buckets] = self.values
        return weights


def fit_ftrl(
    documents: list[tuple[np.ndarray, int]],
    passes: int = 3,
    rate: float = 3.0,
    l1: float = 2.0,
    l2: float = 0.01,
) -> SparseWeights:
    """Per-coordinate FTRL-proximal over the documents in the given order."""
    z, n = np.zeros(N_BUCKETS + 1), np.zeros(N_BUCKETS + 1)
    sparse = np.full(N_BUCKETS + 1, l1)
    sparse[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - sparse[at], 0)
        return -pull / ((1 + np.sqrt(n[at])) / rate + l2)

    for _ in range(passes):
        for buckets, label in documents:
            at = np.append(buckets, N_BUCKETS)
            now = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - label
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate * now
            n[at] += slope**2
    final = weights(slice(None))
    kept = np.flatnonzero(final[:-1])
    return SparseWeights(float(final[-1]), kept.astype(np.uint32), final[kept])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> SparseWeights:
    """Fit on a bounded sample of the labelled documents outside fold 0 of 5."""
    rows = training_rows(docs, labels, "toxic", lambda t: features(t).tobytes())
    return fit_ftrl([(np.frombuffer(f, dtype=np.uint32), y) for f, y in rows])


def toxicity_score(text: Column, model: SparseWeights) -> Column:
    """Toxicity (0 to 1) of each whole text; null and empty ones get the score of
    a text without known words."""

    def score(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = model.dense()
        for texts in series:
            sums = [weights[_buckets(w)].sum() for w in word_hashes(texts, PUNCTUATION_AND_SPACE)]
            total = np.clip(np.array(sums, dtype=float) + model.bias, -30, 30)
            yield pd.Series(1 / (1 + np.exp(-total)))

    return F.pandas_udf(score, "double")(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        is_fold(F.col("doc_id"), 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
