"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence is the look of the line and of the
lines beside it; neighbouring lines tend to share a label. Forward-backward
gives each line's probability of being good, and the mean of these, weighted by
line length, is the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.llm.labelled import is_fold, training_rows
from voltaframe.llm.shingles import word_hashes
from voltaframe.sources.tables import read_table

#: A document scoring at least this is kept.
KEEP_SCORE = 0.3

#: Lines of one document that the field is fitted on, at most.
TRAINING_LINES = 200

_KINDS = 7
_KIND = np.full(256, 6, dtype=np.int64)  # 6: bytes of characters beyond ASCII
_KIND[:128] = 4  # 4: other punctuation
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[65:91], _KIND[97:123], _KIND[48:58] = 1, 2, 3
_KIND[[ord(c) for c in "!#$%&*|<>{}=~^_\\"]] = 5
_LOOKS = 11
N_FEATURES = 3 * _LOOKS + 1


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(features of every line, length of every line in bytes plus one).

    A null text is read as empty, which is one empty line.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass") + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    n = len(ends)
    line = np.repeat(np.arange(n), np.diff(ends, prepend=-1))
    kinds = np.bincount(line * _KINDS + _KIND[data], minlength=n * _KINDS).reshape(n, _KINDS)
    size = np.maximum(kinds[:, 1:].sum(axis=1), 1)

    space = _KIND[data] == 0
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    words = next(word_hashes([text]))
    of = line[starts]
    n_words = np.maximum(np.bincount(of, minlength=n), 1)
    same = np.concatenate(([False], words[1:] == words[:-1]))[: len(words)]
    _, first, back = np.unique(words, return_index=True, return_inverse=True)
    seen = first[back] < np.arange(len(words))
    distinct = len(first) / max(len(words), 1)

    look = np.empty((n, _LOOKS))
    look[:, 0] = kinds[:, 1] / size
    look[:, 1] = kinds[:, 3] / size
    look[:, 2] = kinds[:, 4] / size
    look[:, 3] = kinds[:, 5] / size
    look[:, 4] = np.minimum(kinds[:, 5] / n_words, 3)
    look[:, 5] = np.bincount(of, weights=same, minlength=n) / n_words
    look[:, 6] = np.bincount(of, weights=seen, minlength=n) / n_words
    look[:, 7] = np.log1p(size) / 8
    look[:, 8] = np.minimum(size / n_words / 10, 3)
    look[:, 9] = 1 - distinct
    look[:, 10] = np.log1p(len(words)) / 8
    features = np.zeros((n, N_FEATURES))
    features[:, :_LOOKS] = look
    features[1:, _LOOKS : 2 * _LOOKS] = look[:-1]
    features[:-1, 2 * _LOOKS : 3 * _LOOKS] = look[1:]
    features[:, -1] = 1
    return features, np.diff(ends, prepend=-1)


@dataclass(frozen=True)
class LineField:
    """Weights of the field: evidence for a good line, and for equal neighbours."""

    weights: np.ndarray
    agreement: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and that it agrees with the line before.

        ``features`` stacks the lines of all documents; ``lengths`` are their
        line counts. All documents advance together, longest first, so a step
        touches only those that still have lines.
        """
        evidence = np.clip(features @ self.weights, -30, 30)
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        sizes = lengths[order]
        good = 1 / (1 + np.exp(-evidence))
        local = np.stack([1 - good, good], axis=1)
        stay = np.exp(self.agreement) / (1 + np.exp(self.agreement))
        step = np.array([[stay, 1 - stay], [1 - stay, stay]])
        active = [int(k) for k in np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")]
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[starts] = local[starts]
        for t in range(1, sizes[0]):
            at = starts[: active[t]] + t
            now = (ahead[at - 1] @ step) * local[at]
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(sizes[0] - 1, 0, -1):
            at = starts[: active[t]] + t
            now = (behind[at] * local[at]) @ step
            behind[at - 1] = now / now.sum(axis=1, keepdims=True)
        both = ahead * behind
        both /= both.sum(axis=1, keepdims=True)
        before = np.roll(ahead, 1, axis=0)
        after = behind * local
        agree = stay * (before * after).sum(axis=1)
        agree /= agree + (1 - stay) * (before * after[:, ::-1]).sum(axis=1)
        agree[starts] = 0
        return both[:, 1], agree


def fit_line_field(documents: list[tuple[np.ndarray, int]], steps: int = 250, penalty: float = 1e-3) -> LineField:
    """Maximum likelihood by gradient ascent; a document's lines carry its label.

    Without examples of both labels every line is as likely good as bad.
    """
    weights, agreement = np.zeros(N_FEATURES), 0.0
    if len({label for _, label in documents}) < 2:
        return LineField(weights, agreement)
    features = np.concatenate([f for f, _ in documents])
    lengths = np.array([len(f) for f, _ in documents])
    label = np.repeat([y for _, y in documents], lengths)
    share = np.repeat(1 / lengths, lengths) / len(documents)
    pairs = np.ones(len(label))
    pairs[np.cumsum(lengths) - lengths] = 0
    first, second = np.zeros(N_FEATURES + 1), np.zeros(N_FEATURES + 1)
    for k in range(1, steps + 1):
        good, agree = LineField(weights, agreement).marginals(features, lengths)
        slope = np.append(((label - good) * share) @ features, ((pairs - agree) * share).sum())
        slope -= penalty * np.append(weights, agreement)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = 0.15 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-9)
        weights, agreement = weights + move[:-1], agreement + move[-1]
    return LineField(weights, float(agreement))


def learn_quality(docs: DataFrame, labels: DataFrame, max_lines: int = TRAINING_LINES) -> LineField:
    """Fit the field on a bounded sample of the labelled documents outside fold 0 of 5.

    A document with more than ``max_lines`` lines teaches by that many from its
    middle, so that long ones do not fill the memory that the fit runs in.
    """

    def taught(text: str | None) -> bytes:
        features = line_features(text)[0].astype(np.float32)
        start = max(0, len(features) - max_lines) // 2
        return features[start : start + max_lines].tobytes()

    rows = training_rows(docs, labels, "quality", taught)
    return fit_line_field([(np.frombuffer(f, dtype=np.float32).reshape(-1, N_FEATURES), y) for f, y in rows])


def quality_score(text: Column, field: LineField) -> Column:
    """Quality (0 to 1) of each whole text; null and empty ones are scored as one empty line."""

    def score(texts: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(texts), 64):
            lines = [line_features(t) for t in texts.iloc[at : at + 64]]
            lengths = np.array([len(f) for f, _ in lines])
            good, _ = field.marginals(np.concatenate([f for f, _ in lines]), lengths)
            size = np.concatenate([s for _, s in lines]).astype(float)
            cuts = np.cumsum(lengths) - lengths
            found.append(np.add.reduceat(good * size, cuts) / np.add.reduceat(size, cuts))
        return pd.Series(np.clip(np.concatenate(found), 0, 1) if found else [], dtype="float64")

    def batches(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from map(score, series)

    return F.pandas_udf(batches, "double")(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    field = learn_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality_score(F.col("text"), field).alias("score"))
    return scored.select(
        "doc_id",
        is_fold(F.col("doc_id"), 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
