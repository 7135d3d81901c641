"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. For each position of the codewords a
binary classifier over letter trigrams tells the two groups of languages apart;
the language whose codeword agrees best with all of them is chosen, positions
that separate well counting more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.llm.labelled import fold, is_fold
from voltaframe.sources.tables import read_table

UNDETERMINED = "und"
N_BINS = 1 << 14
#: A text whose best two languages are closer than this in probability is ambiguous.
AMBIGUOUS_GAP = 0.1

_KEEP = np.full(256, 32, dtype=np.uint32)
_KEEP[97:123] = np.arange(97, 123)
_KEEP[128:] = np.arange(128, 256)


def trigram_bins(text: str) -> np.ndarray:
    """Hashed bin of every run of three bytes, lower-cased, all but letters as spaces."""
    data = _KEEP[np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    code = code[code != 0x202020]
    return (code * np.uint32(2654435761)) >> np.uint32(18)


def codewords(n_languages: int) -> np.ndarray:
    """One row of +1 and -1 per language: all distinct splits for up to six
    languages, else seeded random splits."""
    if n_languages <= 6:
        rest = [c for c in product((1, -1), repeat=max(n_languages - 1, 0)) if -1 in c]
        return np.array([(1, *c) for c in rest] or [(1,) * n_languages]).T
    draws = np.random.default_rng(7).choice((-1, 1), size=(n_languages, 8 * int(np.ceil(np.log2(n_languages)))))
    return draws[:, np.abs(draws.sum(axis=0)) < n_languages]


@dataclass(frozen=True)
class LanguageCodes:
    languages: list[str]
    words: np.ndarray
    weights: np.ndarray
    importance: np.ndarray

    def probabilities(self, text: str) -> np.ndarray:
        """Probability of each language by loss-weighted decoding."""
        bins = trigram_bins(text)
        margin = self.weights[bins].sum(axis=0) / np.sqrt(max(len(bins), 1))
        loss = np.logaddexp(0, -self.words * margin) @ self.importance
        near = np.exp(loss.min() - loss)
        return near / near.sum()


def learn_languages(docs: DataFrame) -> LanguageCodes:
    """Trigram counts of all rows with a language, turned into one log-odds
    classifier per codeword position. The result is bounded by the number of
    languages times ``N_BINS``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"], strict=True):
                total = totals.setdefault(lang, np.zeros(N_BINS, dtype=np.int64))
                total += np.bincount(trigram_bins(text), minlength=N_BINS)
        for lang, total in totals.items():
            bins = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bin": bins, "n": total[bins]})

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = known.mapInPandas(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    seen = np.full((len(languages), N_BINS), 0.5)
    seen[np.searchsorted(languages, table["lang"].to_numpy(dtype=str)) if languages else [], table["bin"]] += table["n"]
    share = seen / seen.sum(axis=1, keepdims=True)
    words = codewords(len(languages))
    if len(languages) < 2:
        return LanguageCodes(languages, words, np.zeros((N_BINS, words.shape[-1])), np.ones(words.shape[-1]))
    ours = ((words == 1).T @ share) / (words == 1).sum(axis=0)[:, None]
    others = ((words == -1).T @ share) / (words == -1).sum(axis=0)[:, None]
    odds = np.log(ours / others)
    apart = ((ours - others) * odds).sum(axis=1)
    return LanguageCodes(languages, words, odds.T.copy(), apart / apart.mean())


def language_of(text: Column, model: LanguageCodes) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``ambiguous`` for each whole text.

    A null text, a text without any letter, or a model that has seen no language
    gives ``und`` with score 0.
    """

    def identify(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            rows = []
            for text in texts:
                if not text or not model.languages or not any(map(str.isalpha, text)):
                    rows.append((UNDETERMINED, 0.0, False))
                    continue
                chance = model.probabilities(text)
                best = int(np.argmax(chance))
                second = np.delete(chance, best).max(initial=0.0)
                rows.append((model.languages[best], float(chance[best]), bool(chance[best] - second < AMBIGUOUS_GAP)))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])

    kind = "lang_pred string, score double, ambiguous boolean"
    return F.pandas_udf(identify, kind)(text)


def training_part(docs: DataFrame) -> DataFrame:
    """Rows outside fold 1 of 3, which is held out."""
    return docs.where(fold(F.col("doc_id"), 3) != 1)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score, ambiguous."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(training_part(docs))
    found = docs.select("doc_id", language_of(F.col("text"), model).alias("language"))
    return found.select("doc_id", is_fold(F.col("doc_id"), 3, 1).alias("held_out"), "language.*")
