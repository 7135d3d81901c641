"""Probability of texts: a bitwise model that mixes several contexts, and word counts.

The model reads the bytes of a text in lower case, and an end mark, bit by bit. Each of
three contexts (the last three and five bytes, and the word so far) is hashed to a
slot that tells how often either bit followed in the corpus. Weights combine these votes.
The place of a bit in its byte selects the weights, and they are refined while a text is
read. Beside it stands the probability of the text's words by their counts alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.llm.labelled import is_fold
from voltaframe.sources.tables import read_table
from voltaframe.workspace import run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LOWERED = bytes.maketrans(UPPER.encode(), LOWER.encode())
#: A byte that UTF-8 never uses marks the start and the end of a text.
MARK = b"\xff"
PAST = 7
#: Contexts by the number of bytes they span; 0 is the word so far.
SPANS = (3, 5, 0)
#: Slots of each context's table. All tables together take 100 MB in every task.
SLOT_BITS = 19
#: Parts in which a context's slots are added up.
PARTS = 64
#: Bytes of texts that are read side by side, unless one text is longer.
READ_BYTES = 1_000_000
#: Bytes of each text that are read between two refinements of the weights.
STEP = 64
#: Start weight of each context, and how far errors move the weights. Chosen on a
#: seventh of the training documents, left out of the tables for that.
START_WEIGHTS = (0.4, 0.3, 0.35)
RATE = 0.005
#: Votes are logarithms of odds, stored in sixteenths.
SCALE = 16
#: Words whose counts every task holds; the others are joined.
FREQUENT_WORDS = 200_000


def _mix(x: np.ndarray, factor: int) -> np.ndarray:
    return (x ^ (x >> np.uint32(15))) * np.uint32(factor)


def context_cells(window: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every context, the cells of both halves of all bytes of ``window`` but the first ``PAST``.

    A slot has 16 cells, one for each half byte that may follow. The second half's slot
    depends on the first half too.
    """
    width, byte = window.shape[-1] - PAST, window[..., PAST:]
    past = [window[..., PAST - j : PAST - j + width].astype(np.uint32) for j in range(1, PAST + 1)]
    factors = np.random.default_rng(1).integers(1 << 20, 1 << 32, PAST, dtype=np.uint32) | np.uint32(1)
    sums, at = {}, np.zeros_like(past[0])
    for j in range(max(SPANS)):
        at = at + past[j] * factors[j]
        sums[j + 1] = at
    inside, word = np.ones(at.shape, dtype=bool), np.zeros_like(at)
    for j in range(PAST):
        inside = inside & (past[j] > 32) & (past[j] < 255)
        word += (past[j] + np.uint32(1)) * factors[j] * inside
    sums[0] = word
    high, shift = byte >> 4, np.uint32(32 - SLOT_BITS)
    for span in SPANS:
        first = _mix(sums[span], 0x9E3779B1)
        second = _mix(first + (high + np.uint32(1)) * np.uint32(0x85EBCA6B), 0xC2B2AE35)
        yield ((first >> shift).astype(np.int64) << 4) | high, ((second >> shift).astype(np.int64) << 4) | (byte & 15)


def context_counts(texts: DataFrame) -> DataFrame:
    """How often each cell of each context was met, over all rows of ``texts`` (text: binary)."""

    def count(chunk: list[bytes], times: np.ndarray) -> None:
        flat = np.frombuffer(b"".join(chunk) + MARK * PAST, dtype=np.uint8)
        real = (flat[PAST:] != 255) | (flat[PAST - 1 : -1] != 255)
        for k, halves in enumerate(context_cells(flat)):
            for cells in halves:
                np.add.at(times[k], cells[real], np.int32(1))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        times, chunk, size = np.zeros((len(SPANS), 16 << SLOT_BITS), dtype=np.int32), [], 0
        for frame in frames:
            for text in frame["text"]:
                chunk += [MARK * PAST, (text or b"").translate(_LOWERED)]
                size += len(chunk[-1])
                if size > READ_BYTES:
                    count(chunk, times)
                    chunk, size = [], 0
        count(chunk, times)
        for k, found in enumerate(times):
            for part, cells in enumerate(found.reshape(PARTS, -1)):
                met = np.flatnonzero(cells)
                steps = np.diff(met, prepend=0).astype("<i4")  # small numbers, which shuffle well packed
                yield pd.DataFrame({"context": [k], "part": [part], "steps": [steps.tobytes()], "times": [cells[met].tobytes()]})

    return texts.select("text").mapInPandas(run, "context int, part int, steps binary, times binary")


def slot_votes(counts: DataFrame) -> DataFrame:
    """For each part of a context's slots, 16 votes a slot: for each node of the tree of a
    half byte's bits, the logarithm of the odds that the next bit is 1.

    Each task adds up the counts as they come in, so its memory does not grow with the corpus.
    """

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for frame in frames:
            for k, part, steps, times in frame.itertuples(index=False):
                total = sums.setdefault((k, part), np.zeros((16 << SLOT_BITS) // PARTS))
                total[np.cumsum(np.frombuffer(steps, dtype="<i4"))] += np.frombuffer(times, dtype=np.int32)
        for (k, part), total in sums.items():
            votes = np.zeros((len(total) // 16, 16), dtype=np.int8)
            for level in range(4):
                sides = total.reshape(len(votes), 1 << level, 2, -1).sum(axis=3) + 0.4
                odds = np.log(sides[:, :, 1] / sides[:, :, 0])
                votes[:, 1 << level : 2 << level] = np.clip(np.rint(odds * SCALE), -127, 127)
            yield pd.DataFrame({"context": [k], "part": [part], "votes": [votes.tobytes()]})

    return counts.repartition("context", "part").mapInPandas(vote, "context int, part int, votes binary")


def vote_tables(votes: DataFrame) -> np.ndarray:
    """The votes of all slots, a few MB however large the corpus is."""
    tables = np.zeros((len(SPANS), PARTS, (1 << SLOT_BITS) // PARTS, 16), dtype=np.int8)
    for r in votes.toLocalIterator():
        tables[r["context"], r["part"]] = np.frombuffer(r["votes"], dtype=np.int8).reshape(-1, 16)
    return tables.reshape(len(SPANS), -1, 16)


def cell_votes(tables: np.ndarray) -> list[np.ndarray]:
    """Per context and cell the votes for the four bits that lead to it, as one number."""
    half, place = np.arange(16)[:, None], np.arange(4)
    node, sign = (1 << place) | (half >> (4 - place)), (2 * ((half >> (3 - place)) & 1) - 1).astype(np.int8)
    return [np.ascontiguousarray(t[:, node] * sign).view(np.int32).ravel() for t in tables]


def _read(windows: np.ndarray, start: np.ndarray, length: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Bits of texts that are read side by side, longest first."""
    per_place = np.tile(np.eye(8, dtype=np.float32), (STEP, 1))
    weights = [np.full((len(start), 8 * STEP), w / SCALE, dtype=np.float32) for w in START_WEIGHTS]
    bits = np.zeros(len(start))
    for done in range(0, int(length[0]), STEP):
        n = int(np.searchsorted(-length, -done))
        window = windows[start[:n] + done]
        real = np.repeat(done + np.arange(STEP) < length[:n, None], 8, axis=1)
        votes, total = [], np.zeros((n, 8 * STEP), dtype=np.float32)
        for k, (high, low) in enumerate(context_cells(window)):
            both = np.stack([tables[k].take(high), tables[k].take(low)], axis=2)
            votes.append(both.view(np.int8).reshape(n, -1).astype(np.float32))
            total += votes[k] * weights[k][:n]
        inverse = 1 + np.exp(-np.clip(total, -9, 9))  # one over the chance of the bit that came
        bits[:n] += (np.log2(inverse) * real).sum(axis=1, dtype=np.float64)
        error = (1 - 1 / inverse) * real
        for k, vote in enumerate(votes):
            weights[k][:n] += (error * vote) @ per_place * np.float32(RATE / SCALE**2) @ per_place.T
    return bits


def text_bits(texts: list[bytes], tables: list[np.ndarray]) -> np.ndarray:
    """Bits that each text and its end mark take under the model."""
    bits, order, at = np.zeros(len(texts)), sorted(range(len(texts)), key=lambda i: -len(texts[i])), 0
    while at < len(order):
        group, size = [], 0
        while at < len(order) and (not group or size + len(texts[order[at]]) <= READ_BYTES):
            group.append(order[at])
            size += len(texts[order[at]]) + PAST + STEP
            at += 1
        length = np.array([len(texts[i]) + 1 for i in group])
        start = np.concatenate([[0], np.cumsum(length[:-1] - 1 + PAST + STEP)])
        flat = np.frombuffer(b"".join(MARK * PAST + texts[i] + MARK * STEP for i in group), dtype=np.uint8)
        bits[group] = _read(np.lib.stride_tricks.sliding_window_view(flat, PAST + STEP), start, length, tables)
    return bits


def word_counts(docs: DataFrame) -> DataFrame:
    """Rows ``word, times`` of all words of ``docs`` in lower case."""
    words = F.explode(F.split(F.translate("text", UPPER, LOWER), r"[\x20\x09-\x0D]+")).alias("word")
    return docs.select(words).where("word != ''").groupBy("word").agg(F.count(F.lit(1)).alias("times"))


def frequent(counts: DataFrame, limit: int = FREQUENT_WORDS) -> tuple[DataFrame, DataFrame]:
    """``counts`` split by a count that at most ``limit`` words reach."""
    level = F.floor(F.log2("times") * 16).cast("int")
    above, least = 0, 0
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        above += r["count"]
        if above > limit:
            least = r["level"] + 1
            break
    return counts.where(level >= least), counts.where(level < least)


def word_score(text: bytes, held: dict[bytes, float]) -> tuple[int, int, float, list[bytes]]:
    """Words, those in ``held``, the sum of what it says of them, and the other words."""
    words = text.split()
    found = list(map(held.get, words))
    rare = [w for w, x in zip(words, found, strict=True) if x is None]
    return len(words), len(words) - len(rare), math.fsum(filter(None, found)), rare


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``n_tokens, n_known, train_tokens, base_score, score``
    and ``bits_per_byte``, learned from the texts of ``training``.

    Scores are base-10 logarithms of probabilities: ``score`` by the model, ``base_score``
    by word counts, one added to each. Tokens are the words and one end. A null text is
    empty: one end. Repeated rows are each scored. Without training rows all bits are
    equally likely.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "text-probability")
    votes = slot_votes(context_counts(training.select(F.col("text").cast("binary").alias("text"))))
    word_counts(training).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    many, few = frequent(counts)
    ends = training.count()
    distinct, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("times"), F.lit(0))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    held = {r["word"].encode(): math.log10(r["times"] + 1) for r in many.collect()}
    shared = spark.sparkContext.broadcast((vote_tables(votes), held))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compact, held = shared.value
        tables = cell_votes(compact)
        for frame in frames:
            texts = [(t or b"").translate(_LOWERED) for t in frame["text"]]
            made = frame.drop(columns="text")
            by_words = pd.DataFrame([word_score(t, held) for t in texts], columns=["n_tokens", "n_known", "known", "rare"])
            made[by_words.columns] = by_words
            made["n_tokens"], made["n_known"] = made["n_tokens"] + 1, made["n_known"] + (ends > 0)
            made["known"] += math.log10(ends + 1)
            made["bits"], made["bytes"] = text_bits(texts, tables), [len(t) + 1 for t in texts]
            yield made

    # The id travels as text: pandas would turn numbers with nulls among them into floats.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), F.col("text").cast("binary"))
    schema = "row long, doc_id string, n_tokens long, n_known long, known double, rare array<binary>, bits double, bytes long"
    rows.mapInPandas(score, schema).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("n"))
    found = rare.withColumn("word", F.col("word").cast("string")).join(few, "word")
    found = found.groupBy("row").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.log10(F.col("times") + 1)).alias("more"))
    base = F.col("known") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + distinct + 1)
    return scored.join(found, "row", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("n", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (-F.col("bits") * math.log10(2)).alias("score"),
        (F.col("bits") / F.col("bytes")).alias("bits_per_byte"),
    )


def document_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, scored by a model of those whose id is not in fold 2 of 7."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_fold(F.col("doc_id"), 7, 2)
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)

