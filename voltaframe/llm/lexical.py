"""Ranked word search: the best documents for every item, by dense tile products.

Items are taken in blocks whose vocabulary fits every task. Documents become
short vectors of the words that some item of the block holds. A tile of documents
times a tile of items is then one matrix product. All values are whole numbers,
and a product is summed only over as many words as stay exact in float64.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.operators.ranking import top_k_per_group
from voltaframe.sources.tables import read_table
from voltaframe.workspace import run_folder

#: Bytes of item text whose words are looked up in one pass over the documents.
BLOCK_BYTES = 16_000_000
#: Cells of the dense matrices of a tile, of documents as of items.
TILE_CELLS = 4_000_000
#: One word of a document adds less than this to a score, per unit of weight.
TOP_IMPACT = 1_000_000
EXACT = 2**53 // TOP_IMPACT
LAST_ID = 2**63 - 1

# ASCII letters and digits (letters in lower case) and all bytes of other
# characters belong to words; the remaining ASCII characters separate them.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


@dataclass
class Tile:
    """Some items: ``words`` are the block's numbers of their words; weight ``weights[k]``
    belongs to row ``rows[k]`` of ``words`` and to item ``first + items[k]``."""

    first: int
    n_items: int
    words: np.ndarray
    rows: np.ndarray
    items: np.ndarray
    weights: np.ndarray

    def parts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and dense weights whose products with any document stay below 2**53 in sum."""
        rest = np.zeros((len(self.words), self.n_items), dtype=np.int64)
        rest[self.rows, self.items] = self.weights
        while rest.any():
            part = np.minimum(rest, EXACT // 2)
            group = np.cumsum(part.max(axis=1)) // (EXACT // 2)
            for g in np.unique(group):
                rows = np.flatnonzero(group == g)
                yield rows, part[rows].astype(np.float64)
            rest -= part


def document_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: its number of words, and word number and count of those in ``vocabulary``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = known.value.get
        for frame in frames:
            rows = []
            for text in frame["text"]:
                found = terms(text)
                held = Counter(map(find, found))
                held.pop(None, None)
                rows.append((len(found), list(held), list(held.values())))
            made = pd.DataFrame(rows, columns=["n_terms", "words", "counts"])
            made.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield made

    rows = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInPandas(count, "doc_id long, n_terms long, words array<int>, counts array<long>")


def make_tiles(held: list[Counter], weight: np.ndarray) -> list[Tile]:
    """``held``: the word numbers of each item with their counts. Tiles take items in
    order until words times items pass ``TILE_CELLS``."""
    tiles, first = [], 0
    while first < len(held):
        row: dict[int, int] = {}
        last = first
        while last < len(held) and (last == first or len(row) * (last - first + 1) <= TILE_CELLS):
            for w in held[last]:
                row.setdefault(w, len(row))
            last += 1
        cells = [(row[w], i, times * int(weight[w])) for i, item in enumerate(held[first:last]) for w, times in item.items()]
        rows, items, weights = np.array(cells, dtype=np.int64).reshape(-1, 3).T
        tiles.append(Tile(first, last - first, np.array(list(row), dtype=np.int64), rows, items, weights))
        first = last
    return tiles


def keep_best(best: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray, top: int):
    """The ``top`` highest scores above 0 with their ids, equal ones by smaller id."""
    at = np.flatnonzero(scores >= (best[0][-1] if len(best[0]) == top else 1))
    if not len(at):
        return best
    scores, ids = np.concatenate([best[0], scores[at]]), np.concatenate([best[1], ids[at]])
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def tile_scores(tile: Tile, n_words: int, n_docs: int, row: np.ndarray, word: np.ndarray, impact: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(first document, scores) of one slice of documents after another."""
    place = np.full(n_words, -1)
    place[tile.words] = np.arange(len(tile.words))
    held = place[word] >= 0
    row, column, impact = row[held], place[word[held]], impact[held]
    parts, step = list(tile.parts()), max(1, TILE_CELLS // max(1, len(tile.words)))
    for at in range(0, n_docs, step):
        low, high = np.searchsorted(row, [at, at + step])
        dense = np.zeros((min(step, n_docs - at), len(tile.words)))
        dense[row[low:high] - at, column[low:high]] = impact[low:high]
        scores = np.zeros((len(dense), tile.n_items), dtype=np.int64)
        for rows, weights in parts:
            scores += ((dense if len(rows) == len(tile.words) else dense[:, rows]) @ weights).astype(np.int64)
        yield at, scores


def best_of_partition(vectors: DataFrame, tiles: list[Tile], n_words: int, n_docs: int, n_all: int, top: int) -> DataFrame:
    """The best documents of every item within each partition of the vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast(tiles)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, tuple] = {}
        none = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for frame in frames:
            if frame.empty:
                continue
            ids = frame["doc_id"].to_numpy()
            length = np.array([25 + 75 * int(n) * n_docs // n_all for n in frame["n_terms"]], dtype=np.int64)
            row = np.repeat(np.arange(len(frame)), frame["words"].map(len))
            word, count = np.concatenate(list(frame["words"])), np.concatenate(list(frame["counts"]))
            impact = (1_000_000_000 * count) // (1000 * count + 8 * length[row])
            for tile in shared.value:
                for at, scores in tile_scores(tile, n_words, len(frame), row, word, impact):
                    for k in np.flatnonzero(scores.any(axis=0)).tolist():
                        item = tile.first + k
                        best[item] = keep_best(best.get(item, none), scores[:, k], ids[at : at + len(scores)], top)
        for item, (scores, ids) in best.items():
            yield pd.DataFrame({"item": item, "doc_id": ids, "score": scores})

    return vectors.where(F.size("words") > 0).mapInPandas(search, "item int, doc_id long, score long")


def _search_block(docs: DataFrame, items: list, top: int) -> DataFrame:
    spark = docs.sparkSession
    found = [terms((r["text"] or "").encode()) for r in items]
    vocabulary = {w: k for k, w in enumerate(sorted({w for item in found for w in item}))}
    folder = run_folder(spark, "word-vectors")
    document_vectors(docs, vocabulary).write.parquet(folder)
    vectors = spark.read.parquet(folder)
    n_docs, n_all = vectors.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weight = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n_docs + 2)), dtype=np.int64)
    for r in vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        weight[r["word"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))
    tiles = make_tiles([Counter(vocabulary[w] for w in item) for item in found], weight)
    best = best_of_partition(vectors, tiles, len(vocabulary), n_docs, max(n_all, 1), top)
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    ranked = top_k_per_group(best, ["item"], order, top, spread="doc_id", salts=8)
    names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(items)], "item int, item_id long")
    doc_id = F.when(F.col("doc_id") != LAST_ID, F.col("doc_id")).alias("doc_id")
    return ranked.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), doc_id, "score")


def search_documents(docs: DataFrame, items: DataFrame, top: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Rare words weigh more, repeats of a word add less and less, and long documents
    count less. Equal scores go by smaller id, null ids last. Null and empty texts
    match nothing. Repeated items are each searched, repeated documents each ranked.
    Every block of items reads the documents once more.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    results = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        results.append(_search_block(docs, block.select("item_id", "text").collect(), top))
    out = results[0]
    for other in results[1:]:
        out = out.unionByName(other)
    return out


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
