"""Near-duplicate documents: links between texts whose word shingles overlap.

Texts with equal shingle sets are one node. Nodes that could be similar are
brought together by bands of minimum hashes, whose number follows from the
similarity asked for: a pair at the threshold is missed with a probability under
one in a million. Among the nodes brought together, an R-tree over count vectors
does the search. A vector counts a node's shingles in hashed groups; summed
coordinate minima bound the overlap of two nodes, or of a node and a whole box
of the tree. Surviving pairs are verified on their exact sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.llm.components import connected_components
from voltaframe.llm.shingles import mix, shingle_sets
from voltaframe.sources.tables import read_table
from voltaframe.workspace import run_folder

N_GROUPS = 64
FAN_OUT = 16
_ROWS = 6
_MISSED = 1e-6
#: Shingles of a block of nodes: two blocks are searched by one task.
BLOCK_SHINGLES = 2_000_000


def n_bands(percent: int) -> int:
    """Bands of ``_ROWS`` minimum hashes that find a pair at the threshold almost surely."""
    return math.ceil(math.log(_MISSED) / math.log1p(-min((percent / 100) ** _ROWS, 1 - 1e-9)))


def band_keys(items: np.ndarray, bands: int) -> np.ndarray:
    """One key per band from the minimum hashes of a non-empty set."""
    factors = mix(np.arange(1, bands * _ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    low = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(items), 1024):
        part = items[at : at + 1024]
        low = np.minimum(low, ((part ^ (part >> np.uint64(29))) * factors[:, None]).min(axis=1))
    low = low.reshape(bands, _ROWS)
    key = np.arange(bands, dtype=np.uint64)
    for k in range(_ROWS):
        key = mix(key * np.uint64(31) + low[:, k])
    return key.view(np.int64)


class CountTree:
    """An R-tree over count vectors, each box keeping its largest coordinates."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray) -> None:
        self.levels = [(counts, sizes)]
        while len(self.levels[-1][0]) > FAN_OUT:
            top, small = self.levels[-1]
            cuts = np.arange(0, len(top), FAN_OUT)
            self.levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(small, cuts)))

    def near(self, count: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Positions of all points whose overlap bound allows the similarity."""
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            counts, sizes = self.levels[depth]
            bound = np.minimum(counts[at], count).sum(axis=1, dtype=np.int64)
            at = at[bound * (100 + percent) >= percent * (sizes[at] + size)]
            if depth:
                at = (at[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return at


def similar_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Verified links that join all similar sets given; pairs joined already are not repeated."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    counts = np.stack([np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=N_GROUPS) for s in sets]).astype(np.int32)
    order = np.lexsort((*counts.T[:4], sizes))
    tree = CountTree(counts[order], sizes[order])
    label, links = np.arange(len(sets)), []
    members = {i: [i] for i in range(len(sets))}
    for i in range(len(sets)):
        near = order[tree.near(counts[i], int(sizes[i]), percent)]
        near = near[(near < i) & (label[near] != label[i])]
        while len(near):
            j = int(near[0])
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            near = near[1:]
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                links.append((int(ids[i]), int(ids[j])))
                old, new = sorted((int(label[i]), int(label[j])), key=lambda k: len(members[k]))
                label[members[old]] = new
                members[new] += members.pop(old)
                near = near[label[near] != label[i]]
    return links


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two texts link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; a text with fewer words is one
    shingle. Null and wordless texts have no shingles and link with nothing.
    ``component_id`` is the smallest id reachable. Rows with a null id are kept
    and linked with nothing; repeated rows are kept.
    """
    spark, bands = docs.sparkSession, n_bands(percent)
    folder = run_folder(spark, "near-duplicates")

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for items in shingle_sets(frame["text"], width):
                high, low = mix(items).sum(dtype=np.uint64), mix(items ^ np.uint64(77)).sum(dtype=np.uint64)
                rows.append((len(items), int(high.view(np.int64)), int(low.view(np.int64))))
            made = pd.DataFrame(rows, columns=["n_shingles", "high", "low"])
            made.insert(0, "doc_id", frame["doc_id"].astype("Int64").to_numpy())
            yield made

    plain = docs.select("doc_id", "text")
    plain.mapInPandas(describe, "doc_id long, n_shingles long, high long, low long").write.parquet(f"{folder}/sets")
    described = spark.read.parquet(f"{folder}/sets")
    same = ["n_shingles", "high", "low"]
    linkable = described.where("n_shingles > 0 and doc_id is not null")
    nodes = linkable.groupBy(same).agg(F.min("doc_id").alias("node"))

    def sets_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 256):
                part = frame.iloc[at : at + 256]
                keys = [band_keys(s, bands) if len(s) else [] for s in shingle_sets(part["text"], width)]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "keys": keys})

    firsts = plain.join(nodes.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    keyed = firsts.mapInPandas(sets_of, "doc_id long, keys array<long>").select("doc_id", F.explode("keys").alias("key"))
    keyed.write.parquet(f"{folder}/keys")
    keyed = spark.read.parquet(f"{folder}/keys")
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    maybe = connected_components(keyed.join(shared, "key").select(F.col("doc_id").alias("a"), "b"))
    maybe = maybe.unionByName(maybe.select(F.col("component").alias("node"), "component").distinct())
    links = _verified(plain, described, maybe, width, percent)
    links.write.parquet(f"{folder}/links")

    joined = connected_components(
        spark.read.parquet(f"{folder}/links").unionByName(
            linkable.join(nodes, same).where("doc_id != node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
        )
    )
    found = described.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _verified(plain: DataFrame, described: DataFrame, maybe: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the nodes of each candidate component.

    A large component is dealt into blocks, and every two of its blocks meet in
    one task, so no task holds more than two blocks.
    """
    size = described.groupBy("doc_id").agg(F.max("n_shingles").alias("n"))
    sized = maybe.join(size.withColumnRenamed("doc_id", "node"), "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = maybe.join(blocks, "component").withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = placed.select("component", "node", "own", "blocks", other).where("blocks = 1 or own != other")
    met = met.select(
        F.col("node").alias("doc_id"), "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")
    )

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc_id", ignore_index=True)
        sets = list(shingle_sets(frame["text"], width))
        full = [i for i, s in enumerate(sets) if len(s)]
        ids = frame["doc_id"].to_numpy()[full]
        links = similar_links(ids, [sets[i] for i in full], percent) if len(full) > 1 else []
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return plain.join(met, "doc_id").groupBy("component", "x", "y").applyInPandas(search, "a long, b long")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4, percent=85)
