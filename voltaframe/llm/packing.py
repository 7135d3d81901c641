"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut only when longer than a sequence. The pieces are dealt into
groups that fit one task, placed best-fit in falling length, and then improved by
local search: moving a piece, or exchanging one or two for one, between sequences
with room, whenever that raises the sum of squared fills. Sequences run empty.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.sources.tables import read_table
from voltaframe.workspace import run_folder

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Pieces packed together by one task, on average.
GROUP_PIECES = 20_000

#: Words whose token ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
# The tokenizer starts a new token at a single blank between two other characters.
_BREAK = re.compile(r"(?<=\S)(?= \S)")
# A blank at the end or beside other white space, where no token needs to start.
_LOOSE_BLANK = re.compile(r" (?:(?=\s|\Z)|(?<=\s ))")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _words(text: str) -> list[str]:
    """What ``text`` begins with, then its words, each without the blank before it."""
    if _LOOSE_BLANK.search(text):
        first, *others = _BREAK.split(text)
        return [first, *(w[1:] for w in others)]
    return text.split(" ")


class WordMemory:
    """Token ids of texts, put together from those of their words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = _tokenizer(path), {}
        vocabulary = self.tokenizer.get_vocab()
        # In a byte-level vocabulary each character of a token stands for one byte.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():
            self.token_bytes[number] = len(token)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        words = [_words(t) for t in texts]
        firsts = self._one_by_one([ws.pop(0) for ws in words])
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = set().union(*words).difference(self.known)
        last = [w for w in new if w[-1].isspace()]
        self.known.update(zip(last, self._one_by_one([f" {w}" for w in last]), strict=True))
        inner = list(new.difference(last))
        self.known.update(zip(inner, self._together([f" {w}" for w in inner]), strict=True))
        return [first + b"".join(map(self.known.__getitem__, ws)) for first, ws in zip(firsts, words, strict=True)]

    def _one_by_one(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(f.ids, dtype="<u4").tobytes() for f in found]

    def _together(self, words: list[str]) -> list[bytes]:
        """Encode words as one text, which is faster, and cut its ids where the words end."""
        if not words:
            return []
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        reached = np.cumsum(self.token_bytes[ids])
        wanted = np.cumsum([len(w.encode()) for w in words])
        ends = np.searchsorted(reached, wanted)
        if not len(ids) or reached[-1] != wanted[-1] or (reached[ends] != wanted).any():
            return self._one_by_one(words)
        data, cuts = ids.tobytes(), [0, *((ends + 1) * 4).tolist()]
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _memory(path: str) -> WordMemory:
    """One memory for all tasks that a worker runs."""
    return WordMemory(path)


def cut(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; the first takes the remainder."""
    first = n_tokens % size or size
    return [(0, min(first, n_tokens))] + [(at, size) for at in range(first, n_tokens, size)]


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """One row per piece of every document (a null text is empty: one token, the
    end mark). ``with_ids`` adds the token ids themselves as ``ids``."""

    def tokenize(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory, end = _memory(tokenizer_file), np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for frame in frames:
            for at in range(0, len(frame), 256):
                part, rows = frame.iloc[at : at + 256], []
                encoded = memory.encode([t or "" for t in part["text"]])
                for doc_id, found in zip(part["doc_id"], encoded, strict=True):
                    ids = np.frombuffer(found + end, dtype="<u4")
                    for k, (start, length) in enumerate(cut(len(ids), size)):
                        own = ids[start : start + length]
                        rows.append((doc_id, k, start, length, zlib.crc32(own), *([own.astype("int32")] if with_ids else [])))
                made = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])])
                made["doc_id"] = made["doc_id"].astype("Int64")
                yield made

    return docs.select("doc_id", "text").mapInPandas(tokenize, PIECES + (", ids array<int>" if with_ids else ""))


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """Sequence number of every piece: longest first, each where the least room stays."""
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, n, place = 0, 0, np.empty(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at, n = size, n, n + 1
        place[i] = at
        by_room[room - need].append(at)
        rooms |= 1 << (room - need)
    return place


def improve(lengths: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Local search over the sequences with room, emptiest first.

    Each step hands more tokens to a fuller sequence than it takes back, so the
    sum of squared fills rises with every step and the search ends.
    """
    place = place.copy()
    fill = np.bincount(place, weights=lengths).astype(np.int64)
    loose = np.flatnonzero(fill[place] < size)
    length = lengths[loose]

    def gifts(low: int) -> list[tuple[int, tuple]]:
        """One piece of each length of a sequence, and two of each pair of lengths."""
        own = np.flatnonzero(place[loose] == low)
        by_length: dict[int, list] = {}
        for a in own.tolist():
            by_length.setdefault(int(length[a]), []).append(a)
        firsts = [same[0] for same in by_length.values()]
        pairs = [*combinations(firsts, 2), *(same[:2] for same in by_length.values() if len(same) > 1)]
        return [(int(length[a]), (a,)) for a in firsts] + [(int(length[a] + length[b]), (a, b)) for a, b in pairs]

    changed = True
    while changed:
        changed = False
        for low in np.argsort(fill, kind="stable").tolist():
            while 0 < fill[low] < size:
                open_ones = np.unique(place[loose])
                if size * len(open_ones) - fill[open_ones].sum() < fill[low]:
                    return place
                to = place[loose]
                room = np.where((to != low) & (fill[to] >= fill[low]), size - fill[to], 0)
                best, step = 0, None
                for total, given in gifts(low):
                    move = np.where(total <= room, total, 0)
                    swap = total - length
                    gain = np.maximum(move, np.where((swap > 0) & (swap <= room), swap, 0))
                    k = int(np.argmax(gain))
                    if gain[k] > best:
                        best, step = int(gain[k]), (given, k, move[k] == gain[k])
                if step is None:
                    break
                given, k, only_move = step
                target = to[k]
                place[loose[list(given)]] = target
                if not only_move:
                    place[loose[k]] = low
                fill[target] += best
                fill[low] -= best
                changed = True
    return place


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies.

    Repeated pieces are each placed. ``pieces`` is read twice, so it should be a
    stored table. An empty table gives an empty result.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    keys = [F.col(c) for c in ("doc_id", "piece", "ids_crc32")]
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(*keys), F.lit(groups)))

    def place(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = frame["length"].to_numpy()
        at = improve(lengths, best_fit(lengths, size), size)
        frame["sequence_id"] = at * groups + key[0]
        frame["offset"] = frame.groupby("sequence_id")["length"].cumsum() - frame["length"]
        return frame.drop(columns="group")

    return dealt.groupBy("group").applyInPandas(place, PIECES + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise, cut and pack every document of ``docs`` (doc_id, text)."""
    spark = docs.sparkSession
    folder = run_folder(spark, "token-pieces")
    token_pieces(docs, tokenizer_file, size).write.parquet(folder)
    return pack(spark.read.parquet(folder), size)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
