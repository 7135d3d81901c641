"""Manifest, ranked search, text probabilities and token ids against plain versions.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from voltaframe.llm import lexical, manifest, packing, text_probability

ODD_TEXTS = [None, "", " \n", "...", "Ünï ÇA", "a\x00b", "tie tie", "tie tie", "long " * 30_000]
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def prose(n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdE", k=draw.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    texts = ODD_TEXTS + [prose(5 + i % 40, i) + ("\nend" if i % 3 else "") for i in range(1800)]
    return [(i, t, ["b", None, "", "é"][min(i % 17, 3)]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    ways, under, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], list(nodes)
    while len(level) > 1:
        runs = [range(a, min(a + 3, len(level))) for a in range(0, len(level), 3)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    ways[i].append(("".join(level[x] for x in run if x < k), "".join(level[x] for x in run if x > k)))
        level, under = [digest(*(level[x] for x in run)) for run in runs], [[i for x in run for i in under[x]] for run in runs]
    return level[0], ways


def test_manifest_equals_a_tree_built_in_one_list(docs, rows):
    leaves = docs.select("doc_id", "source", manifest.row_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    proven = manifest.with_proofs(leaves, "source", "doc_id").withColumn("folded", manifest.fold(F.col("leaf"), F.col("steps")))
    got = {r["doc_id"]: r for r in proven.collect()}
    text = {i: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, t))) for i, t, _ in rows}
    groups = [[i for i, _, s in rows if s == name] for name in (None, "", "b", "é")]
    trees = [tree([text[i] for i in ids]) for ids in groups]
    root, above = tree([t[0] for t in trees])
    assert len(got) == len(rows)
    for ids, (subroot, ways), last in zip(groups, trees, above, strict=True):
        for i, way in zip(ids, ways, strict=True):
            assert [tuple(s) for s in got[i]["steps"]] == way + last
            assert (got[i]["leaf"], got[i]["subroot"], got[i]["root"], got[i]["folded"]) == (text[i], subroot, root, root)


def test_manifest_of_no_rows_and_of_repeated_rows(spark):
    schema = "leaf string, source string, doc_id long"
    assert manifest.with_proofs(spark.createDataFrame([], schema), "source", "doc_id").count() == 0
    same = spark.createDataFrame([("x", None, None), ("x", None, None)], schema)
    assert {r["root"] for r in manifest.with_proofs(same, "source", "doc_id").collect()} == {digest("x", "x")}


def test_search_equals_scoring_every_document(spark, docs, rows):
    items = [(1, prose(12, 7)), (1, "tie"), (2, None), (3, "é?!"), (None, "ünï ça LONG long")]
    got = lexical.search_documents(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=20)
    words = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = {i: Counter(words.findall((t or "").translate(LOWER))) for i, t, _ in rows}
    n, total = sum(1 for c in held.values() if c), sum(c.total() for c in held.values())
    df, expected = Counter(w for c in held.values() for w in c), []
    for item, text in items:
        scores = []
        for i, c in held.items():
            m, score = 25 + 75 * c.total() * n // total, 0
            for w in words.findall((text or "").translate(LOWER)):
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
            scores.append((-score, i))
        expected += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:10]) if s]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_products_too_large_for_float64_stay_exact():
    weight = lexical.EXACT * 2 + 1
    tile = lexical.make_tiles([Counter({0: weight, 1: 3}), Counter({1: 1})], [1, 1])[0]
    row, word, impact = map(lexical.np.array, ([0, 0], [0, 1], [999_999, 999_983]))
    [(_, scores)] = lexical.tile_scores(tile, 2, 1, row, word, impact)
    assert scores.tolist() == [[weight * 999_999 + 3 * 999_983, 999_983]]


def test_text_probability_counts_words_and_learns(docs, rows):
    found = text_probability.score_texts(docs, docs.where("doc_id % 5 != 0")).collect()
    got = {r["doc_id"]: r for r in found}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None] for i, t, _ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in ws)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(ws), sum(1 for w in ws if counts[w]))
        assert got[i]["score"] < 0 and got[i]["train_tokens"] == counts.total()
    held_out = [r["bits_per_byte"] for i, r in got.items() if i % 5 == 0 and i > len(ODD_TEXTS)]
    assert sum(held_out) / len(held_out) < 3.2


def test_words_beyond_the_frequent_ones_are_joined(docs, monkeypatch):
    whole = {r["doc_id"]: r for r in text_probability.score_texts(docs, docs).collect()}
    few, rare = text_probability.frequent(text_probability.word_counts(docs), 10)
    assert 0 < few.count() <= 10 and rare.count() > 0
    monkeypatch.setattr(text_probability.frequent, "__defaults__", (10,))
    for r in text_probability.score_texts(docs, docs).collect():
        assert r["base_score"] == pytest.approx(whole[r["doc_id"]]["base_score"]) and r["n_known"] == whole[r["doc_id"]]["n_known"]


def test_chances_of_all_next_bytes_add_up_to_one():
    tables = text_probability.np.random.default_rng(3).integers(-99, 99, (len(text_probability.SPANS), 1 << text_probability.SLOT_BITS, 16)).astype("int8")
    votes = text_probability.cell_votes(tables)
    one, after = b"The same start ", []
    for b in range(256):
        window = text_probability.np.frombuffer(one[-7:] + bytes([b]), dtype="uint8")[None]
        total = 0
        for k, (high, low) in enumerate(text_probability.context_cells(window)):
            both = text_probability.np.stack([votes[k].take(high), votes[k].take(low)], axis=2).view("int8")
            total = total + both.reshape(-1) * text_probability.START_WEIGHTS[k] / text_probability.SCALE
        after.append((1 / (1 + text_probability.np.exp(-total))).prod())
    assert sum(after) == pytest.approx(1)


def test_remembered_words_give_the_tokenizers_ids(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(5)
    texts = ["".join(draw.choices(["ab", "C", " ", "  ", "\n", "\t", "é", " ", "1", ".", "'s"], k=60)) for _ in range(2000)]
    texts += [t or "" for t in ODD_TEXTS]
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 500)
    memory = packing.WordMemory(path)
    plain = packing._tokenizer(path)
    for at in range(0, len(texts), 50):
        part = texts[at : at + 50]
        for text, ids in zip(part, memory.encode(part), strict=True):
            assert packing.np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_new_words_are_encoded_together():
    path = packing.default_tokenizer()
    memory, plain, calls = packing.WordMemory(path), packing._tokenizer(path), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return plain.encode_batch_fast(texts, **options)

    memory.tokenizer = Counting()
    # Made up for this test: many words, and white space of all kinds between them.
    texts = [" ".join(f"w{i}x{k}é," for k in range(200)) for i in range(5)]
    texts += ["", " ", "a  b \n c\n", " first", "last ", "tab\t x", "\u3000 wide \u3000", "one </s> two"]
    for text, ids in zip(texts, memory.encode(texts), strict=True):
        assert packing.np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert sum(calls) < 2 * len(texts)


def test_exchanges_reach_every_piece_of_a_sequence():
    # One sequence of many short pieces: only the last two, exchanged for one, fill the other.
    lengths = packing.np.array([1] * 45 + [30, 31] + [60, 39])
    place = packing.np.array([0] * 47 + [1, 1])
    filled = packing.np.bincount(packing.improve(lengths, place, 106), weights=lengths)
    assert sorted(filled.tolist())[-1] == 106
