"""Corpus operators against brute force, exact round trips and planted cases.

All texts, labels and addresses here are made up for the tests.
"""

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaframe.llm import decontamination, html_text, jaccard, language, licences, neighbours, packing, quality, toxicity, urls
from voltaframe.llm.components import connected_components

ODD_TEXTS = [None, "", " ", "\n\n", "...", "word", "a\x00b", "long " * 50_000]
DOCS = "doc_id long, text string"


def words(n, seed, letters="abcdefgh"):
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(3, 8))) for _ in range(n)]


def held_out(i):
    return zlib.crc32(str(i).encode()) % 5 == 0


def test_quality_separates_held_out_documents_and_scores_odd_texts(spark):
    rows = []
    for i in range(300):
        text = words(60, i)
        lines = [" ".join(text[k : k + 12]) for k in range(0, 60, 12)]
        rows.append((i, "\n".join(x.upper() + " $$$ !!" if i % 2 else x for x in lines)))
    docs = spark.createDataFrame(rows, DOCS)
    field = quality.learn_quality(docs, spark.createDataFrame([(i, (i + 1) % 2) for i in range(300)], "doc_id long, quality int"))
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), field).alias("s")).collect()
    assert all((r.s >= 0.3) == (r.doc_id % 2 == 0) for r in scored if held_out(r.doc_id))
    odd = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").select(quality.quality_score(F.col("text"), field).alias("s"))
    assert all(0 <= r.s <= 1 for r in odd.collect())


def test_line_marginals_equal_enumeration():
    draw = np.random.default_rng(1)
    features = draw.normal(size=(6, quality.N_FEATURES))
    field = quality.LineField(draw.normal(size=quality.N_FEATURES) * 0.2, 0.7)
    lengths = np.array([4, 2])
    good, agree = field.marginals(features, lengths)
    evidence, at = features @ field.weights, 0
    for n in lengths:
        total, ones, same = 0.0, np.zeros(n), np.zeros(n)
        for code in range(1 << n):
            y = np.array([code >> k & 1 for k in range(n)])
            weight = np.exp((y * evidence[at : at + n]).sum() + 0.7 * (y[1:] == y[:-1]).sum())
            total, ones = total + weight, ones + weight * y
            same[1:] += weight * (y[1:] == y[:-1])
        assert np.allclose(good[at : at + n], ones / total)
        assert np.allclose(agree[at : at + n], same / total)
        at += n


def test_toxicity_finds_held_out_insults_and_scores_odd_texts(spark):
    rows = [(i, " ".join([*words(40, i), *(["Blorg!"] if i % 3 == 0 else [])])) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int"))
    scored = docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    right = [(r.s >= 0.5) == (r.doc_id % 3 == 0) for r in scored if held_out(r.doc_id)]
    assert sum(right) >= 0.95 * len(right)
    odd = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").select(toxicity.toxicity_score(F.col("text"), model).alias("s"))
    assert all(0 <= r.s <= 1 for r in odd.collect())


def test_language_is_learned_and_texts_without_letters_are_undetermined(spark):
    letters = {"xa": "abcde", "xb": "fghij", "xc": "klmno"}
    rows = [(i, " ".join(words(20, i, letters[lang])), lang) for i, lang in enumerate(list(letters) * 40)]
    model = language.learn_languages(spark.createDataFrame(rows[:60], DOCS + ", lang string"))
    later = spark.createDataFrame([*rows[60:], (900, None, "und"), (901, "12 ?! ½ ²", "und")], DOCS + ", lang string")
    found = later.select("lang", language.language_of(F.col("text"), model).alias("x")).collect()
    assert all(r.lang == r.x.lang_pred for r in found)
    empty = language.learn_languages(later.where("false"))
    assert later.select(language.language_of(F.col("text"), empty).lang_pred.alias("x")).distinct().collect() == [("und",)]


def test_pieces_round_trip_and_lie_in_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    file = packing.default_tokenizer()
    texts = [*ODD_TEXTS, *(" ".join(words(30 * (i % 9 + 1), i)) for i in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.token_pieces(docs, file, 1024, with_ids=True).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        own = [r for r in pieces if r.doc_id == i]
        assert [t for r in own for t in r.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r.length == 1024 for r in own[1:])
    packed = packing.pack_documents(docs, file).toPandas().sort_values(["sequence_id", "offset"])
    lengths = packed.groupby("sequence_id")["length"]
    assert (packed["offset"] == lengths.cumsum() - packed["length"]).all()
    assert lengths.sum().max() <= 1024
    assert len(packed) == len(pieces)
    assert packing.pack_documents(docs.where("false"), file).count() == 0


def test_local_search_empties_a_sequence_that_best_fit_leaves():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])  # best fit: 6+4, 5+5, 4+3+3; already full
    assert len(np.unique(packing.improve(lengths, np.arange(7), 10))) <= 4
    place = packing.improve(lengths, packing.best_fit(lengths, 10), 10)
    assert np.bincount(place, weights=lengths).max() <= 10
    assert len(np.unique(place)) == 3


@pytest.mark.parametrize("block", [2_000_000, 400])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    texts = list(ODD_TEXTS)
    for i in range(12):
        base = words(80, i)
        for k in range(5):
            copy = list(base)
            for at in random.Random(100 * i + k).sample(range(80), k):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[-1])], DOCS).withColumn("component", F.lit("kept apart"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert found.pop(None)[1] is None
    assert found == {i: (len(sets[i]), label[i]) for i in range(len(texts))}


def test_components_of_a_long_chain_and_no_links(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 1) for i in range(2, 61)}
    assert connected_components(links.where("false")).count() == 0


def test_leaks_are_found_despite_changed_words(spark):
    items = [" ".join(words(30, 1000 + i)) for i in range(6)]
    rows = []
    for i, item in enumerate(items):
        changed = item.split()
        changed[7 + i] = "other"
        rows.append((i, " ".join([*words(i * 7, i), *changed, *words(50, 50 + i)])))
    rows += [(100 + i, " ".join(words(300, 500 + i))) for i in range(20)] + [(200 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([*rows, rows[0], (None, items[0])], DOCS)
    tests = spark.createDataFrame([*enumerate(items), (90, None), (91, "too short"), (None, items[0])], "item_id long, text string")
    found = decontamination.find_leaks(docs, tests).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.equal_words) for r in found) == [(i, i, 7 * i, 29) for i in range(6)]
    assert decontamination.find_leaks(docs, tests.where("false")).count() == 0


def test_every_pattern_of_changed_words_leaves_a_seed_whole():
    least, most = decontamination.LEAST_WORDS, decontamination.STRETCH
    for n in range(least, most + 1):
        changes = n - -(-n * decontamination.MIN_EQUAL // most)
        for changed in combinations(range(n), changes):
            places = [{at + k for k in seed} for seed in decontamination.SEEDS for at in range(n - seed[-1])]
            assert any(p.isdisjoint(changed) for p in places), (n, changed)


def test_leaks_are_found_at_odd_and_even_words(spark):
    item = words(13, 77)
    short = words(8, 78)
    rows = []
    for i, changed in enumerate(combinations(range(13), 3)):
        copy = [f"other{k}" if k in changed else w for k, w in enumerate(item)]
        rows.append((i, " ".join([*words(i % 2 + 4, i), *copy, *words(9, 900 + i)])))
    rows += [(1000 + n, " ".join([*words(n, n), *short, *words(9, 50 + n)])) for n in range(6)]
    tests = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, DOCS), tests).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, 1 + (i >= 1000)) for i, _ in rows]


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>First  <b>bold</b>\ntext.<p>Short."
        "<div class='ad'>Buy</div><p>Last one.</p><div id='comments'><p>I disagree with all of this.</p></div></article>"
        "<aside>More</aside><form>Mail <input></form><footer>&copy; 2025</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "<nav>x</nav>")], "page_id long, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages).collect()}
    text = "A & B\n\nFirst bold text.\n\nShort.\n\nLast one."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: found[4], 5: ("", 0)}


@pytest.mark.parametrize("name", ["layout has-sidebar", "page no-sidebar", "with-nav", "sidebar", "widget", "post comments-open"])
def test_article_survives_inside_any_wrapper(name):
    said, remark = "Many long words stand here. " * 8, "I disagree with all of this. " * 30
    page = "<nav><a href=x>Home</a></nav><div class='{}'>{}<div class='comments'><article><p>{}</p></article></div></div><footer>F</footer>"
    for article in ("<article><h1>T</h1><p>{}</p><p>Yes.</p></article>", "<div><h1>T</h1></div><div><p>{}</p><p>Yes.</p></div>"):
        assert html_text.main_text(page.format(name, article.format(said), remark)) == f"T\n\n{said.strip()}\n\nYes."


def test_neighbours_outweigh_the_costs_of_a_single_block():
    said = "Many long words stand here. " * 8
    marked = f"<p class='widget'>{'This one has an unlucky name. ' * 6}</p>"
    short, link = "<p>Yes.</p>", "<p><a href=x>Source</a></p>"
    for block in (marked, short):
        alone = html_text.page_blocks(f"<div>{block}</div>")
        assert alone[0].lean(html_text.wrappers(alone)) < 0
        assert html_text.main_text(f"<div>{block}</div>") == ""
        assert html_text.main_text(f"<div><p>{said}</p>{block}<p>{said}</p></div>").count("\n\n") == 2
    assert html_text.main_text(f"<div>{link * 9}</div><div><p>{said}</p></div>") == said.strip()


def test_cut_costs_as_little_as_any_labelling():
    draw = random.Random(5)
    for _ in range(40):
        leans = [draw.randint(-9, 9) for _ in range(7)]
        edges = [(a, b, draw.randint(0, 6)) for a in range(7) for b in range(a) if draw.random() < 0.5]

        def cost(side, leans=leans, edges=edges):
            own = sum(abs(x) for x, s in zip(leans, side, strict=True) if (x > 0 and not s) or (x < 0 and s))
            return own + sum(c for a, b, c in edges if side[a] != side[b])

        best = min(cost([code >> k & 1 == 1 for k in range(7)]) for code in range(128))
        assert cost(html_text.content_side(leans, edges)) == best


def test_url_verdicts(spark):
    cases = [
        ("https://A.example.org/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://notexample.org/en/12", "notexample.org", "/en/12", "org/", "allow"),
        ("http://x.com/de/", "x.com", "/de/", "com/de/", "block"),
        ("http://bad.net/a/?q", "bad.net", "/a/", None, "block"),
        ("http://bad.net/b", "bad.net", "/b", None, "allow"),
        ("http://x.org", "x.org", "", None, "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string")
    listed = spark.createDataFrame([("https://www.bad.net/a",), (None,), ("https://www.bad.net/a",)], "url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, listed).collect()}
    assert found == {i: c[1:] for i, c in enumerate(cases)}
    many = spark.range(3000).select(F.col("id").alias("page_id"), F.format_string("http://h.net/%d", "id").alias("url"))
    blocked = urls.judge_urls(many, many.where("page_id % 3 = 0")).where("verdict = 'block'")
    assert sorted(r.page_id for r in blocked.collect()) == list(range(0, 3000, 3))


def test_licences_are_read_or_inherited_from_the_nearest_folder(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/COPYING.txt", "x\nLicensed under the Apache License, Version 2.0."),
        ("a/one.py", "nothing here"),
        ("a/b/c/two.py", None),
        ("a/b/three.py", "Licensed under CC BY-NC 4.0."),
        ("z/four.py", "some version of the work"),
        (None, ""),
    ]
    found = licences.resolve_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.licence, r.licence_from) for r in found} == {
        "a/LICENSE": ("MIT", None),
        "a/b/COPYING.txt": ("Apache-2.0", None),
        "a/one.py": ("MIT", "a"),
        "a/b/c/two.py": ("Apache-2.0", "a/b"),
        "a/b/three.py": ("CC-BY-NC-4.0", None),
        "z/four.py": (None, None),
        None: (None, None),
    }


def test_licence_headers_and_whole_texts_are_told_apart_by_version(spark):
    texts = licences.licence_texts()
    owned = texts["BSD-3-Clause"].replace("the University", "Made Up Tools Inc.")
    gnu = (
        "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as\n"
        "# published by the Free Software Foundation; either version {} of the\n# License, or (at your option) any later version.\n"
        "#\n# This program is distributed in the hope that it will be useful,\n# but WITHOUT ANY WARRANTY; without even the implied "
        "warranty of\n# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.\n\nimport os\n"
    )
    mozilla = (
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed "
        "with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */\nint x;"
    )
    cases = [
        *texts.items(),
        ("BSD-3-Clause", owned),
        ("GPL-2.0", gnu.format("General Public License", 2)),
        ("GPL-3.0", gnu.format("General Public License", 3)),
        ("LGPL-2.1", gnu.format("Lesser General Public License", 2.1)),
        ("AGPL-3.0", gnu.format("Affero General Public License", 3)),
        ("MPL-2.0", mozilla),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
        ("MIT", " ".join([*words(300, 1), "Released under the MIT License.", *words(300, 2)])),
        ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-only"),
        (None, "// SPDX-License-Identifier: LicenseRef-Unheard-Of"),
        (None, "Ask for permission: the licence plate of the MIT bus is version 2."),
    ]
    files = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "n int, text string")
    found = {r.n: r.notice for r in licences.scan_notices(files).collect()}
    assert [found[i] for i in range(len(cases))] == [licence for licence, _ in cases]


def test_neighbours_reach_nine_tenths_of_brute_force(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = table.toPandas()
    vectors, ids = np.stack(rows["embedding"]).astype(float), rows["vec_id"].to_numpy()
    odd = [(10**6, None), (10**6 + 1, []), (10**6 + 2, [0.0] * 64), (10**6 + 3, [float("nan")] * 64), (10**6 + 4, [1.0])]
    given = table.select("vec_id", "embedding").unionByName(spark.createDataFrame(odd, "vec_id long, embedding array<float>"))
    found = neighbours.nearest(given, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        score = vectors @ vectors[ids == query][0]
        score[ids == query] = -np.inf
        best = ids[np.lexsort((ids, -score))[:20]]
        hits += len(set(best) & set(own["vec_id"]))
        assert sorted(own["rank"]) == list(range(1, 21))
    assert hits >= 0.9 * len(found)
    assert set(found["query_id"]) == set(ids[ids % 20 == 0])
    assert neighbours.nearest(given.where("false"), F.lit(True)).count() == 0
