"""Licences of source files: notices matched to templates, then inherited by folder.

Files are compared with known licences by the cosine of TF-IDF vectors: whole
files with whole licence texts, and stretches of their words with notices,
standard headers and short licence texts. Line breaks and comment marks do not
count. A file without a notice takes the licence of the licence file in the
nearest folder above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files as package_files

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_COSINE = 0.75
#: Whole texts of different licences share much of their wording.
MIN_WHOLE_COSINE = 0.93
#: Licence texts up to this many words are also looked for inside files.
SHORT_TEXT = 400
#: Words of a longer text's beginning that tell it from others.
OPENING = 40

_GNU = {
    "GPL": ("General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("Affero General Public License", ("3.0",)),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Names of licences in notices, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal License"],
    "EPL-1.0": ["Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "Zlib": ["zlib License"],
    **{f"{short}-{v}": [f"GNU {name}, version {v}", f"GNU {short} version {v}"] for short, (name, versions) in _GNU.items() for v in versions},
    **{
        f"CC-{short}-{v}": [f"CC {short} {v}", f"Creative Commons {name} {v} International License"]
        for short, name in _CREATIVE_COMMONS.items()
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0")
    },
}
_NOTICES = (
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the {}",
    "This work is licensed under the {}",
    "This file is subject to the terms of the {}",
    "Use of this source code is governed by a {}",
)
_GNU_HEADER = (
    "This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {v} of the License, or (at your option) any later version. This {what} is "
    "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
)
_TERMS_APPLY = (
    '(the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'
)
#: Standard headers and openings that no stored text contains, by SPDX identifier.
HEADERS = [
    (
        "Apache-2.0",
        f"Licensed under the Apache License, Version 2.0 {_TERMS_APPLY} http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    ("MPL-1.1", f"The contents of this file are subject to the Mozilla Public License Version 1.1 {_TERMS_APPLY} http://www.mozilla.org/MPL/"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "AGPL-3.0",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc. Everyone is "
        "permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
    ),
    *[
        (f"{short}-{v}", _GNU_HEADER.format(what=what, name=name, v=v))
        for short, name, versions in [*[(k, *x) for k, x in _GNU.items()], ("LGPL", "Library General Public License", ("2.0",))]
        for v in versions
        for what in ("program", "library", "file")
    ],
    *[
        (
            f"CC-{short}-4.0",
            f"Creative Commons {name} 4.0 International Public License By exercising the Licensed Rights (defined below), You accept "
            f"and agree to be bound by the terms and conditions of this Creative Commons {name} 4.0 International Public License",
        )
        for short, name in _CREATIVE_COMMONS.items()
    ],
]

_VERSION_MARK = re.compile(r"(?:\b|(?<=gpl))v(?=\d)")
_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
#: Every notice and licence text has one of these; other files are not compared.
_SIGN = re.compile(r"(?i)licen[sc]e|permission|redistribution")
#: Words for variants of a licence: a stretch with one matches only templates that have it too.
_VARIANTS = frozenset("lesser affero nc nd sa noncommercial noderivatives sharealike lgpl agpl".split())
#: Words that tell licences apart, besides version numbers: a template matches only stretches that have all of its own.
_TELLING = _VARIANTS | frozenset(
    "apache artistic boost bsd bsl by cc cc0 eclipse epl gfdl gpl isc mit mozilla mpl ncsa ofl unicode unlicense zlib".split()
)
_VERSION = re.compile(r"[1-4](\.\d)?")
_LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)([-._].*)?$"


@dataclass(frozen=True)
class Template:
    licence: str
    terms: tuple[str, ...]
    #: Terms that a matching stretch must have.
    telling: frozenset[str]
    #: Compared with whole files, not with stretches.
    whole: bool = False


def _terms(text: str) -> list[str]:
    """Lower-cased words; version numbers stay whole, without a final ``.0``."""
    return [t.removesuffix(".0") for t in _WORD.findall(_VERSION_MARK.sub(" ", text.lower()))]


def licence_texts() -> dict[str, str]:
    """Whole licence texts by SPDX identifier."""
    folder = package_files(__package__).joinpath("licence_texts")
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir()}


def licence_templates() -> list[Template]:
    """Notices, headers and stored texts of all known licences."""
    found = {}

    def add(licence: str, terms: list[str], told: bool = True, whole: bool = False) -> None:
        telling = frozenset(t for t in terms if told and (t in _TELLING or _VERSION.fullmatch(t)))
        found[licence, tuple(terms), whole] = Template(licence, tuple(terms), telling, whole)

    texts = {licence: _terms(text) for licence, text in licence_texts().items()}
    for licence, names in NAMES.items():
        for notice in _NOTICES:
            for name in names:
                add(licence, _terms(notice.format(name)))
    for licence in sorted({*NAMES, *texts}):
        for ending in ("", "-only", "-or-later") if "GPL" in licence else ("",):
            add(licence, _terms(f"SPDX-License-Identifier: {licence}{ending}"))
    for licence, text in HEADERS:
        add(licence, _terms(text))
    for licence, terms in sorted(texts.items()):
        if len(terms) <= SHORT_TEXT:
            add(licence, terms, told=False)
        else:
            add(licence, terms[:OPENING])
            add(licence, terms, told=False, whole=True)
    return list(found.values())


class NoticeFinder:
    """Finds the licence template most like a text, or like a stretch of it."""

    def __init__(self, templates: list[Template], idf: dict[str, float]) -> None:
        self.idf = idf
        self.templates = []
        for template in templates:
            vector = self._vector(template.terms)
            rare = sorted(vector, key=lambda t: (-idf[t], t))[:3]
            places = {t: [i for i, x in enumerate(template.terms) if x == t] for t in {*rare, *template.telling}}
            self.templates.append((template, vector, places))

    def _vector(self, terms: tuple[str, ...] | list[str]) -> dict[str, float]:
        """Unit vector; words in no template, such as the names of owners, weigh least."""
        found = {t: n * self.idf.get(t, 1.0) for t, n in Counter(terms).items()}
        length = math.sqrt(sum(x * x for x in found.values())) or 1.0
        return {t: x / length for t, x in found.items()}

    def best(self, text: str | None) -> tuple[str | None, float]:
        """Licence (null below the least cosine) and cosine; of equal ones the longest template counts."""
        if not text or not _SIGN.search(text):
            return None, 0.0
        terms = _terms(text)
        at: dict[str, list[int]] = {}
        for i, term in enumerate(terms):
            at.setdefault(term, []).append(i)
        everything, stretches = self._vector(terms), {}
        most, found, highest = (0.0, 0), None, 0.0
        for template, vector, places in self.templates:
            n = len(template.terms)
            if not template.telling <= at.keys():
                continue
            if template.whole:
                compared = [everything] if n / 2 <= len(terms) <= n * 2 else []
            else:
                # The template is laid so that its word that the text has least often meets each of these places.
                anchors = sorted((t for t in places if t in at), key=lambda t: (len(at[t]) * len(places[t]), t))[:2]
                starts = {max(0, p - o) for t in anchors for p in at[t] for o in places[t]}
                compared = []
                for start in sorted(starts):
                    if (start, n) not in stretches:
                        stretches[start, n] = self._vector(terms[start : start + n])
                    own = stretches[start, n]
                    if template.telling <= own.keys() and (not template.telling or _VARIANTS & own.keys() <= template.telling):
                        compared.append(own)
            for own in compared:
                cosine = round(sum(x * own.get(t, 0.0) for t, x in vector.items()), 9)
                highest = max(highest, cosine)
                if cosine >= (MIN_WHOLE_COSINE if template.whole else MIN_COSINE) and (cosine, n) > most:
                    most, found = (cosine, n), template.licence
        return (found, most[0]) if found else (None, highest)


def scan_notices(files: DataFrame) -> DataFrame:
    """``files`` with ``notice`` (SPDX identifier or null) and ``similarity`` to the nearest template.

    Document frequencies of the template words are counted over all files. Null
    and empty texts have no notice.
    """
    templates = licence_templates()
    vocabulary = frozenset(t for template in templates for t in template.terms)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(vocabulary.intersection(_terms(text or "")))
                seen[""] += 1
        yield pd.DataFrame(list(seen.items()), columns=["term", "n"])

    counted = files.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    seen = {r["term"]: r["n"] for r in counted.collect()}
    total = seen.pop("", 0)
    finder = NoticeFinder(templates, {t: math.log((total + 1) / (seen.get(t, 0) + 1)) + 1 for t in vocabulary})

    def scan(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            yield pd.DataFrame([finder.best(t) for t in texts], columns=["notice", "similarity"])

    scanned = files.withColumn("scan", F.pandas_udf(scan, "notice string, similarity double")("text"))
    return scanned.select(*files.columns, "scan.notice", "scan.similarity")


def resolve_licences(files: DataFrame) -> DataFrame:
    """Licence of every file (path, text and further columns): ``licence`` and
    ``licence_from`` (the folder it is inherited from, null for its own notice).

    Folders, not files, are joined with their ancestors, so a crowded folder
    costs no more than any other. If a folder has several licence files, the
    licence first in the alphabet counts. A null path inherits nothing.
    """
    folder = F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1)
    scanned = scan_notices(files).withColumn("folder", folder)
    stated = scanned.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(_LICENCE_FILE) & F.col("notice").isNotNull())
    stated = stated.groupBy(F.col("folder").alias("above")).agg(F.min("notice").alias("inherited"))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        scanned.select("folder").where("folder is not null").distinct()
        .withColumn("above", F.explode(F.array_distinct(above)))
        .join(stated, "above")
        .groupBy("folder")
        .agg(F.max_by(F.struct("above", "inherited"), F.length("above")).alias("near"))
    )
    joined = scanned.join(nearest, "folder", "left")
    own = F.col("notice").isNotNull()
    return joined.select(
        *[c for c in files.columns if c != "text"],
        "notice",
        "similarity",
        F.coalesce("notice", "near.inherited").alias("licence"),
        F.when(~own, F.col("near.above")).alias("licence_from"),
    )
