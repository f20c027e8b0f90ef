"""Licences of files, stated in them or inherited from a directory.

Lines of a file are compared with licence statements by the cosine of sparse
TF-IDF vectors. So are passages, of any number of lines, that open like a full
licence text or a standard file header. A file without a statement of its own
takes the licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.operators.keys import materialize

# Short statements by licence identifier.
STATEMENTS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-2.0": "This program is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "BSD-3-Clause": "Use of this source code is governed by a BSD style license",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "all-rights-reserved": "All rights reserved",
}
# How a line states a licence by its identifier, all of whose words must occur.
FORMS = (
    "SPDX-License-Identifier: {}", "License: {}", "Licensed under the {} license", "Distributed under the terms of the {} license",
)
# Grants nothing, so it counts only where no licence is stated.
RESERVED = "all-rights-reserved"
_GNU = (
    "free software; you can redistribute it and/or modify it under the terms of the GNU {} License"
    " as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version"
)
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Standard notices at the head of files. Their numbers are versions and must all occur.
HEADERS = [
    ("Apache-2.0", "under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
     " distributed with this file, You can obtain one at"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("GPL-1.0", _GNU.format("General Public", "1")),
    ("GPL-2.0", _GNU.format("General Public", "2")),
    ("GPL-3.0", _GNU.format("General Public", "3")),
    ("LGPL-2.0", _GNU.format("Library General Public", "2")),
    ("LGPL-2.1", _GNU.format("Lesser General Public", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public", "3")),
    ("AGPL-3.0", _GNU.format("Affero General Public", "3")),
    *((f"CC-{k}-4.0", f"This work is licensed under a Creative Commons {v} 4.0 International License") for k, v in _CREATIVE_COMMONS.items()),
    *((f"CC-{k}-4.0", "agree to be bound by the terms and conditions of this Creative Commons"
       f" {v} 4.0 International Public License") for k, v in _CREATIVE_COMMONS.items()),
]
MIN_COSINE = 0.8
# Words by which a passage is found.
_OPENING = 5
_WORD_BREAK = "[^a-z0-9]+"
_LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"


def _words(statement: str) -> list[str]:
    return [t for t in re.split(_WORD_BREAK, statement.lower()) if t]


def _terms(statement: str) -> list[str]:
    return sorted(set(_words(statement)))


def _term_weights(files: DataFrame, vocabulary: list[str]) -> tuple[dict[str, float], float]:
    """Inverse document frequencies of the statements' terms, and of unseen words."""
    present = F.array_intersect(F.split(F.lower("text"), _WORD_BREAK), F.split(F.lit(" ".join(vocabulary)), " "))
    counts = files.select(F.explode(F.concat(F.coalesce(present, F.array().cast("array<string>")), F.array(F.lit("")))).alias("term"))
    found = {r["term"]: r["count"] for r in counts.groupBy("term").count().collect()}  # one row a term
    total = found.get("", 0) + 1
    return {t: math.log(total / (found.get(t, 0) + 1)) + 1 for t in vocabulary}, math.log(total) + 1


def _telling_terms(statements: Iterable[list[str]], weights: dict[str, float], least: float) -> list[str]:
    """Terms of which a line needs one to reach the cosine ``least`` with any statement.

    Without a statement's heaviest terms, the rest of its vector is too short.
    """
    telling = set()
    for terms in statements:
        ordered = sorted(terms, key=lambda t: (-weights[t], t))
        rest = total = sum(weights[t] ** 2 for t in terms)
        for term in ordered:
            if rest < least**2 * total:
                break
            telling.add(term)
            rest -= weights[term] ** 2
    return sorted(telling)


@dataclass
class _Template:
    """A licence's statement, header or full text, with the words that it can't do without."""

    license: str
    words: list[str]
    needed: set[str] = field(default_factory=set)


def _templates(statements: Mapping[str, str]) -> list[_Template]:
    """The short ``statements``, the standard headers and the full texts."""
    texts = sorted(Path(__file__).with_name("license_texts").glob("*.txt"))
    headers = [_Template(name, _words(text)) for name, text in HEADERS]
    for header in headers:
        header.needed = {w for w in header.words if w.isdigit()}
    return [
        *(_Template(name, _words(text)) for name, text in statements.items()),
        *headers,
        *(_Template(path.stem, _words(path.read_text(encoding="utf-8"))) for path in texts),
    ]


def _stated_by_identifier(templates: Iterable[_Template]) -> list[_Template]:
    """Every form of statement for every licence that has a template."""
    names = sorted({t.license for t in templates} - {RESERVED})
    return [_Template(name, _words(form.format(name)), set(_words(name))) for name in names for form in FORMS]


def _passage_lengths(templates: Iterable[_Template]) -> dict[str, list[int]]:
    """Lengths in words of the templates that open alike, by their opening."""
    lengths: dict[str, set[int]] = {}
    for template in templates:
        if len(template.words) >= _OPENING:
            lengths.setdefault(" ".join(template.words[:_OPENING]), set()).add(len(template.words))
    return {opening: sorted(found) for opening, found in lengths.items()}


def _passages(lengths: Mapping[str, list[int]]) -> Column:
    """Passages of ``text`` that open like a template, as long as the longest such template."""
    openings = {opening.replace(" ", _WORD_BREAK): max(found) - _OPENING for opening, found in lengths.items()}
    start = rf"(?<![a-z0-9])(?:{'|'.join(openings)})(?![a-z0-9])"
    longest = "|".join(rf"{o}(?![a-z0-9])(?:[^a-z0-9]++[a-z0-9]++){{0,{n}}}+" for o, n in openings.items())
    # Matches are empty, so that a passage may begin inside another.
    found = F.regexp_extract_all(F.lower("text"), F.lit(rf"(?<![a-z0-9])(?=({longest}))"), F.lit(1))
    return F.when(F.lower("text").rlike(start), found)


def find_licenses(
    files: DataFrame, statements: Mapping[str, str] = STATEMENTS, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """The licence of every row of ``files`` (path, text).

    Columns: path, ``license`` (null when none applies), ``cosine`` of the best line
    or passage with its statement, header or full text, and ``inherited_from``, the
    directory whose licence file applies (null for a file's own statement). Words
    count once a line or passage. Licence files are those named license, licence,
    copying or notice; of several in one directory the closest statement counts,
    then the first by name. Null and empty texts have no statement but inherit; null
    paths don't inherit. Repeated rows are reported each. Other columns are ignored.
    """
    templates = _templates(statements)
    forms = _stated_by_identifier(templates)
    weights, unseen = _term_weights(files, sorted({t for own in [*templates, *forms] for t in own.words}))
    short = [*(_terms(text) for text in statements.values()), *(sorted(set(form.words)) for form in forms)]
    pattern = rf"(?i)(?<![a-z0-9])({'|'.join(_telling_terms(short, weights, min_cosine))})(?![a-z0-9])"
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(pattern))
    lengths = _passage_lengths(templates)
    read = materialize(files.select(
        "path", F.regexp_replace("path", "/?[^/]*$", "").alias("folder"), lines.alias("lines"), _passages(lengths).alias("passages")
    ))
    cuts = files.sparkSession.createDataFrame(
        [(opening, n) for opening, found in lengths.items() for n in found], "opening string, length int"
    )
    passages = read.select("path", F.explode("passages").alias("passage")).select("path", F.split("passage", _WORD_BREAK).alias("words"))
    opening = F.array_join(F.slice("words", 1, _OPENING), " ")
    cut = passages.withColumn("opening", opening).join(F.broadcast(cuts), "opening")  # one row a template at most
    words = F.split(F.lower("line"), _WORD_BREAK)
    stating = read.select("path", F.explode("lines").alias("line")).select("path", words.alias("words")).union(
        cut.select("path", F.slice("words", F.lit(1), F.col("length")).alias("words"))
    ).select("path", F.array_sort(F.array_distinct(F.array_remove("words", ""))).alias("terms"))
    stating = materialize(stating.withColumn("key", F.sha2(F.array_join("terms", " "), 256)))
    closest = _closest(stating.select("key", "terms").distinct(), [*templates, *forms], weights, unseen, min_cosine)
    own = stating.select("path", "key").join(closest, "key").groupBy("path").agg(F.max("best").alias("own"))
    return _inherited(read.drop("lines", "passages").join(own, "path", "left"))


def _closest(
    stating: DataFrame, templates: list[_Template], weights: dict[str, float], unseen: float, min_cosine: float
) -> DataFrame:
    """Rows (key, terms) that reach ``min_cosine``, with the nearest template: key, best (granted, cosine, license)."""
    spark = stating.sparkSession
    weighed = spark.createDataFrame(list(weights.items()), "term string, weight double")
    axes = []
    for i, template in enumerate(templates):
        own = sorted(set(template.words))
        norm = math.sqrt(sum(weights[t] ** 2 for t in own))
        axes += [(t, i, template.license, weights[t] / norm, int(t in template.needed), len(template.needed)) for t in own]
    shares = spark.createDataFrame(axes, "term string, template int, license string, share double, needed int, n_needed int")
    weight = F.coalesce("weight", F.lit(unseen))
    spread = stating.select("key", F.explode("terms").alias("term")).join(weighed, "term", "left").withColumn("weight", weight)
    lengths = spread.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    shared = (
        spread.join(shares, "term").groupBy("key", "template", "license", "n_needed")
        .agg(F.sum(F.col("weight") * F.col("share")).alias("shared"), F.sum("needed").alias("needed"))
        .where("needed = n_needed")
    )
    cosine = (F.col("shared") / F.col("length")).alias("cosine")
    best = F.struct((F.col("license") != RESERVED).alias("granted"), cosine, "license")
    return shared.join(lengths, "key").select("key", best.alias("best")).where(F.col("best.cosine") >= min_cosine).groupBy("key").agg(F.max("best").alias("best"))


def _inherited(stated: DataFrame) -> DataFrame:
    """Licences of rows (path, folder, own), own ones first, then the nearest above."""
    given = (
        stated.where(F.col("own").isNotNull() & F.col("path").rlike(_LICENSE_FILE))
        .groupBy(F.col("folder").alias("above"))
        .agg(F.min_by("own", F.struct(~F.col("own.granted"), -F.col("own.cosine"), "path")).alias("given"))
    )
    # Directories, not files, look upwards: each once, through all its parents.
    parts = F.split("folder", "/")
    parents = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        stated.select("folder").where("folder is not null").distinct()
        .select("folder", F.explode(F.array_distinct(parents)).alias("above"))
        .join(given, "above")
        .groupBy("folder")
        .agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("near"))
    )
    own = F.col("own").isNotNull()
    return stated.join(nearest, "folder", "left").select(
        "path",
        F.coalesce("own.license", "near.given.license").alias("license"),
        F.coalesce("own.cosine", "near.given.cosine").alias("cosine"),
        F.when(~own, F.col("near.above")).alias("inherited_from"),
    )
