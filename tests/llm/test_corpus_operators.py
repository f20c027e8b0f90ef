"""Corpus operators against brute force, exact round trips and planted cases.

All texts, names, addresses and numbers here are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from payledger.llm import language, licenses, neighbours, privacy, rules, toxicity
from payledger.operators.components import connected_components
from payledger.llm.decontaminate import find_contamination, remove_contamination
from payledger.llm.licenses import find_licenses
from payledger.llm.near_duplicates import drop_near_duplicates, near_duplicates
from payledger.llm.piece_model import PieceModel
from payledger.llm.pieces import decode_documents, encode_documents
from payledger.llm.repeats import remove_repeated_passages
from tests.conftest import spark

__all__ = ["spark"]

SCHEMA = "doc_id long, text string, row string, start int, label int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def corpus():
    """Random prose with copies, edits, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeñßé", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    for i in range(20):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(f"{texts[i + 20]} {passage}\n{texts[i + 30][:50]}")
    texts += [texts[0], texts[0].upper(), "", None, "   \n", "one two", "one two", "Ñandú x", "a b " * 400]
    texts.append(" ".join(rng.choices(vocabulary, k=20_000)))
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "other", 1, None) for i, t in corpus()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_contamination_equals_search_for_every_window(spark, documents, nothing):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    texts = dict(corpus())
    long_item = " ".join(texts[3].split()[5:30]).replace(" ", ", ")
    items = [(1, long_item), (2, long_item), (3, "ONE two"), (4, ""), (5, None), (6, "no such words here"), (None, "ñandú")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = pattern.findall(lower(text or ""))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(item)
    for row in find_contamination(documents, benchmark).collect():
        words, hit, found = pattern.findall(lower(texts[row.doc_id] or "")), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (own := tuple(words[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[own]
        assert (row.n_words, row.n_hit) == (len(words), len(hit))
        assert row["items"] == sorted(str(i) for i in found if i is not None)
        assert {i for s in row.spans for i in range(s.start, s.end)} == hit
    clean = remove_contamination(documents, benchmark)
    assert clean.columns == documents.columns and 3 not in {r.doc_id for r in clean.collect()}
    assert find_contamination(nothing, benchmark).count() == 0
    assert remove_contamination(documents, nothing.select(F.col("doc_id").alias("item_id"), "text")).count() == documents.count()


def test_repeated_passages_equal_search_for_every_window(documents, nothing):
    texts, first = {i: WORD.findall(t or "") for i, t in corpus()}, {}
    for i, words in texts.items():
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j : j + 13]), i)
    rows = remove_repeated_passages(documents).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, gone = texts[row.doc_id], set()
        for j in range(len(words) - 12):
            if first[tuple(words[j : j + 13])] < row.doc_id:
                gone.update(range(j, j + 13))
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.text == " ".join(w for j, w in enumerate(words) if j not in gone)
    assert remove_repeated_passages(nothing).count() == 0


def test_near_duplicates_equal_comparison_of_all_pairs(documents, nothing):
    sets = {}
    for i, text in corpus():
        words = WORD.findall(lower(text or ""))
        sets[i] = {tuple(words[j : j + 4]) for j in range(len(words) - 3)} or ({tuple(words)} if words else set())
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = near_duplicates(documents, shingle_words=4).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(s), root(i), root(i) == i) for i, s in sets.items()
    }
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns and kept.where("doc_id = 0").count() == 1
    assert near_duplicates(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.union(spark.createDataFrame([(100, 99), (99, 100), (5, 5)], "a long, b long")))
    assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(61)} | {(99, 99), (100, 99)}


def test_ledger_equals_plain_counts_and_policies_are_masks(spark, documents, nothing):
    texts = dict(corpus())
    ledger = rules.rule_ledger(documents).cache()
    for row in ledger.collect():
        text = texts[row.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 3)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
    failed = {r.rule: (r.n_failed, r.n_alone) for r in rules.ablation(ledger, rules.BASE).collect()}
    few, both = ledger.where("n_words < 50"), "100 * n_repeat_words > 50 * n_words"
    assert failed["few_words"] == (few.count(), few.where(f"not ({both})").count())
    assert rules.accepted(ledger, rules.BASE).where("kept").count() == ledger.where(f"n_words >= 50 and not ({both})").count()
    assert rules.keep_good_documents(nothing).count() == 0
    assert {r.n_failed for r in rules.ablation(rules.rule_ledger(nothing)).collect()} == {0}


def test_repeated_words_whose_short_hashes_agree(spark, monkeypatch):
    """With places that leave one bit for hashes, about half of all windows look alike."""
    monkeypatch.setattr(rules, "_POSITION_BITS", 63)
    texts = ["a b c x a b c y", "a b c d e f", "a b c 1 d e f 2 a b c 3 d e f 4", "p q r s p q r s p q"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_repeat_words for r in rules.rule_ledger(table).collect()}
    assert found == {0: 6, 1: 0, 2: 12, 3: 10}


def test_helper_columns_may_have_any_name(spark):
    """Addresses are made up."""
    schema = "doc_id long, text string, _id long, _hash long, _spans string, _tainted long, _dropped long, _rejected long, id long, hash long, spans long"
    table = spark.createDataFrame([(i, t, *[i] * 2, "s", *[i] * 6) for i, t in enumerate(["see a@b.org", "see me", None])], schema)
    clean = sorted(tuple(r) for r in privacy.sanitise(table).collect())
    assert [r[0] for r in clean] == [0, 1, 2] and clean[0][1].endswith("[email]") and clean[0][2:] == (0, 0, "s", *[0] * 6)
    benchmark = spark.createDataFrame([("x", "see me")], "item_id string, text string")
    assert remove_contamination(table, benchmark).count() == 2
    assert drop_near_duplicates(table).columns == rules.keep_good_documents(table).columns == table.columns
    assert drop_near_duplicates(table).count() == 3 and rules.keep_good_documents(table).count() == 0


def test_private_spans_and_disclosing_words(spark, nothing):
    odd = ["a@b.com.@c.de é 1.2.3.999.1.1.1.1", "😀 x@y.z 4111 1111 1111 1111", "+1 (988) 555-2485+44 20 7946 0958", "4111 1111 1111 1112", "", None]
    rows = [(i, t, "r", 1, None) for i, t in enumerate(odd)]
    rows += [(100 + i, f"{a} ring Almira now at a@b.org please {a}", "r", 1, None) for i, a in enumerate("klmnopqr")]
    rows += [(200 + i, f"please ring now {i}", "r", 1, None) for i in range(80)]
    rows += [(300 + i, f"back at noon {i}", "r", 1, None) for i in range(80)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.base for r in privacy.find_private_spans(table).select("doc_id", privacy.listed(F.col("base")).alias("base")).collect()}
    assert [found[i] for i in range(6)] == [
        "email:0:7,email:7:13,ip:26:33", "email:2:7,card:8:27", "phone:0:17,phone:17:33", "", "", "",
    ]
    clean = {r.doc_id: r.text for r in privacy.sanitise(table).collect()}
    assert clean[100] == "k ring  now at [email] please k" and clean[200] == "please ring now 0"
    assert clean[5] is None and len(clean) == len(rows)
    assert privacy.sanitise(nothing).columns == nothing.columns and privacy.sanitise(nothing).count() == 0


def test_disclosing_words_go_wherever_they_occur(spark):
    """Names and addresses are made up."""
    texts = [f"{i} write to Almira at a@b.org today" for i in range(8)] + ["Almira " + "is out today " * 20, "today at noon"]
    texts += [f"write to us today at noon {i}" for i in range(2000)]
    clean = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert clean[0] == "0 write to [term] at [email] today" and clean[8].startswith("[term] is out")
    assert clean[9] == texts[9]


def test_names_beside_an_address_seen_once(spark):
    """Names and addresses are made up."""
    texts = ["write to Almira at c@d.org today", *(f"write to us today at noon {i}" for i in range(3000))]
    clean = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert clean[0] == "write to  at [email] today" and clean[1] == texts[1]


def test_short_names_disclose(spark):
    """Names and addresses are made up."""
    texts = ["write to Lee at c@d.org today", "write to 金 at e@f.org today", *(f"write to us today at noon {i}" for i in range(3000))]
    clean = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert clean[0] == clean[1] == "write to  at [email] today" and clean[2] == texts[2]


@pytest.fixture(scope="module")
def model_bytes():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def test_pieces_equal_the_sentencepiece_library(spark, documents, nothing, model_bytes):
    library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    encoded = encode_documents(documents, model_bytes)
    texts = dict(corpus())
    for row in decode_documents(encoded, model_bytes).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        text = texts[row.doc_id] or ""
        assert ids == library.encode(text, add_bos=True, add_eos=True)
        assert row.text == library.decode(ids) == text
        assert np.frombuffer(row.ends, "<u4")[-1] == len(text.encode())
    assert decode_documents(encode_documents(nothing, model_bytes), model_bytes).count() == 0


def test_compiled_character_map(model_bytes):
    """A model with a full normaliser: pieces, and spans in the original text."""
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc_cf")
    proto, rule = (sentencepiece_model_pb2.ModelProto() for _ in range(2))
    proto.ParseFromString(model_bytes)
    rule.ParseFromString(normalizer.serialized_model_proto())
    proto.normalizer_spec.precompiled_charsmap = rule.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    changed = proto.SerializeToString()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=changed), PieceModel(changed)
    texts = ["ＡＢＣ  ﬁne ① Straße ", "Ünï  é ㌔", "plain text", "   ", "▁x ▁", "ﬃ" * 60]
    for text, (ids, ends) in zip(texts, own.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text), text
        assert all(np.diff(ends) >= 0) and (len(ends) == 0 or ends[-1] <= len(text.encode()))


def test_quality_votes_on_held_out_rows(spark, nothing):
    rng = random.Random(1)
    rows = []
    for i in range(240):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
        rows.append((i, " ".join(words if i % 2 else [w.upper() + "%%" for w in words]), "r", 1, i % 2))
    table = spark.createDataFrame([*rows, (900, None, "r", 1, 1), (901, "", "r", 1, None)], SCHEMA)
    model = neighbours.fit_neighbours(table, table.where("doc_id < 120"))
    scores = {r.doc_id: r.score for r in neighbours.score_quality(table, model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(120, 240))
    assert all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901]
    empty = neighbours.fit_neighbours(nothing, nothing)
    assert {r.score for r in neighbours.score_quality(table, empty).collect()} == {0.5}


def test_language_network(spark, nothing):
    rng = np.random.default_rng(2)
    parts = {"xx": ["the", "and", "ing"], "yy": ["que", "ção", "los"]}
    rows = [(i, " ".join(rng.choice(parts[k], 30)), k) for i, k in enumerate(["xx", "yy"] * 60)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "12 34", "xx")], "doc_id long, text string, lang string")
    model = language.fit_languages(table.where("doc_id < 60"))
    found = {r.doc_id: r for r in language.identify_languages(table, model).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert language.identify_languages(nothing, model).count() == 0


def test_toxicity_restores_disguised_words(spark, nothing):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeilmnorst", k=6)) for _ in range(200)]
    rows = [
        (i, " ".join([*rng.choices(vocabulary, k=30), *["bozolin"] * (i % 3 == 0)]), "r", 1, int(i % 3 == 0))
        for i in range(300)
    ]
    hidden = ["b0z0l1n", "bozzzolin", "b o z o l i n", "BOZOLINS", "harmless", None, ""]
    odd = [(1000 + i, h, "r", 1, None) for i, h in enumerate(hidden)]
    table = spark.createDataFrame([*rows, *odd], SCHEMA)
    model = toxicity.fit_toxicity(table, table.where("doc_id < 200"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(200, 300))
    assert [scores[1000 + i] >= 0.5 for i in range(7)] == [True, True, True, True, False, False, False]
    assert toxicity.score_toxicity(nothing, model).count() == 0


def test_toxicity_finds_words_in_spaced_runs_and_late_disguises(spark):
    """The insults and all texts are made up."""
    rng = random.Random(4)
    vocabulary = ["a", "you", *("".join(rng.choices("aeilmnorstuy", k=6)) for _ in range(150))]
    insults = ["bozolin", "gass", "vidiot"]
    rows = [
        (i, " ".join([*rng.choices(vocabulary, k=30), "a", "you", *([insults[i // 3 % 3]] if i % 3 == 0 else [])]), "r", 1, int(i % 3 == 0))
        for i in range(400)
    ]
    hidden = ["a b o z o l i n", "y o u v i d i o t", "b o z o l i n.", '"b o z o l i n!"', "ga$$", "vidi07", "vidi07!"]
    hidden += ["b.o.z.o.l.i.n", "b-o-z-o-l-i-n!", "b_o_z_o_l_i_n", "b*zolin", "bozol*n", "b\u043ez\u043elin", "B\u041eZOLIN"]
    plain = ["well-known half-way", "e.g. i.e. U.S.A.", "*great*", "\u043e\u043d\u0430", "a y o u a y o u", "great!", "b2 19a", "1 2 3 4 5 6"]
    odd = [(1000 + i, h, "r", 1, None) for i, h in enumerate(hidden + plain)]
    table = spark.createDataFrame([*rows, *odd], SCHEMA)
    model = toxicity.fit_toxicity(table, table.where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    assert {t: scores[1000 + i] >= 0.5 for i, t in enumerate(hidden + plain)} == {t: t in hidden for t in hidden + plain}


def test_restoring_a_very_long_word_is_linear():
    transitions = [[-1.0] * 256 for _ in range(256)]
    word = b"ab3dd0" * 100_000
    assert toxicity.restore(word, transitions) == b"abedo" * 100_000


def test_licenses_stated_and_inherited(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c/x.txt", "some text\nmore of it"),
        ("a/b/y.txt", "Licensed under the Apache License, Version 2.0.\ncode"),
        ("a/b/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/d/e/z.txt", None),
        ("q/w.txt", "the license of this is unknown to all of us here"),
        (None, "x"),
    ]
    found = {r.path: (r.license, r.inherited_from) for r in find_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", None), "a/b/c/x.txt": ("MIT", "a"), "a/b/y.txt": ("Apache-2.0", None),
        "a/b/d/COPYING": ("GPL-3.0", None), "a/b/d/e/z.txt": ("GPL-3.0", "a/b/d"), "q/w.txt": (None, None), None: (None, None),
    }
    assert find_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_licenses_of_whole_texts_and_wrapped_headers(spark):
    texts = {p.stem: p.read_text() for p in Path(licenses.__file__).with_name("license_texts").glob("*.txt")}
    rows = [(f"{name}/LICENSE", f"Some License\n\nCopyright (c) 2020 Jo Doe\nAll rights reserved.\n\n{text}") for name, text in texts.items()]
    rows += [(f"{name}/src/x.c", "int x;") for name in texts]
    gnu = """/* Tool is free software: you can redistribute it and/or modify
     * it under the terms of the GNU {} License as published by
     * the Free Software Foundation, either version {} of the License, or
     * (at your option) any later version. */
    int x;"""
    headers = {
        "GPL-2.0": gnu.format("General Public", "2"), "GPL-3.0": gnu.format("General Public", "3"),
        "LGPL-2.1": gnu.format("Lesser General Public", "2.1"), "AGPL-3.0": gnu.format("Affero General Public", "3"),
        "Apache-2.0": "# Licensed under the Apache License,\n# Version 2.0 (the \"License\"); you may not use this\n# file except in compliance with the License.\nx = 1",
        "MIT": "# Released under\n# the MIT License\nx = 1",
    }
    rows += [(f"headers/{name}", text) for name, text in headers.items()]
    rows += [(f"prose/{i}", f"plain words number {i} of this and that") for i in range(50)]
    found = {r.path: r.license for r in find_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {name: found[f"{name}/LICENSE"] for name in texts} == {name: name for name in texts}
    assert {name: found[f"{name}/src/x.c"] for name in texts} == {name: name for name in texts}
    assert {name: found[f"headers/{name}"] for name in headers} == {name: name for name in headers}
    assert {found[f"prose/{i}"] for i in range(50)} == {None}


def test_everyday_licence_statements(spark):
    lines = {
        "SPDX-License-Identifier: MIT": "MIT", "License: MIT": "MIT", "Licensed under the MIT license.": "MIT",
        "Distributed under the terms of the MIT License": "MIT", "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "Licensed under the BSD 3-Clause license": "BSD-3-Clause", "license: apache-2.0": "Apache-2.0",
        "the license of this car": None, "we submit to the terms": None,
    }
    rows = [(f"a{i}/x.py", f"import this\n{line}\nx = {i}") for i, line in enumerate(lines)]
    rows += [(f"b{i}/x.py", f"def f{i}(): return the car of {i}") for i in range(200)]
    found = {r.path: r.license for r in find_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [found[path] for path, _ in rows[: len(lines)]] == list(lines.values())
    assert not any(found[path] for path, _ in rows[len(lines) :])
