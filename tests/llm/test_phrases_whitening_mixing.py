"""Phrase mining, whitening and mixing against plain versions.

All texts and vectors here are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from payledger.llm import mixing, phrases, whitening
from tests.conftest import spark

__all__ = ["spark"]

DOCUMENTS = "doc_id long, text string, lang string, source string, n long, rank int, size string"


def documents_of(spark, texts, langs=("en", "de", None), sources=("b", "a", None, "é")):
    rows = [
        (i, text, langs[i % len(langs)], sources[i % len(sources)], 1, None, "other")
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def random_texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abÑé'#", k=rng.randint(1, 3))) for _ in range(12)]
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(5, 60))
        texts.append("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", " "]) for w in words))
    return [*texts, None, "", " . ", "Ha ha HA ha " * 500, texts[0], texts[0]]


def plain_phrases(rows, min_count, top):
    """Every sequence counted, then scored and ranked one by one."""
    by_lang = defaultdict(Counter)
    for text, lang in rows:
        counts = by_lang[lang or "und"]
        low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            found = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts.update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = set()
    for lang, counts in by_lang.items():
        total = sum(n for words, n in counts.items() if len(words) == 1)
        candidates = {w: n for w, n in counts.items() if len(w) > 1 and n >= min_count}
        scored = []
        for words, a in candidates.items():
            held = any(
                100 * n >= 80 * a and any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
                for longer, n in candidates.items()
                if len(longer) > len(words)
            )
            if not held:
                cuts = [(counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))]
                score, _, (left, right) = min((2000000 * a // (x + y), k, (x, y)) for k, (x, y) in enumerate(cuts))
                scored.append((-score, -a, " ".join(words).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_counting_everything(spark, top):
    documents = documents_of(spark, random_texts())
    found = [tuple(r) for r in phrases.mine_phrases(documents, min_count=5, top=top).collect()]
    expected = plain_phrases([(r.text, r.lang) for r in documents.select("text", "lang").collect()], 5, top)
    assert len(expected) > 7 and len(found) == len(expected) and set(found) == expected


def test_phrases_of_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_a_task_merges_the_summaries_of_one_part(spark, monkeypatch):
    documents = documents_of(spark, random_texts())
    whole = {tuple(r) for r in phrases.frequent_sequences(documents, 5).collect()}
    merged = phrases._merged_survivors

    def one_part(min_count):
        merge = merged(min_count)

        def checked(batches):
            batches = list(batches)
            assert len({part for b in batches for part in b.column(0).to_pylist()}) <= 1
            yield from merge(iter(batches))

        return checked

    monkeypatch.setattr(phrases, "_PART_CHARS", 1000)
    monkeypatch.setattr(phrases, "_merged_survivors", one_part)
    assert {tuple(r) for r in phrases.frequent_sequences(documents, 5).collect()} == whole


def test_summaries_keep_whatever_is_frequent():
    """Merged in any order, and far over capacity, no frequent item is lost."""
    rng = np.random.default_rng(1)
    items = np.concatenate((rng.integers(0, 100_000, 60_000), np.repeat(np.arange(50), 40))).astype(np.uint64)
    rng.shuffle(items)
    summary = phrases.Summary(len(items) // 30 + 1)
    for part in np.array_split(items, 37):
        summary.add(*np.unique(part, return_counts=True))
    found, counts = np.unique(items, return_counts=True)
    assert set(found[counts >= 30].tolist()) <= set(summary.possible(30).tolist())
    assert 0 < summary.lost < 30 and len(summary.hashes) <= summary.capacity


def test_cross_products_of_planes():
    rng = np.random.default_rng(2)
    narrow = rng.integers(-300, 300, (1000, 5))
    narrow[:, 2] = 7
    wide = rng.integers(-(1 << 62), 1 << 62, (70, 3))
    for x in (narrow, wide, narrow[:1]):
        plain = x.astype(object)
        assert (whitening.cross_products(x) == plain.T @ plain).all()


def test_whitening_equals_plain_covariance(spark):
    rng = np.random.default_rng(4)
    rows = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    rows += [rows[0], rows[0], None, [], [1.0] * 5, [None, *rows[1][1:]], [float("nan")] * 6, [float("inf"), *rows[2][1:]]]
    table = spark.createDataFrame([(i, v, "other") for i, v in enumerate(rows)], "vec_id long, vector array<float>, n string")
    model = whitening.fit_whitening(table, components=3)
    found = {r.vec_id: r for r in whitening.whiten(table.repartition(3), model).collect()}
    assert sorted(found) == list(range(302))
    x = np.floor(256 * np.array(rows[:302], dtype=np.float64)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert (model.n, model.sums) == (300, sums.tolist())
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = ((x - sums / n) @ axes / np.sqrt(values))[:, ::-1][:, :3]
    whitened = np.array([found[i].whitened for i in range(302)])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-9)
    assert np.allclose(model.explained, values[::-1][:3] / values.sum())
    assert [found[i].deviation for i in range(302)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.abs(np.cov(whitened[:300].T, bias=True) - np.eye(3)).max() < 1e-9 and model.identity_error < 1e-9


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, vector array<double>")
    same = whitening.whiten(table, whitening.fit_whitening(table)).collect()
    assert [(r.deviation, r.whitened) for r in same] == [(0, []), (0, [])]
    nothing = table.where("false")
    assert whitening.whiten(nothing, whitening.fit_whitening(nothing)).count() == 0
    huge = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 1.0])], "vec_id long, vector array<double>")
    assert [r.deviation for r in whitening.whiten(huge, whitening.fit_whitening(huge)).collect()] == [None, None]


def test_targets_reshare_what_full_sources_leave(spark):
    sources = spark.createDataFrame([("a", 100, 5.0), ("b", 1000, 2.0), ("c", 1000, 1.0), ("d", 0, 5.0)], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.source_targets(sources, 2000.0).collect()}
    assert found == pytest.approx({"a": 200, "b": 1200, "c": 600, "d": 0})
    every = {r.source: r.target for r in mixing.source_targets(sources, 9000.0).collect()}
    assert every == pytest.approx({"a": 200, "b": 2000, "c": 2000, "d": 0})


def test_mix_follows_targets_and_is_stable(spark):
    rng = random.Random(6)
    texts = ["w " * rng.randint(0, 900) for _ in range(300)] + [None, "", " ", "w " * 30_000, "w w", "w w"]
    documents = documents_of(spark, texts)
    mixed = mixing.mix_sources(documents).cache()
    rows = mixing.words_taken(mixed).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) for r in rows)
    taken, sizes, targets = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        sizes[r.source] += r["size"]
        targets[r.source] = r.target
    assert sum(taken.values()) == int(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 4 * mixing.PACKET_WORDS for s in targets)
    # Anywhere in the mix, sources have sent words in proportion to their targets.
    half = mixed.where("finish <= 0.5").groupBy("source").agg(F.sum("words").alias("n"), F.first("target").alias("target"))
    assert all(abs(r.n - r.target / 2) <= mixing.PACKET_WORDS for r in half.collect())
    again = mixing.words_taken(mixing.mix_sources(documents_of(spark, texts).repartition(7))).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)


def test_mix_of_equal_rows_and_of_nothing(spark):
    same = spark.createDataFrame([(None, "a b", None)] * 3, "doc_id long, text string, source string")
    assert sum(r.taken for r in mixing.words_taken(mixing.mix_sources(same)).collect()) == 9
    assert mixing.words_taken(mixing.mix_sources(same.where("false"))).count() == 0
