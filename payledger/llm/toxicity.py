"""Toxicity of texts whose insults may be disguised.

Disguised words are taken for what a noisy channel made of plain ones: letters
became look-alike digits, symbols or letters of other scripts, were starred out,
repeated, or set apart by spaces or points. Viterbi
decoding of each such word's lattice, under a language model of neighbouring
bytes in the whole corpus, restores the likeliest plain word; in spaced-out letters
it also places the breaks between words. Plain and restored
words are then looked up by whole word and by stem in a lexicon learned from
labelled texts, and the share of words found gives the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm import words
from payledger.llm.samples import labelled_sample
from payledger.operators.keys import materialize

# Letters that digits and symbols stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
# Letters of other scripts that look Latin, in words that also have Latin letters.
FOREIGN_LOOKALIKES = str.maketrans("аеорсухіјѕԁһкмтвнАВЕКМНОРСТУХІЈЅαορυινκ", "aeopcyxijsdhkmtbhabekmhopctyxijsaopuivk")
VOWELS = b"aeiou"  # what a star inside a word may stand for
_SWAP, _DROP = -1.0, -0.5  # log probabilities of a disguised and a repeated letter
STEM_BYTES = (4, 5, 6, 7, 8)
# Labelled rows used of each label, half of them to find words, half to weigh them.
TOXIC_ROWS, CLEAN_ROWS = 3000, 6000
# A word or stem must be in this share of the toxic texts, and this many times as
# common there as in clean ones.
MIN_SHARE, MIN_RATIO = 0.02, 20

_LETTER = words.byte_class({*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)})
_DISGUISE = words.byte_class({ord(c) for c in [*LOOKALIKES, "*"]})
_LATIN = words.byte_class({*range(0x41, 0x5B), *range(0x61, 0x7B)})
_FOREIGN = words.byte_class(range(0xCE, 0xD5))  # first bytes of Greek and Cyrillic letters
_SEPARATOR = words.byte_class(b".-_*/,~")
# What may stand around a word without being part of it.
_PUNCTUATION = words.byte_class({c for c in range(0x21, 0x7F) if not chr(c).isalnum()} - {ord(c) for c in "@$|+"})
_FILTER_BITS = 20
# Longest known word in spaced-out letters, and the log probability of an unknown one.
_WORD_BYTES, _UNKNOWN = 24, -2.0


@dataclass
class ToxicityModel:
    """Byte transitions, the lexicon's hashes, and weights of the final score."""

    transitions: np.ndarray
    lexicon: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.array([-3.0, 0.0, 0.0]))
    known: dict[int, float] = field(default_factory=dict)  # log probabilities of common words, by hash
    restored: dict[tuple[bytes, bool], bytes] = field(default_factory=dict)


def restore(word: bytes, transitions: list[list[float]], drop: bool = True) -> bytes:
    """The likeliest plain word behind ``word``, by Viterbi decoding.

    States are last bytes. Each source byte keeps itself or becomes a letter it
    looks like; with ``drop``, a repeat of its predecessor may be dropped.
    """
    letters = bytearray()
    scores: dict[int, float] = {0x20: 0.0}
    steps: list[dict[int, tuple[int, bool]]] = []  # where each state came from, and whether with a new letter

    def settle(state: int) -> None:
        """Write down the path to ``state``."""
        path = bytearray()
        for origin in reversed(steps):
            last, new = origin[state]
            if new:
                path.append(state)
            state = last
        letters.extend(reversed(path))
        steps.clear()

    swaps = {ord(c): [(ord(o), _SWAP) for o in others] for c, others in LOOKALIKES.items()}
    before = -1
    for code in word.lower():
        repeated = drop and code == before
        before = code
        if len(scores) == 1 and code not in swaps and not repeated:
            # One way only: what came before is settled, and scores start anew.
            settle(next(iter(scores)))
            letters.append(code)
            scores = {code: 0.0}
            continue
        reached: dict[int, float] = {}
        origin: dict[int, tuple[int, bool]] = {}
        for last, score in scores.items():
            ways = [(o, score + cost + transitions[last][o], True) for o, cost in swaps.get(code, [(code, 0.0)])]
            if repeated:
                ways.append((last, score + _DROP, False))
            for state, total, new in ways:
                if state not in reached or total > reached[state]:
                    reached[state], origin[state] = total, (last, new)
        steps.append(origin)
        scores = reached
    settle(max(scores, key=lambda last: (scores[last] + transitions[last][0x20], last)))
    return bytes(letters)


def split_words(letters: bytes, transitions: list[list[float]], known: dict[int, float]) -> bytes:
    """``letters`` with spaces at the likeliest word breaks, by Viterbi decoding.

    Words are ``known`` ones or any others, which the byte transitions weigh.
    """
    n = len(letters)
    block = words.TextBlock(0, np.frombuffer(letters, np.uint8), np.array([0, n]))
    hashes = words.SpanHashes(block, words.LOWER)
    starts = np.arange(n)
    ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
    for size in range(1, min(n, _WORD_BYTES) + 1):
        found = hashes(starts[: n - size + 1], starts[: n - size + 1] + size) + np.uint64(1)
        for start, code in enumerate(words.signed(found).tolist()):
            if code in known:
                ending[start + size].append((start, known[code]))
    # Best score at a break after each letter, with the word's start; and inside an unknown word.
    breaks, inside = [(0.0, 0)], (-np.inf, 0)
    for i, code in enumerate(letters):
        fresh = (breaks[i][0] + _UNKNOWN + transitions[0x20][code], i)
        inside = max(fresh, (inside[0] + transitions[letters[i - 1]][code], inside[1])) if i else fresh
        ways = [(breaks[start][0] + score, start) for start, score in ending[i + 1]]
        breaks.append(max([(inside[0] + transitions[code][0x20], inside[1]), *ways]))
    parts, end = [], n
    while end:
        start = breaks[end][1]
        parts.append(letters[start:end])
        end = start
    return b" ".join(reversed(parts))


def byte_transitions(documents: DataFrame) -> np.ndarray:
    """Log probability of each lower-case byte after another, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for block in words.text_blocks(batch.column(0)):
                plain = np.where(_LETTER[block.data], words.LOWER[block.data], 0x20).astype(np.int64)
                total += np.bincount(plain[:-1] << 8 | plain[1:], minlength=1 << 16)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["pair", "n"])

    counts = np.full((256, 256), 0.01)
    pairs = documents.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    for pair, n in pairs.collect():  # one row for each pair of bytes
        counts[pair >> 8, pair & 255] += n
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def _trimmed(data: np.ndarray, found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Borders of words without the punctuation around them; punctuation alone stays."""
    core = np.flatnonzero(~_PUNCTUATION[data] & words.NON_SPACE[data])
    first, last = np.searchsorted(core, found.starts), np.searchsorted(core, found.ends) - 1
    some = first <= last
    starts, ends = found.starts.copy(), found.ends.copy()
    starts[some], ends[some] = core[first[some]], core[last[some]] + 1
    return starts, ends


def _disguised(block: words.TextBlock) -> list[tuple[int, bytes, bool]]:
    """Words of a block that look disguised: the text they are in, the word, and
    whether its letters were set apart."""
    found = words.find_words(block, words.NON_SPACE)
    data = block.data
    letter, disguise = _LETTER[data], _DISGUISE[data]
    odd = np.zeros(len(data) + 1, dtype=np.int64)
    if len(data) > 2:
        # A look-alike beside a letter, or a letter three times in a row.
        odd[1:-1] = (disguise[:-1] & letter[1:]) | (letter[:-1] & disguise[1:])
        low = words.LOWER[data]
        odd[1:-2] |= letter[:-2] & (low[:-2] == low[1:-1]) & (low[1:-1] == low[2:])
    starts, ends = _trimmed(data, found)
    sizes = ends - starts

    def inside(marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each word has."""
        total = np.concatenate(([0], np.cumsum(marks)))
        return total[ends] - total[starts]

    total = np.cumsum(odd)
    foreign = inside(_FOREIGN[data])
    mixed = (foreign > 0) & (inside(_LATIN[data]) > 0) if foreign.any() else foreign > 0
    # Letters between separators: every other character is one.
    apart = np.zeros(len(data), dtype=bool)
    if len(data) > 2:
        single = letter | disguise & ~_SEPARATOR[data]
        apart[1:-1] = _SEPARATOR[data][1:-1] & single[:-2] & single[2:]
    spelled = (sizes >= 5) & (2 * inside(apart) + 1 == sizes)
    suspicious = np.flatnonzero(((total[ends - 1] - total[starts] > 0) | mixed) & ~spelled)
    owner = np.repeat(np.arange(len(block)), found.counts())
    raw = data.tobytes()
    out = [(int(owner[i]), raw[starts[i] : ends[i]], False) for i in suspicious.tolist()]
    out += [(int(owner[i]), raw[starts[i] : ends[i] : 2], True) for i in np.flatnonzero(spelled).tolist()]
    # Letters spaced out: three or more words of one character each.
    single = (sizes == 1) & (letter | disguise)[starts] if len(sizes) else sizes == 1
    runs = words.run_borders(single, owner)
    for low, high in zip(runs[:-1].tolist(), runs[1:].tolist(), strict=True):
        if high - low >= 3 and single[low]:
            out.append((int(owner[low]), data[starts[low:high]].tobytes(), True))
    return out


def _features(block: words.TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of whole words and stems, each with the words and texts they are in."""
    found = words.find_words(block, words.ALPHANUMERIC)
    hashes = words.SpanHashes(block, words.LOWER)
    owner = np.repeat(np.arange(len(block)), found.counts())
    every = np.arange(len(found.starts))
    yield hashes(found.starts, found.ends) + np.uint64(1), every, owner
    for size in STEM_BYTES:
        longer = np.flatnonzero(found.ends - found.starts > size)
        starts = found.starts[longer]
        yield hashes(starts, starts + size), longer, owner[longer]


def _plain(
    model: ToxicityModel, transitions: list[list[float]], word: bytes, spaced: bool, test: Callable
) -> bytes:
    """What is behind a disguised word: with its double letters if the lexicon has it so."""
    if not word.isascii():
        word = word.decode(errors="replace").translate(FOREIGN_LOOKALIKES).encode()
    low = word.lower()
    if b"*" in low.strip(b"*") and len(low) <= _WORD_BYTES:
        # The vowel that makes it a known word, or else the first.
        filled = [low.replace(b"*", bytes([v])) for v in VOWELS]
        plain = [_plain(model, transitions, w, spaced, test) for w in filled]
        return next((w for w in plain if _is_known(w, test)), plain[0])
    repeats = any(a == b for a, b in zip(low, low[1:]))
    options = list(dict.fromkeys(restore(word, transitions, drop) for drop in ((True, False) if repeats else (True,))))
    if spaced:
        options = [split_words(o, transitions, model.known) for o in options]
    return next((o for o in options if len(options) > 1 and _is_known(o, test)), options[0])


def _is_known(text: bytes, test: Callable) -> bool:
    """Whether a text has a word or stem of the lexicon."""
    block = words.TextBlock(0, np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    return any(test(hashes).any() for hashes, _, _ in _features(block))


def _with_restored(
    model: ToxicityModel, block: words.TextBlock, test: Callable
) -> Iterator[tuple[words.TextBlock, np.ndarray]]:
    """The block itself, and its restored words as one text each, with their texts."""
    yield block, np.arange(len(block))
    disguised = _disguised(block)
    if not disguised:
        return
    if len(model.restored) > 200_000:
        model.restored.clear()
    plain, transitions = [], model.transitions.tolist()
    for _, word, spaced in disguised:
        if (word, spaced) not in model.restored:
            model.restored[word, spaced] = _plain(model, transitions, word, spaced, test)
        plain.append(model.restored[word, spaced])
    data = np.frombuffer(b"".join(plain), np.uint8)
    offsets = np.concatenate(([0], np.cumsum([len(w) for w in plain])))
    yield words.TextBlock(0, data, offsets), np.array([i for i, _, _ in disguised])


def _lookup(lexicon: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Fast test of many hashes against few."""
    shift = np.uint64(64 - _FILTER_BITS)
    possible = np.zeros(1 << _FILTER_BITS, dtype=bool)
    possible[(lexicon >> shift).astype(np.int64)] = True

    def test(hashes: np.ndarray) -> np.ndarray:
        hit = possible[(hashes >> shift).astype(np.int64)]
        near = np.flatnonzero(hit)
        hit[near] = np.isin(hashes[near], lexicon)
        return hit

    return test


def _measures(model: ToxicityModel, block: words.TextBlock, test: Callable) -> np.ndarray:
    """What the score weighs, for each text: whether, and how densely, it has lexicon words."""
    hits = np.zeros(len(block))
    total = np.zeros(len(block))
    for part, texts in _with_restored(model, block, test):
        toxic = None
        for hashes, places, owner in _features(part):
            if toxic is None:
                toxic, owners = np.zeros(len(hashes), dtype=bool), texts[owner]
                if part is block:
                    total += np.bincount(owners, minlength=len(block))
            toxic[places[test(hashes)]] = True
        hits += np.bincount(owners[toxic], minlength=len(block))
    return np.stack((np.ones(len(block)), np.minimum(hits, 3) / 3, np.minimum(100 * hits / (total + 20), 2)), axis=1)


def _text_counts(texts: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """In how many different texts each word or stem occurs, of ``known`` ones only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = None if known is None else _lookup(known)
        for batch in batches:
            for block in words.text_blocks(batch.column(0)):
                parts = []
                for hashes, _, owner in _features(block):
                    keep = slice(None) if test is None else test(hashes)
                    parts.append(np.stack((hashes[keep], owner[keep].astype(np.uint64))))
                once = np.unique(np.concatenate(parts, axis=1), axis=1)[0]
                found, n = np.unique(once, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.signed(found)), pa.array(n)], names=["hash", "n"])

    distinct = texts.select("text").where("text is not null").distinct()
    return distinct.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, clean_rows: int = CLEAN_ROWS
) -> ToxicityModel:
    """A model from ``documents`` (doc_id, text) and their ``labels`` (doc_id, label 0 or 1).

    The language model comes from all ``documents``. Of labelled ones at most
    ``toxic_rows`` and ``clean_rows`` are used, those whose id hashes lowest; rows
    without a label are left out. Without toxic rows nothing scores high.
    """
    sample = materialize(labelled_sample(documents, labels, {1: toxic_rows, 0: clean_rows}))
    first = sample.where("half = 1")
    sizes = {r["label"]: r["n"] for r in first.select("label", "text").distinct().groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    # At most what the sampled toxic texts can share between them.
    common = _text_counts(first.where("label = 1")).where(F.col("n") >= max(3, MIN_SHARE * toxic)).collect()
    counts = {r["hash"]: r["n"] for r in common}
    known = np.array(sorted(counts), dtype=np.int64).view(np.uint64)
    rivals = {r["hash"]: r["n"] for r in _text_counts(first.where("label = 0"), known).collect()}
    lexicon = [h for h, n in counts.items() if n * (clean + 1) >= MIN_RATIO * (rivals.get(h, 0) + 0.5) * (toxic + 1)]
    model = ToxicityModel(byte_transitions(documents), np.sort(np.array(lexicon, dtype=np.int64).view(np.uint64)))
    every = sum(counts.values()) + sum(rivals.values())
    model.known = {h: float(np.log((n + rivals.get(h, 0)) / every)) for h, n in counts.items()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = _lookup(model.lexicon)
        for batch in batches:
            for block in words.text_blocks(batch.column(0)):
                found = _measures(model, block, test)
                labels = batch.column(1).slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([labels, *(pa.array(c) for c in found.T[1:])], names=["label", "a", "b"])

    second = sample.where("half = 0").select("text", "label").mapInArrow(measure, "label int, a double, b double")
    rows = np.array([tuple(r) for r in second.collect()], dtype=float).reshape(-1, 3)  # about half of the sample
    if len(set(rows[:, 0])) == 2:
        model.weights = _logistic(np.column_stack((np.ones(len(rows)), rows[:, 1:])), rows[:, 0])
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w = w + np.linalg.solve(curve, slope)
    return w


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with a toxicity ``score`` from 0 to 1.

    Null and empty texts score like texts without any lexicon word. Rows are
    independent. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = _lookup(shared.value.lexicon)
        for batch in batches:
            for block in words.text_blocks(batch.column(1)):
                reached = _measures(shared.value, block, test) @ shared.value.weights
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(1 / (1 + np.exp(-reached)))],
                    names=["doc_id", "score"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
