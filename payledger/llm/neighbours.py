"""Document quality by nearest-neighbour voting in a latent space.

What marks a text is its texture, not its topic: pairs of neighbouring bytes,
and forms of words (length, capitals, symbols, repeats) are the terms of a
weighted count vector, reduced by a truncated singular value decomposition. The
labelled vectors are broadcast, every document is compared with all of them,
and the nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm import words
from payledger.llm.samples import labelled_sample

PAIR_TERMS = 2048
FORM_TERMS = 256
TERMS = PAIR_TERMS + FORM_TERMS
LATENT = 48
# Labelled rows kept of each label; they bound the model at 1 MB.
ROWS_PER_LABEL = 2000
NEIGHBOURS = 15
_BLOCK_DOCUMENTS = 512

_PAIR_TERM = (words.mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(PAIR_TERMS)).astype(np.int32)
_CAPITAL = words.byte_class(range(0x41, 0x5B))
_SYMBOL = words.byte_class(set(range(0x21, 0x7F)) - {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *b".,;:'\"()-?"})


@dataclass
class NeighbourModel:
    """Term weights, latent axes, and the labelled vectors to vote."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(block: words.TextBlock) -> np.ndarray:
    """Counts of every term in every text of a block."""
    n = len(block)
    out = np.zeros((n, TERMS), dtype=np.float32)
    owner = np.repeat(np.arange(n), np.diff(block.offsets))
    if len(block.data) > 1:
        data = block.data.astype(np.int32)
        inner = owner[1:] == owner[:-1]
        pairs = _PAIR_TERM[(data[:-1] << 8 | data[1:])[inner]] + owner[1:][inner] * PAIR_TERMS
        out[:, :PAIR_TERMS] = np.bincount(pairs, minlength=n * PAIR_TERMS).reshape(n, PAIR_TERMS)
    found = words.find_words(block, words.NON_SPACE)
    if len(found.starts):
        hashes = words.word_hashes(block, found)
        sums = [np.concatenate(([0], np.cumsum(c[block.data]))) for c in (_CAPITAL, _SYMBOL)]
        capitals, symbols = (s[found.ends] - s[found.starts] for s in sums)
        sizes = found.ends - found.starts
        repeated = np.zeros(len(hashes), dtype=np.int64)
        for back in (1, 2, 3):
            repeated[back:] |= hashes[back:] == hashes[:-back]
        form = np.minimum(sizes // 3, 7) + 8 * np.minimum(symbols, 3) + 32 * ((capitals > 0) + (2 * capitals > sizes))
        of_word = np.repeat(np.arange(n), found.counts())
        forms = np.minimum(form, 127) + 128 * repeated + of_word * FORM_TERMS
        out[:, PAIR_TERMS:] = np.bincount(forms, minlength=n * FORM_TERMS).reshape(n, FORM_TERMS)
    return out


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log counts times term weights, pairs and forms each of length one."""
    x = np.log1p(counts) * weights
    for part in (x[:, :PAIR_TERMS], x[:, PAIR_TERMS:]):
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
    return x


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _blocks(column: pa.Array) -> Iterator[words.TextBlock]:
    """Blocks of bounded bytes and documents."""
    for at in range(0, len(column), _BLOCK_DOCUMENTS):
        for block in words.text_blocks(column.slice(at, _BLOCK_DOCUMENTS)):
            block.first += at
            yield block


def document_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each term occurs, and how many texts there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS + 1, dtype=np.int64)
        for batch in batches:
            for block in _blocks(batch.column(0)):
                total[:-1] += (term_counts(block) > 0).sum(axis=0)
                total[-1] += len(block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(total)], names=["term", "n"])

    rows = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(TERMS + 1, dtype=np.int64)
    for term, n in rows.collect():  # one row for each term
        out[term] = n
    return out[:-1], int(out[-1])


def fit_neighbours(documents: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> NeighbourModel:
    """A model from ``documents`` (doc_id, text) and their ``labels`` (doc_id, label 0 or 1).

    Term weights come from all ``documents``. Of each label at most
    ``rows_per_label`` rows are used, those whose id hashes lowest; null labels are
    left out. Without any labelled row every score is 0.5.
    """
    frequencies, total = document_frequencies(documents)
    weights = (np.log((1 + total) / (1 + frequencies)) + 0.3).astype(np.float32)
    sample = labelled_sample(documents, labels, {0: rows_per_label, 1: rows_per_label})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch.column(1)):
                rows = term_counts(block).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array([r.tobytes() for r in rows])],
                    names=["label", "counts"],
                )

    rows = sample.select("label", "text").mapInArrow(count, "label int, counts binary").collect()  # at most twice rows_per_label
    if not rows:
        return NeighbourModel(weights, np.zeros((TERMS, LATENT), np.float32), np.zeros((1, LATENT), np.float32), np.array([0.5]))
    counts = np.stack([np.frombuffer(r["counts"], np.float16) for r in rows]).astype(np.float32)
    x = _weighted(np.minimum(counts, 60000), weights)
    _, vectors = np.linalg.eigh(x.T @ x)
    axes = np.ascontiguousarray(vectors[:, ::-1][:, :LATENT], dtype=np.float32)
    return NeighbourModel(weights, axes, _unit(x @ axes), np.array([r["label"] for r in rows], dtype=np.float32))


def vote(model: NeighbourModel, counts: np.ndarray) -> np.ndarray:
    """Share of label 1 among the nearest labelled vectors, by similarity."""
    near = _unit(_weighted(counts, model.weights) @ model.axes) @ model.vectors.T
    k = min(NEIGHBOURS, near.shape[1])
    nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
    # Similarities crowd near one, so their distances decide.
    similar = np.take_along_axis(near, nearest, axis=1)
    weight = 1 / (1.001 - np.minimum(similar, 1))
    return (weight * model.labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def score_quality(documents: DataFrame, model: NeighbourModel) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with a ``score`` from 0 to 1.

    Higher means that label 1 is likelier. Null and empty texts have no terms and
    are scored like one another. Rows are independent. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch.column(1)):
                scores = vote(shared.value, term_counts(block)).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(np.clip(scores, 0, 1))],
                    names=["doc_id", "score"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
