"""Language identification by a bidirectional gated recurrent network over bytes.

The network labels every byte of a text; a document's language is the mean of its
positions' probabilities. It is trained in numpy by backpropagation through time.
Texts are cut into stretches of equal length that run side by side, each from a
fresh state, so a long text costs no more per byte than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.llm import words

HIDDEN = 8
STRETCH = 96
# Texts used for training, of each language; of each, one stretch per round.
ROWS_PER_LANGUAGE = 500
_RANK_BUCKETS = 16
ROUNDS = 40
_SIDE_BY_SIDE = 2048
UNDETERMINED = "und"


@dataclass
class Direction:
    """Weights of one direction: by byte, by state, and from state to language."""

    inputs: np.ndarray  # 257 x 3 hidden; the last row stands for no byte
    state: np.ndarray  # hidden x 3 hidden
    out: np.ndarray  # hidden x languages

    def arrays(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.out]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray


def _run(net: Direction, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after every step (steps x hidden x texts), codes being steps x texts.

    With ``keep``, also what the way back needs. A gate is (1 + tanh) / 2.
    """
    steps, n = codes.shape
    turned = np.ascontiguousarray(net.state.T)
    h = np.zeros((HIDDEN, n), dtype=np.float32)
    states, trace = np.empty((steps, HIDDEN, n), dtype=np.float32), []
    x = np.empty((3 * HIDDEN, n), dtype=np.float32)
    for t in range(steps):
        x[:] = net.inputs[codes[t]].T
        u = turned @ h
        gates, new, inner = x[: 2 * HIDDEN], x[2 * HIDDEN :], u[2 * HIDDEN :]
        gates += u[: 2 * HIDDEN]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        z, r = gates[:HIDDEN], gates[HIDDEN:]
        new += r * inner
        np.tanh(new, out=new)
        if keep:
            trace.append((h, z.copy(), r.copy(), inner, new.copy()))
        h = h - new
        h *= z
        h += new
        states[t] = h
    return states, trace


def _back(net: Direction, codes: np.ndarray, trace: list, d_states: np.ndarray) -> list[np.ndarray]:
    """Gradients of inputs and state weights from those of the states."""
    d_inputs, d_state = np.zeros_like(net.inputs), np.zeros_like(net.state)
    d_h = np.zeros_like(d_states[0])
    for t in range(len(trace) - 1, -1, -1):
        before, z, r, inner, new = trace[t]
        d_h = d_h + d_states[t]
        d_new = d_h * (1 - z) * (1 - new * new)
        d_z = d_h * (before - new) * 2 * z * (1 - z)
        d_r = d_new * inner * 2 * r * (1 - r)
        d_u = np.concatenate((d_z, d_r, d_new * r))
        np.add.at(d_inputs, codes[t], np.concatenate((d_z, d_r, d_new)).T)
        d_state += before @ d_u.T
        d_h = d_h * z + net.state @ d_u
    return [d_inputs, d_state]


def _probabilities(model: LanguageModel, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Language probabilities of every position: steps x languages x texts."""
    x = np.matmul(model.forward.out.T, ahead)
    x += np.matmul(model.backward.out.T, back[::-1])
    x += model.bias[:, None]
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def train(texts: list[bytes], labels: np.ndarray, languages: list[str], seed: int = 7) -> LanguageModel:
    """Fit the network to whole-text labels, every position bearing its text's."""
    rng = np.random.default_rng(seed)
    k = len(languages)

    def direction() -> Direction:
        return Direction(*(
            rng.normal(0, scale, shape).astype(np.float32)
            for scale, shape in ((0.3, (257, 3 * HIDDEN)), (0.3, (HIDDEN, 3 * HIDDEN)), (0.3, (HIDDEN, k)))
        ))

    model = LanguageModel(languages, direction(), direction(), np.zeros(k, dtype=np.float32))
    weights = [*model.forward.arrays(), *model.backward.arrays(), model.bias]
    means = [np.zeros_like(w) for w in weights]
    squares = [np.zeros_like(w) for w in weights]
    step = 0
    for done in range(ROUNDS):
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 128)):
            codes = np.full((STRETCH // 2, len(batch)), 256, dtype=np.int64)
            for column, i in enumerate(batch):
                start = rng.integers(0, max(1, len(texts[i]) - len(codes)))
                own = np.frombuffer(texts[i][start : start + len(codes)], np.uint8)
                codes[: len(own), column] = own
            step += 1
            rate = 0.01 * (1 - done / ROUNDS) + 0.0005
            for w, g, m, s in zip(weights, _gradients(model, codes, labels[batch]), means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def _gradients(model: LanguageModel, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    ahead, ahead_trace = _run(model.forward, codes, keep=True)
    back, back_trace = _run(model.backward, codes[::-1], keep=True)
    d = _probabilities(model, ahead, back)
    d[:, labels, np.arange(len(labels))] -= 1
    d *= ((codes < 256) / max(1, (codes < 256).sum()))[:, None].astype(np.float32)
    out = []
    for net, states, trace, d_out, seen in (
        (model.forward, ahead, ahead_trace, d, codes),
        (model.backward, back, back_trace, d[::-1], codes[::-1]),
    ):
        out += _back(net, seen, trace, np.matmul(net.out, d_out))
        out.append(np.einsum("thb,tkb->hk", states, d_out))
    return [*out, d.sum(axis=(0, 2))]


def fit_languages(
    labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, stretches: int = 3, stretch_chars: int = 4000
) -> LanguageModel:
    """A model from ``labelled`` rows (doc_id, text, lang).

    Of each language at most ``rows_per_language`` texts are used, those whose id
    hashes lowest. Each is read in ``stretches`` pieces of ``stretch_chars`` characters
    from anywhere in it, or as a whole if it is shorter. Rows without a language or text
    are left out.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    usable = labelled.where("lang is not null and length(text) > 0").select("doc_id", "lang", "text")

    def lowest(rows: DataFrame, *groups: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        return rows.withColumn("place", place).where(F.col("place") <= rows_per_language)

    # First within buckets, so that a common language is not ranked whole in one task.
    ids = usable.select("doc_id", "lang").withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(_RANK_BUCKETS)))
    chosen = lowest(lowest(ids, "lang", "bucket"), "lang").select("doc_id").distinct()
    beyond = F.greatest(F.length("text") - stretch_chars + 1, F.lit(1))
    parts = [
        F.substring("text", (F.pmod(F.xxhash64("doc_id", F.lit(i)), beyond) + 1).cast("int"), F.lit(stretch_chars))
        for i in range(stretches)
    ]
    sample = usable.join(F.broadcast(chosen), "doc_id")
    rows = sample.select("lang", "doc_id", F.explode(F.array_distinct(F.array(*parts))).alias("text")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    languages = sorted({r["lang"] for r in rows}) or [UNDETERMINED]
    labels = np.array([languages.index(r["lang"]) for r in rows], dtype=np.int64)
    return train([r["text"].encode() for r in rows], labels, languages)


def _pooled(model: LanguageModel, block: words.TextBlock) -> np.ndarray:
    """Mean probabilities over all bytes of each text."""
    sizes = np.diff(block.offsets)
    counts = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(block)), counts)
    starts = block.offsets[owner] + STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    total = np.zeros((len(block), len(model.languages)))
    data = np.concatenate((block.data, np.zeros(STRETCH, dtype=np.uint8))).astype(np.int16)
    for at in range(0, len(owner), _SIDE_BY_SIDE):
        own, low = owner[at : at + _SIDE_BY_SIDE], starts[at : at + _SIDE_BY_SIDE]
        places = low + np.arange(STRETCH)[:, None]
        inside = places < block.offsets[own + 1]
        codes = np.where(inside, data[places], 256)
        found = _probabilities(model, _run(model.forward, codes)[0], _run(model.backward, codes[::-1])[0])
        found *= inside[:, None]
        np.add.at(total, own, found.sum(axis=0).T)
    return total / np.maximum(sizes, 1)[:, None]


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every row of ``documents`` (doc_id, text).

    Columns: doc_id, ``lang_pred`` and ``score``, the mean probability of that
    language over the text's bytes. Texts without a letter, null and empty ones
    included, are ``und`` with score 0. Rows are independent. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for block in words.text_blocks(batch.column(1)):
                lettered = batch.column(2).slice(block.first, len(block)).to_numpy(zero_copy_only=False)
                found = _pooled(shared.value, block)
                best = np.where(lettered, found.argmax(axis=1), len(names) - 1)
                score = np.where(lettered, np.clip(found.max(axis=1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(block)),
                        pa.array(names[best].tolist(), pa.string()),
                        pa.array(score),
                    ],
                    names=["doc_id", "lang_pred", "score"],
                )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select(F.col("doc_id").cast("long"), "text", letters).mapInArrow(
        identify, "doc_id long, lang_pred string, score double"
    )
