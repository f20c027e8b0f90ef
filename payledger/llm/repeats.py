"""Removal of passages that an earlier document already has.

Two passes over the texts. The first counts fingerprints of all word windows in
a count-min sketch: every task counts its own, the counts are merged by slice,
and a cell's count is never below that of any window it stands for. The second
pass sends only windows that the sketch holds for repeated, groups them exactly
and finds the smallest document of each. No repeated window is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.llm import bits, words

WINDOW_WORDS = 13
GRAM_WORDS = 4
# Cells of each of the sketch's two rows, kept as one bit (counted twice or
# not): 32 MB a row, selective up to some hundred million fingerprints.
SKETCH_CELLS = 1 << 28
_SKETCH_ROWS = 2
# Windows of about this many bytes of text are held at once, which bounds the
# memory of a task however long the texts of a batch are.
PART_BYTES = 4_000_000
# Null ids come after all others.
_LAST = (1 << 63) - 1

_RUN_SCHEMA = "id long, text_hash long, start int, size int, print long, hashes array<long>"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long"


def _cells(prints: np.ndarray) -> list[np.ndarray]:
    """Each fingerprint's cell in every row of the sketch."""
    half = np.uint64(SKETCH_CELLS - 1)
    return [
        ((prints >> np.uint64(shift)) & half).astype(np.int64) + row * SKETCH_CELLS
        for row, shift in zip(range(_SKETCH_ROWS), (0, 32), strict=True)
    ]


def _block_windows(block: words.TextBlock) -> tuple[np.ndarray, ...]:
    """Text, place in it, fingerprint and hash of every window of a block."""
    found = words.find_words(block, words.NON_SPACE)
    hashes = words.word_hashes(block, found)
    firsts, texts = words.gram_starts(found, WINDOW_WORDS)
    # Mixed once more, since a minimum of hashes is a small number.
    prints = words.mix(words.window_minima(hashes, WINDOW_WORDS, GRAM_WORDS))
    full = words.gram_hashes(hashes, WINDOW_WORDS, 1)
    if not len(firsts):
        return texts, firsts, prints[:0], full[:0]
    return texts, firsts - found.first[texts], prints[firsts], full[firsts]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, whose last column is text, in parts of about ``PART_BYTES``."""
    for batch in batches:
        for block in words.text_blocks(batch.columns[-1], PART_BYTES):
            yield batch.slice(block.first, len(block))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        prints = []
        for block in words.text_blocks(part.column(0)):
            texts, _, found, _ = _block_windows(block)
            prints.append(found[words.run_borders(found, texts)[:-1]])
        if prints:
            yield bits.position_rows(np.concatenate(_cells(np.concatenate(prints))))


def _repeated_runs(ids: np.ndarray, text_hashes: np.ndarray, column: pa.Array, sketch: np.ndarray):
    """Windows of some texts that may be repeated, as runs of one fingerprint.

    What these texts themselves show to be repeated needs no shuffle: only a window's
    occurrence in their smallest document is sent on, with its hashes; the
    others are decided here and sent as spans without hashes. However many
    of the texts share a passage, it is sent once.
    """
    parts = []
    for block in words.text_blocks(column):
        texts, places, prints, full = _block_windows(block)
        runs = words.run_borders(prints)
        heads = prints[runs[:-1]]
        seen = np.logical_and.reduce([bits.has_bits(sketch, c) for c in _cells(heads)])
        keep = np.repeat(seen, np.diff(runs))
        parts.append((texts[keep] + block.first, places[keep], prints[keep], full[keep]))
    texts, places, prints, full = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.lexsort((ids[texts], full))
    borders = words.run_borders(full[order])
    smallest = np.repeat(ids[texts[order]][borders[:-1]], np.diff(borders))
    decided = np.zeros(len(texts), dtype=bool)
    decided[order] = ids[texts[order]] > smallest
    # Of equal windows in the smallest document, each occurrence is sent.
    runs = words.run_borders(texts, np.where(decided, 0, prints), decided, places - np.arange(len(places)))
    heads, sizes = runs[:-1], np.diff(runs)
    sent = ~decided[heads]
    # Decided spans only pass through, so they are dealt out evenly.
    spread = words.mix(text_hashes.view(np.uint64)[texts[heads]] + np.arange(len(heads), dtype=np.uint64))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids[texts[heads]]),
            pa.array(text_hashes[texts[heads]]),
            pa.array(places[heads].astype(np.int32)),
            pa.array(sizes.astype(np.int32)),
            pa.array(words.signed(np.where(sent, prints[heads], spread))),
            words.list_array(words.signed(full[~decided]), np.where(sent, sizes, 0)),
        ],
        names=["id", "text_hash", "start", "size", "print", "hashes"],
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words inside their repeated windows."""
    for batch in batches:
        doc_ids, column, spans = batch.columns
        owners = np.repeat(np.arange(len(batch)), np.diff(spans.offsets.to_numpy()))
        inner = spans.flatten()
        starts = inner.field("start").to_numpy().astype(np.int64)
        ends = starts + inner.field("size").to_numpy() + WINDOW_WORDS - 1
        for block in words.text_blocks(column):
            found = words.find_words(block, words.NON_SPACE)
            own = (owners >= block.first) & (owners < block.first + len(block))
            base = found.first[owners[own] - block.first]
            depth = np.zeros(len(found.starts) + 1, dtype=np.int64)
            np.add.at(depth, base + starts[own], 1)
            np.add.at(depth, base + ends[own], -1)
            keep = np.cumsum(depth[:-1]) == 0
            kept = np.concatenate(([0], np.cumsum(keep)))[found.first]
            counts = found.counts().astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    doc_ids.slice(block.first, len(block)),
                    words.joined_words(block, found, keep).cast(pa.string()),
                    pa.array(counts),
                    pa.array(counts - np.diff(kept)),
                ],
                names=["doc_id", "text", "n_words", "n_removed"],
            )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Texts of ``documents`` (doc_id, text) without passages of earlier ones.

    Words are runs of anything but ASCII white space, unchanged. A word goes if
    it lies in a run of 13 words that also starts in a document with a smaller
    doc_id; runs are those of the input, whatever is removed elsewhere.

    One row per input row: doc_id, ``text`` (remaining words joined by single
    spaces), ``n_words`` before and ``n_removed``. Null and empty texts give an
    empty text. Rows that share a doc_id don't remove each other's words, and a
    null doc_id counts as larger than all others. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text").withColumns(
        {"id": F.coalesce(F.col("doc_id"), F.lit(_LAST)), "text_hash": F.xxhash64("text")}
    )
    sketch = documents.sparkSession.sparkContext.broadcast(
        bits.shared_bits(
            docs.select("text").mapInArrow(_count, bits.POSITIONS_SCHEMA),
            _SKETCH_ROWS * SKETCH_CELLS,
            2,
        )
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            ids, hashes, texts = part.columns
            yield _repeated_runs(ids.to_numpy(), hashes.to_numpy(), texts, sketch.value)

    runs = docs.select("id", "text_hash", "text").mapInArrow(scan, _RUN_SCHEMA)
    return _without_repeats(docs, runs)


def _without_repeats(docs: DataFrame, runs: DataFrame) -> DataFrame:
    # Equal windows have equal fingerprints, so both together identify a window
    # and the runs can be dealt out by fingerprint before they are opened.
    windows = runs.repartition("print").select(
        "id", "text_hash", "start", "size", "print", F.posexplode_outer("hashes").alias("offset", "hash")
    )
    first = F.min("id").over(Window.partitionBy("print", "hash"))
    spans = (
        windows.withColumn("first", first)
        .where("hash is null or first < id")
        .select(
            "id",
            "text_hash",
            (F.col("start") + F.coalesce("offset", F.lit(0))).alias("start"),
            F.when(F.col("hash").isNull(), F.col("size")).otherwise(1).alias("size"),
        )
        .groupBy("id", "text_hash")
        .agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    )
    nothing = F.array().cast("array<struct<start:int,size:int>>")
    return (
        docs.join(spans, ["id", "text_hash"], "left")
        .select("doc_id", "text", F.coalesce("spans", nothing).alias("spans"))
        .mapInArrow(_cut, _RESULT_SCHEMA)
    )
