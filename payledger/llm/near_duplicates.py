"""Near-duplicate documents by b-bit MinHash.

Documents with equal shingle sets are one node. Every node gets 128 MinHash
minima; four at a time form a band, and nodes that share a band are candidates.
Of each minimum two bits are kept, and candidates whose packed bits agree too
rarely for the threshold, after correction for chance, are dropped. The rest is
confirmed on the full shingle sets, and confirmed links are joined to classes.

A band may hold any number of nodes, so its pairs are never all made. In a few
turns, each node is compared with one other per band, drawn anew every turn. Only
nodes that this leaves in different classes are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.llm import bits, words
from payledger.operators.components import connected_components
from payledger.operators.keys import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
KEPT_BITS = 2
# An estimate from 128 minima is off by 0.042 at a similarity of 0.8; pairs
# five such errors below the threshold are dropped without a look at their sets.
ESTIMATE_MARGIN = 0.21
# Rounds of comparison with one node per band before any pairs are made.
HUB_TURNS = 2
# Nodes that share a band and stay unlinked are told apart by longer signatures:
# 2,048 single bits, off by 0.013 at a similarity of 0.8.
FINE_HASHES, FINE_MARGIN = 2048, 0.066
# Bits of the set that says whose shingles to send: 16 MB.
NEEDED_BITS = 1 << 27

_FACTORS = words.mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_PACKED = HASHES * KEPT_BITS // 64
_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, set_id binary, bands array<long>, packed array<long>"
)


def _shingle_sets(block: words.TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a block's texts, end to end, and how many each has."""
    found = words.find_words(block, words.NON_SPACE)
    hashes = words.word_hashes(block, found, words.LOWER)
    grams = words.gram_hashes(hashes, size)
    sets = []
    for low, high in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if high - low >= size:
            own = np.sort(grams[low : high - size + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            # Shorter texts are one shingle of all their words, empty ones none.
            sets.append(words.gram_hashes(hashes[low:high], high - low) if high > low else hashes[:0])
    counts = np.array([len(s) for s in sets], dtype=np.int64)
    return np.concatenate(sets), counts


def _signatures(ids: pa.Array, block: words.TextBlock, size: int) -> pa.RecordBatch:
    shingles, counts = _shingle_sets(block, size)
    filled = np.flatnonzero(counts)
    firsts = (np.cumsum(counts) - counts)[filled]
    minima = np.zeros((len(filled), HASHES), dtype=np.uint64)
    keys = np.zeros((len(filled), 2), dtype=np.uint64)
    if len(filled):
        for i, factor in enumerate(_FACTORS):
            minima[:, i] = np.minimum.reduceat(shingles * factor, firsts)
        for i, salt in enumerate((np.uint64(11), np.uint64(13))):
            keys[:, i] = np.add.reduceat(words.mix(shingles * salt), firsts)
    minima = words.mix(minima)
    bands = words.gram_hashes(
        np.concatenate((minima.reshape(-1, BAND_ROWS), np.tile(np.arange(BANDS, dtype=np.uint64), len(filled))[:, None]), 1).reshape(-1),
        BAND_ROWS + 1,
    )[:: BAND_ROWS + 1]
    low = (minima & np.uint64((1 << KEPT_BITS) - 1)).reshape(len(filled), _PACKED, HASHES // _PACKED)
    shifts = np.arange(low.shape[2], dtype=np.uint64) * np.uint64(KEPT_BITS)
    packed = np.bitwise_or.reduce(low << shifts, axis=2)
    present = (counts > 0).astype(np.int64)
    set_ids = np.full(len(block), None, dtype=object)
    set_ids[filled] = [k.tobytes() for k in keys]
    return pa.RecordBatch.from_arrays(
        [
            ids.slice(block.first, len(block)),
            pa.array(counts),
            pa.array(set_ids, pa.binary()),
            words.list_array(words.signed(bands), present * BANDS),
            words.list_array(words.signed(packed.reshape(-1)), present * _PACKED),
        ],
        names=["doc_id", "n_shingles", "set_id", "bands", "packed"],
    )


def _fine_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit each of many minima, for sets that short signatures can't tell apart."""
    factors = words.mix(np.arange(HASHES + 1, HASHES + FINE_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    shifts = np.arange(64, dtype=np.uint64)
    for batch in batches:
        lists = batch.column(1)
        bounds = lists.offsets.to_numpy()
        shingles = lists.values.to_numpy().view(np.uint64)[bounds[0] : bounds[-1]]
        low = np.empty((len(batch), FINE_HASHES), dtype=np.uint64)
        for i, factor in enumerate(factors):
            low[:, i] = words.mix(np.minimum.reduceat(shingles * factor, bounds[:-1] - bounds[0])) & np.uint64(1)
        packed = np.bitwise_or.reduce(low.reshape(len(batch), -1, 64) << shifts, axis=2)
        lengths = np.full(len(batch), FINE_HASHES // 64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), words.list_array(words.signed(packed.reshape(-1)), lengths)], names=["node", "fine"]
        )


def _estimated(a: str, b: str) -> Column:
    """Similarity from packed bits: the share of equal minima beyond chance."""
    lanes = "6148914691236517205L"  # every second bit
    unequal = " + ".join(
        f"bit_count((({a}[{i}] ^ {b}[{i}]) | shiftrightunsigned({a}[{i}] ^ {b}[{i}], 1)) & {lanes})"
        for i in range(_PACKED)
    )
    chance = 0.5**KEPT_BITS
    return F.expr(f"(1 - ({unequal}) / {HASHES}.0D - {chance}D) / (1 - {chance}D)")


def _finely_estimated(a: str, b: str) -> Column:
    unequal = " + ".join(f"bit_count({a}[{i}] ^ {b}[{i}])" for i in range(FINE_HASHES // 64))
    return F.expr(f"1 - 2 * ({unequal}) / {FINE_HASHES}.0D")


def _needed_bit(ids: np.ndarray) -> np.ndarray:
    return (words.mix(ids.view(np.uint64)) % np.uint64(NEEDED_BITS)).astype(np.int64)


def _stored_sets(nodes: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """Full shingle sets of ``nodes`` (node, doc_id): node, shingles."""

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield bits.position_rows(_needed_bit(batch.column(0).to_numpy()))

    wanted = documents.sparkSession.sparkContext.broadcast(
        bits.shared_bits(nodes.select("doc_id").mapInArrow(positions, bits.POSITIONS_SCHEMA), NEEDED_BITS, 1)
    )

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            chosen = batch.filter(pa.array(bits.has_bits(wanted.value, _needed_bit(batch.column(0).to_numpy()))))
            for block in words.text_blocks(chosen.column(1)):
                values, counts = _shingle_sets(block, size)
                yield pa.RecordBatch.from_arrays(
                    [
                        chosen.column(0).slice(block.first, len(block)),
                        words.list_array(words.signed(values), counts),
                    ],
                    names=["doc_id", "shingles"],
                )

    found = documents.mapInArrow(shingles, "doc_id long, shingles array<long>")
    return materialize(found.join(nodes.select("node", "doc_id"), "doc_id").select("node", "shingles"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    total = F.size("of_a") + F.size("of_b") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * total).select("a", "b")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Classes of near-duplicate ``documents`` (doc_id, text).

    A text's words are its runs of anything but ASCII white space, in ASCII
    lower case; its set holds the distinct runs of ``shingle_words`` words, or all
    words as one when there are fewer. Two documents are linked when their sets
    share at least ``min_percent`` of their union. Of links at exactly 80 percent,
    banding misses about one in twenty million.

    One row per input row: doc_id, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links, its own included) and ``kept`` (whether that is
    this document). Null and empty texts, and texts of white space, are linked
    with nothing. Rows that share a doc_id should be one document: all of them are
    kept or none. Null ids never name a class that has another id. Other columns
    are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    keyed = docs.where("doc_id is not null")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.text_blocks(batch.column(1)):
                yield _signatures(batch.column(0), block, shingle_words)

    rows = materialize(docs.mapInArrow(scan, _SIGNATURE_SCHEMA))
    nodes = materialize(
        rows.where("set_id is not null and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("packed").alias("packed"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    links = _links(nodes, keyed, shingle_words, min_percent)
    classes = nodes.select("set_id", "node", "doc_id").join(connected_components(links), "node")
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(smallest, "component").select("set_id", "component_id")
    copies = nodes.select("set_id", F.col("doc_id").alias("first_copy")).join(named, "set_id", "left")
    component = F.coalesce("component_id", "first_copy", "doc_id")
    # A key of their own spreads the rows without a set over all tasks.
    alone = F.concat(F.lit("none "), F.coalesce(F.col("doc_id"), F.lit(0)).cast("string")).cast("binary")
    return (
        rows.select("doc_id", "n_shingles", F.coalesce("set_id", alone).alias("set_id"))
        .join(copies, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _links(nodes: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links that hold every class of similar nodes together."""
    banded = nodes.select("node", "packed", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = materialize(banded.join(crowded.select("band"), "band"))
    sets = _stored_sets(
        members.select("node").distinct().join(nodes.select("node", "doc_id"), "node"), documents, size
    )
    near = _estimated("x.packed", "y.packed") >= percent / 100 - ESTIMATE_MARGIN
    links = None
    for turn in range(HUB_TURNS):
        unsettled = _unsettled(members, links)
        # Another node for every band and turn, so that outliers of a class meet
        # many of its nodes and few are left for the last comparison.
        rank = F.xxhash64("node", "band", F.lit(turn))
        hubs = unsettled.groupBy("band").agg(F.min_by(F.struct("node", "component", "packed"), rank).alias("y"))
        pairs = (
            unsettled.alias("x")
            .join(hubs, "band")
            .where((F.col("x.component") != F.col("y.component")) & near)
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        )
        found = _confirmed(pairs.distinct(), sets, percent)
        links = materialize(found if links is None else links.unionByName(found))
    rest = _unsettled(members, links)
    fine = sets.join(rest.select("node").distinct(), "node", "left_semi").mapInArrow(
        _fine_signatures, "node long, fine array<long>"
    )
    rest = materialize(rest.join(fine, "node").join(nodes.select("node", "bands"), "node"))
    apart = (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
    nearer = _finely_estimated("x.fine", "y.fine") >= percent / 100 - FINE_MARGIN
    # A pair is made in the first of the bands that it shares.
    first = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band")
    across = (
        rest.alias("x")
        .join(rest.alias("y"), (F.col("x.band") == F.col("y.band")) & apart & near & nearer & first)
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    return materialize(links.unionByName(_confirmed(across, sets, percent)))


def _unsettled(members: DataFrame, links: DataFrame | None) -> DataFrame:
    """``members`` of bands with nodes of several classes, with those classes."""
    if links is None:
        return members.withColumn("component", F.col("node"))
    placed = members.join(connected_components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    several = (
        placed.groupBy("band")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
    )
    return materialize(placed.join(several.select("band"), "band"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one of each class of near duplicates, the smallest doc_id.

    Columns are unchanged. Documents without words all stay, and so do rows
    without a doc_id.
    """
    dropped = near_duplicates(documents).where("not kept and doc_id is not null").select(F.col("doc_id").alias("_dropped")).distinct()
    return documents.join(dropped, documents["doc_id"].cast("long") == dropped["_dropped"], "left_anti")
