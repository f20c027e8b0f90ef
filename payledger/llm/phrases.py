"""Phrases that recur, with how firmly their words belong together.

The first pass finds which word sequences can be frequent at all. Every task sends
its counts on as a summary for each hash partition, where the summaries are merged
by the rule of Misra and Gries: with more counters than the partition's occurrences
divided by the threshold, every sequence that reaches the threshold keeps a counter.
The longest sequences need none, since both shorter ones inside them must survive.
The second pass counts the surviving sequences exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger.llm import bits, words
from payledger.operators.keys import materialize

MAX_WORDS = 4
MIN_COUNT = 30
TOP_PHRASES = 2000
# A phrase goes if a longer one holds it in this share of its occurrences.
CONTAINED_PERCENT = 80

# Counters for each occurrence that a summary may lose; more of them let fewer rare
# sequences survive.
_SLACK = 4
# Characters of text for each hash partition, which bound the memory of a summary.
_PART_CHARS = 1 << 23
# Survivors are marked in a bit set of 32 MB. Beyond some ten million of them it lets
# more sequences through to the exact count, with the same result.
_SURVIVOR_BITS = 1 << 28
_RANK_BUCKETS = 16

_PIECE_ENDS = {*b".,;:!?", *range(0x0A, 0x0E)}
_PIECE_END = words.byte_class(_PIECE_ENDS)
_WORD = words.byte_class(set(range(256)) - _PIECE_ENDS - {0x20, 0x09})

_SUMMARY_SCHEMA = "part int, mass long, hashes binary, counts binary"
_COUNT_SCHEMA = "lang string, phrase string, size int, n long"


def _words(block: words.TextBlock) -> tuple[words.Words, np.ndarray]:
    """Words of a block and their hashes."""
    found = words.find_words(block, _WORD)
    return found, words.word_hashes(block, found, words.LOWER)


def _sequences(
    block: words.TextBlock, found: words.Words, hashes: np.ndarray, langs: np.ndarray, longest: int = MAX_WORDS
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length's word sequences inside pieces: length, first words, hashes."""
    owner = np.repeat(np.arange(len(block)), found.counts())
    # Grows at every end of a piece or a text, so it is equal inside pieces only.
    ends = np.concatenate(([0], np.cumsum(_PIECE_END[block.data])))
    piece = ends[found.starts] + owner
    for size in range(1, longest + 1):
        grams = words.gram_hashes(hashes, size)
        first = np.flatnonzero(piece[: len(grams)] == piece[size - 1 :]) if len(grams) else np.empty(0, np.int64)
        yield size, first, grams[first] ^ langs[owner[first]]


def _local_summaries(parts: int):
    """Each block's counts, split by hash partition; a part's occurrences come first."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_numpy().view(np.uint64)
            for block in words.text_blocks(batch.column(1)):
                own = langs[block.first : block.first + len(block)]
                shorter = _sequences(block, *_words(block), own, MAX_WORDS - 1)
                found, counts = np.unique(np.concatenate([h for *_, h in shorter]), return_counts=True)
                part = ((found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                borders = words.run_borders(part) if len(part) else np.zeros(1, np.int64)
                heads = pa.array(part[borders[:-1]])
                mass = np.add.reduceat(counts, borders[:-1]) if len(part) else counts
                cut = list(zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True))
                few = counts.astype(np.int32)
                nothing = pa.nulls(len(cut), pa.binary())
                yield pa.RecordBatch.from_arrays([heads, pa.array(mass), nothing, nothing], names=["part", "mass", "hashes", "counts"])
                yield pa.RecordBatch.from_arrays(
                    [
                        heads,
                        pa.nulls(len(cut), pa.int64()),
                        pa.array([found[a:b].tobytes() for a, b in cut], pa.binary()),
                        pa.array([few[a:b].tobytes() for a, b in cut], pa.binary()),
                    ],
                    names=["part", "mass", "hashes", "counts"],
                )

    return summarise


class Summary:
    """A Misra-Gries summary that other summaries are merged into.

    ``capacity`` counters for ``mass`` occurrences in all: whatever is dropped
    occurred at most ``lost`` times, which is below mass / capacity.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.lost = capacity, 0
        self.hashes, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_waiting = 0

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self._waiting.append((hashes, counts))
        self._n_waiting += len(hashes)
        if self._n_waiting > self.capacity:
            self.merge()

    def merge(self) -> None:
        """Add up what waits; then lower all counters until they fit."""
        hashes, counts = (np.concatenate(c) for c in zip((self.hashes, self.counts), *self._waiting, strict=True))
        self._waiting, self._n_waiting = [], 0
        if not len(hashes):
            return
        order = np.argsort(hashes)
        heads = words.run_borders(hashes[order])[:-1]
        hashes, counts = hashes[order][heads], np.add.reduceat(counts[order], heads)
        if len(counts) > self.capacity:
            cut = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            self.lost += cut
            counts = counts - cut
            hashes, counts = hashes[counts > 0], counts[counts > 0]
        self.hashes, self.counts = hashes, counts

    def possible(self, least: int) -> np.ndarray:
        """Everything that can have occurred ``least`` times."""
        self.merge()
        return self.hashes[self.counts + self.lost >= least]


def _merged_survivors(min_count: int):
    """Positions of the sequences that survive in each part, from rows sorted by part."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, mass, summary = None, 0, None
        for batch in batches:
            # Hashes and counts are read where they are in the batch.
            for part, more, hashes, counts in zip(*(c.to_pylist() for c in batch.columns[:2]), *batch.columns[2:], strict=True):
                if part != current:
                    if summary is not None:
                        yield bits.position_rows(_position(summary.possible(min_count)))
                    current, mass, summary = part, 0, None
                if not hashes.is_valid:
                    mass += more
                    continue
                if summary is None:  # all of the part's occurrences are known by now
                    summary = Summary(_SLACK * mass // min_count + 1)
                summary.add(np.frombuffer(hashes.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64))
        if summary is not None:
            yield bits.position_rows(_position(summary.possible(min_count)))

    return merge


def _position(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_SURVIVOR_BITS - 1)).astype(np.int64)


def _count_survivors(survivors):
    """Exact counts of each batch's surviving sequences, and of all words as phrase ''."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(1).to_numpy().view(np.uint64)
            for block in words.text_blocks(batch.column(2)):
                own = codes[block.first : block.first + len(block)]
                langs = batch.column(0).slice(block.first, len(block))
                low = words.LOWER[block.data].tobytes()
                found, plain = _words(block)
                yield _count_rows(langs, [b""] * len(block), 0, found.counts())
                survives = np.zeros(len(plain) + 1, dtype=bool)
                for size, first, hashes in _sequences(block, found, plain, own):
                    if size < MAX_WORDS:
                        keep = bits.has_bits(survivors.value, _position(hashes))
                        survives[:] = False
                        survives[first[keep]] = True
                    else:
                        keep = survives[first] & survives[first + 1]
                    first, hashes = first[keep], hashes[keep]
                    order = np.argsort(hashes, kind="stable")
                    # Sequences of equal hash are told apart by a second one.
                    again = words.gram_hashes(plain, size, 1)[first]
                    borders = words.run_borders(hashes[order], again[order])
                    heads = first[order][borders[:-1]]
                    spans = zip(*(found.starts[heads + i].tolist() for i in range(size)), strict=True)
                    stops = zip(*(found.ends[heads + i].tolist() for i in range(size)), strict=True)
                    phrases = [b" ".join(low[a:b] for a, b in zip(s, e)) for s, e in zip(spans, stops, strict=True)]
                    texts = np.searchsorted(found.first, heads, side="right") - 1
                    yield _count_rows(langs.take(pa.array(texts)), phrases, size, np.diff(borders))

    return count


def _count_rows(langs: pa.Array, phrases: list[bytes], size: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [langs, pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.full(len(phrases), size, np.int32)), pa.array(counts.astype(np.int64))],
        names=["lang", "phrase", "size", "n"],
    )


def frequent_sequences(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Exact counts of all sequences of one to four words with ``min_count`` occurrences.

    Columns lang, phrase (words joined by one space), size (its words) and n. The
    empty phrase of size 0 counts all words of a language.
    """
    lang = F.coalesce("lang", F.lit("und"))
    docs = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("code"), "text")
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = chars // _PART_CHARS + 1
    summaries = docs.select("code", "text").mapInArrow(_local_summaries(parts), _SUMMARY_SCHEMA)
    # One part for each task, since a task may hold all its rows at once.
    sorted_parts = summaries.repartitionById(parts, "part").sortWithinPartitions("part", F.col("hashes").isNotNull())
    positions = sorted_parts.mapInArrow(_merged_survivors(min_count), bits.POSITIONS_SCHEMA)
    survivors = documents.sparkSession.sparkContext.broadcast(bits.shared_bits(positions, _SURVIVOR_BITS, 1))
    counts = docs.mapInArrow(_count_survivors(survivors), _COUNT_SCHEMA)
    total = counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return total.where((F.col("n") >= min_count) | (F.col("size") == 0))


def _exact(col: Column) -> Column:
    """A count whose products may pass 64 bits."""
    return col.cast("decimal(19,0)")


def _cohesion(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Every candidate with its lowest-scoring cut: score, l and r."""
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    cuts = candidates.withColumn("words", F.split("phrase", " ")).withColumn("k", cut).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"),
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("cast(2000000 * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r) as long)")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    least = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "a").agg(least).select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")


def _inside_longer(candidates: DataFrame) -> DataFrame:
    """Phrases inside longer candidates, with the longer one's highest count."""
    inner = F.expr("""
        explode(array_distinct(flatten(transform(sequence(2, size(words) - 1), s ->
          transform(sequence(1, size(words) - s + 1), i -> array_join(slice(words, i, s), ' '))))))
    """)
    longer = candidates.where("size > 2").withColumn("words", F.split("phrase", " "))
    return longer.select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def mine_phrases(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of every language of ``documents`` (text, lang).

    Texts are lower-cased (A to Z) and split at line ends and ``.,;:!?``; words end at
    spaces and tabs. Phrases have two to four words and ``min_count`` occurrences,
    overlaps included. Cut in two, a phrase that occurs a times scores
    2,000,000 * a / (l + r), rounded down, where l and r count its parts; its weakest
    cut decides, the first of equals. Phrases that a longer one mostly holds are left
    out.

    Columns: lang, rank (from 1, equal scores by count, then phrase), phrase, a, l, r, n
    (all words of the language), score. Null texts have no words, a null language is
    ``und``, repeated rows count each time, and other columns are ignored. No documents
    give no rows.
    """
    counts = materialize(frequent_sequences(documents, min_count))
    candidates = counts.where("size > 1").withColumnRenamed("n", "a")
    held = (100 * _exact(F.col("longer"))) >= CONTAINED_PERCENT * _exact(F.col("a"))
    free = (
        _cohesion(candidates, counts)
        .join(_inside_longer(candidates), ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | ~held)
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within buckets, so that a common language is not ranked whole in one task.
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(_RANK_BUCKETS))
    first = Window.partitionBy("lang", "bucket").orderBy(*order)
    best = free.withColumn("bucket", bucket).withColumn("place", F.row_number().over(first)).where(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
