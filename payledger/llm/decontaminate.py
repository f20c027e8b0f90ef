"""Benchmark decontamination by winnowing.

Of the word n-grams inside every window of a test item, the one with the
smallest hash is kept as the window's fingerprint, and likewise for documents.
A document that holds the window therefore has the same fingerprint at the same
place, so no shared window is missed. Documents' fingerprints are first asked
against a bit set of the tests' fingerprints; around each hit the windows are
rebuilt, joined with the tests' windows in full, and merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.llm import bits, words
from payledger.operators.keys import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 4
# Bits of the fingerprint set: 2 MB, told apart up to some million fingerprints.
FINGERPRINT_BITS = 1 << 24

_ITEM_SCHEMA = "item_id string, size int, print long, hash_a long, hash_b long"
_DOCUMENT_SCHEMA = (
    "row long, doc_id long, n_words long, "
    "windows array<struct<start:int,size:int,hash_a:long,hash_b:long>>"
)


def _windows(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint and two independent hashes of every run of ``size`` words."""
    full = words.gram_hashes(hashes, size, 1), words.gram_hashes(hashes, size, 2)
    prints = words.window_minima(hashes, size, GRAM_WORDS) if size == WINDOW_WORDS else full[0]
    return prints, *full


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for block in words.text_blocks(batch.column(1)):
            found = words.find_words(block, words.ALPHANUMERIC)
            hashes = words.word_hashes(block, found, words.LOWER)
            for i in range(len(block)):
                own = hashes[found.first[i] : found.first[i + 1]]
                if not len(own):
                    continue
                size = min(len(own), WINDOW_WORDS)
                prints, a, b = _windows(own, size)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[block.first + i]] * len(a), pa.string()),
                        pa.array(np.full(len(a), size, np.int32)),
                        *(pa.array(words.signed(x)) for x in (prints, a, b)),
                    ],
                    names=["item_id", "size", "print", "hash_a", "hash_b"],
                )


def _bit_of(prints: np.ndarray) -> np.ndarray:
    return (prints % np.uint64(FINGERPRINT_BITS)).astype(np.int64)


def _print_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield bits.position_rows(_bit_of(batch.column(0).to_numpy().view(np.uint64)))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Test-set passages in ``documents`` (doc_id, text).

    ``benchmark`` has item_id and text. Words are ASCII letters and digits and
    all non-ASCII characters, in ASCII lower case. A test item's windows are its
    runs of ten words, or all its words if it has fewer; items without words
    match nothing.

    One row per input row, in any order: ``row`` (a number of its own), doc_id,
    ``n_words``, ``spans`` (start and end of each contaminated stretch, in words,
    end exclusive), ``n_hit`` (words in them) and ``items`` (ids of the matching
    items as sorted strings; a null id is left out). Null and empty texts have no
    words and no hits; repeated rows are reported each. Other columns are ignored.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    windows = materialize(items.mapInArrow(_item_windows, _ITEM_SCHEMA))
    prints = bits.shared_bits(
        windows.select("print").mapInArrow(_print_bits, bits.POSITIONS_SCHEMA), FINGERPRINT_BITS, 1
    )
    # At most ten sizes: full windows, and the lengths of shorter items.
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    known = spark.sparkContext.broadcast((prints, sizes))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 33
        test_bits, test_sizes = known.value
        for batch in batches:
            for block in words.text_blocks(batch.column(1)):
                yield _suspects(batch.column(0), block, row, test_bits, test_sizes)
                row += len(block)

    scanned = materialize(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, _DOCUMENT_SCHEMA)
    )
    tests = windows.groupBy("size", "print", "hash_a", "hash_b").agg(
        F.collect_set("item_id").alias("items")
    )
    suspects = scanned.select("row", F.explode("windows").alias("w")).select("row", "w.*")
    hits = (
        suspects.join(tests.drop("print"), ["size", "hash_a", "hash_b"])
        .groupBy("row")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end")))
            ).alias("found"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select("row", _merged("found").alias("spans"), "items")
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (
        scanned.drop("windows")
        .join(hits, "row", "left")
        .withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
        .withColumn("n_hit", n_hit)
    )


def _merged(column: str) -> Column:
    """Sorted spans with those that touch or overlap made one.

    A span starts where its predecessors all end before it; every such start
    ends where the next one's predecessors have reached.
    """
    return F.expr(f"""
        aggregate({column},
          named_struct('done', cast(array() as array<struct<start:int,end:int>>),
                       'start', -1, 'end', -1),
          (s, x) -> if(x.start <= s.end,
            named_struct('done', s.done, 'start', s.start, 'end', greatest(s.end, x.end)),
            named_struct('done', if(s.end < 0, s.done,
                           concat(s.done, array(named_struct('start', s.start, 'end', s.end)))),
                         'start', x.start, 'end', x.end)),
          s -> concat(s.done, array(named_struct('start', s.start, 'end', s.end))))
    """)


def _suspects(
    ids: pa.Array, block: words.TextBlock, row: int, test_bits: np.ndarray, sizes: list[int]
) -> pa.RecordBatch:
    """A block's rows, with the windows whose fingerprint the tests may have."""
    found = words.find_words(block, words.ALPHANUMERIC)
    hashes = words.word_hashes(block, found, words.LOWER)
    parts = []
    for size in sizes:
        firsts, texts = words.gram_starts(found, size)
        if not len(firsts):
            continue
        prints, a, b = _windows(hashes, size)
        runs = words.run_borders(prints)
        known = np.repeat(bits.has_bits(test_bits, _bit_of(prints[runs[:-1]])), np.diff(runs))
        hit = known[firsts]
        at = firsts[hit]
        owner = texts[hit]
        parts.append((owner, at - found.first[owner], np.full(len(at), size), a[at], b[at]))
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0, np.int64)] * 5
    order = np.argsort(columns[0], kind="stable")
    owner, start, size, a, b = (c[order] for c in columns)
    structs = pa.StructArray.from_arrays(
        [
            pa.array(start.astype(np.int32)),
            pa.array(size.astype(np.int32)),
            pa.array(a.astype(np.uint64).view(np.int64)),
            pa.array(b.astype(np.uint64).view(np.int64)),
        ],
        names=["start", "size", "hash_a", "hash_b"],
    )
    n = len(block)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.arange(row, row + n)),
            ids.slice(block.first, n),
            pa.array(found.counts().astype(np.int64)),
            words.list_array(structs, np.bincount(owner.astype(np.int64), minlength=n)),
        ],
        names=["row", "doc_id", "n_words", "windows"],
    )


def remove_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a passage of ``benchmark``.

    Rows and columns are otherwise unchanged; a null doc_id counts as a document
    of its own kind, kept or dropped as a whole.
    """
    found = find_contamination(documents, benchmark)
    tainted = found.where("n_hit > 0").select(F.col("doc_id").alias("_tainted")).distinct()
    same = documents["doc_id"].cast("long").eqNullSafe(tainted["_tainted"])
    return documents.join(tainted, same, "left_anti")
