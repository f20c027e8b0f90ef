"""Mixing of sources to target weights, by weighted fair queueing.

Every source queues its documents in shuffled order, and as often as it may repeat
them. Long documents queue as several packets. A packet's virtual finish time is the
number of words its source has sent by then, divided by the source's target. In the
order of these times, all sources move on at the pace of their targets, and the mix
is cut where its budget is spent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.operators.keys import materialize, with_sequential_ids

WEIGHTS = (5, 2, 1)
# Words of the mix for each word of the documents, and how often a document may recur.
SHARE, REPEATS = 1.5, 2
PACKET_WORDS = 256


def with_running_total(rows: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows up to this one in ``order``.

    Rows are range-partitioned and written once with the sums inside their partition;
    the partitions' totals, a number each, give the rest.
    """
    schema = T.StructType([*rows.schema.fields, T.StructField("_part", T.IntegerType()), T.StructField("_sum", T.LongType())])
    at = rows.columns.index(value)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            sums = np.cumsum(batch.column(at).to_numpy()) + before
            before = int(sums[-1]) if len(sums) else before
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums)], names=schema.names)

    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    summed = materialize(placed.mapInArrow(add, schema))
    totals = dict(summed.groupBy("_part").agg(F.max("_sum")).collect())
    offsets = F.array(*map(F.lit, accumulate((totals.get(i, 0) for i in range(max(totals, default=0))), initial=0)))
    total = F.element_at(offsets.cast("array<long>"), F.col("_part") + 1) + F.col("_sum")
    return summed.withColumn(name, total).drop("_part", "_sum")


def source_targets(sources: DataFrame, budget: float, repeats: int = REPEATS) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, which add up to ``budget``.

    Targets follow the weights but stop at ``repeats`` times the source's size; what is
    over goes to the others by weight, until none is above. A budget that all sources
    together can't fill gives every source its limit.
    """
    limit = repeats * F.col("source_size")
    pace = 0.0  # words for each unit of weight
    while True:
        full = limit <= pace * F.col("weight")
        left = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0)).alias("spent"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)).alias("weight"),
        ).first()
        # Rises with every source that reaches its limit, until none does.
        next_pace = (budget - left["spent"]) / left["weight"] if left["weight"] else pace
        if next_pace <= pace:
            return sources.withColumn("target", F.least(limit.cast("double"), pace * F.col("weight")))
        pace = next_pace


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    repeats: int = REPEATS,
    packet_words: int = PACKET_WORDS,
) -> DataFrame:
    """The mix of ``documents`` (doc_id, text, source) as packets in its order.

    Sources in order of their names, null last, take ``weights`` in turn. The mix has
    ``share`` times the words of all documents (runs of anything but ASCII white space).

    Columns: row (an id of the input row), doc_id, source, size, source_size, target,
    ``turn`` (from 0, as a document recurs), ``first_word`` and ``words`` of the packet,
    ``finish`` (virtual time), ``place`` (words of the mix up to its end) and ``taken``,
    the words that the budget covers, 0 after its end. Documents without words have one
    packet of 0 words for each turn. Equal rows are mixed one by one; the same documents
    give the same mix, however they are stored.
    """
    size = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")
    rows = materialize(
        documents.select(F.col("doc_id").cast("long"), "source", size.alias("size")).withColumn("row", F.monotonically_increasing_id())
    )
    return _queued(rows, weights, share, repeats, packet_words)


def _queued(rows: DataFrame, weights: Sequence[float], share: float, repeats: int, packet_words: int) -> DataFrame:
    missing = F.col("source").isNull()
    # Each row's place in the shuffled queue of its source.
    shuffled = [missing, F.col("source"), F.xxhash64("doc_id"), F.col("doc_id"), F.col("size"), F.col("row")]
    queue = with_running_total(rows, shuffled, "size", "sent")
    sums = queue.groupBy("source").agg(F.sum("size").alias("source_size"), F.min(F.col("sent") - F.col("size")).alias("start"))
    numbered = with_sequential_ids(sums.withColumn("missing", missing), ["missing", "source"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("id") - 1, F.lit(len(weights))) + 1).cast("int"))
    budget = share * (sums.agg(F.sum("source_size")).first()[0] or 0)
    sources = source_targets(numbered.withColumn("weight", weight), budget, repeats).select(
        F.col("source").alias("name"), "source_size", "start", "target"
    )
    turns = F.explode(F.array(*[F.lit(i) for i in range(repeats)])).alias("turn")
    packets = F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(packet_words))).alias("first_word")
    words = F.least(F.col("size") - F.col("first_word"), F.lit(packet_words)).cast("long")
    sent = F.col("turn") * F.col("source_size") + F.col("sent") - F.col("start") - F.col("size") + F.col("first_word") + F.col("words")
    queued = (
        queue.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .select(*queue.columns, "source_size", "start", "target", turns)
        .select("*", packets)
        .withColumn("words", words)
        .withColumn("finish", F.when(F.col("target") > 0, sent / F.col("target")).otherwise(0.0))
        .drop("sent", "start")
    )
    order = [F.col("finish"), F.col("source"), F.col("doc_id"), F.col("row"), F.col("turn"), F.col("first_word")]
    mixed = with_running_total(queued, order, "words", "place")
    taken = F.greatest(F.lit(0), F.least(F.col("words"), F.lit(int(budget)) - F.col("place") + F.col("words")))
    return mixed.withColumn("taken", taken.cast("long"))


def words_taken(mixed: DataFrame) -> DataFrame:
    """How many words the mix takes of every document, repeats counted: one row per
    input row, with doc_id, source, size, source_size, target and taken."""
    whole = ["row", "doc_id", "source", "size", "source_size", "target"]
    return mixed.groupBy(*whole).agg(F.sum("taken").alias("taken")).drop("row")
