"""Bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.operators.keys import materialize


def labelled_sample(documents: DataFrame, labels: DataFrame, sizes: Mapping[int, int]) -> DataFrame:
    """At most ``sizes[label]`` rows of each label: label, text, half (0 or 1).

    ``labels`` has columns doc_id and label. Those of ``documents`` whose id hashes
    lowest are taken, so the choice doesn't depend on the order of rows, and only
    their texts are read. Every task sends on no more ids than are asked for.
    """
    present = labels.select("doc_id", F.col("label").cast("int")).join(documents.select("doc_id"), "doc_id", "left_semi")
    parts = [
        present.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        for label, size in sizes.items()
    ]
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    # Written first: at most the sum of ``sizes``, which bounds the broadcast.
    chosen = materialize(reduce(DataFrame.union, parts).distinct())
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.select("label", "text", half.alias("half"))
