"""SentencePiece encoding of documents, with the source span of every piece."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger.llm.piece_model import PieceModel, PieceSurfaces

# Texts encoded at once; bounds a task's memory beside one long text.
_BATCH_CHARS = 1_000_000
_DECODED_ROWS = 500

_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary, ends binary"


@lru_cache(maxsize=2)
def _model(serialized: bytes) -> PieceModel:
    """One model for each Python worker, with its cache of words."""
    return PieceModel(serialized)


@lru_cache(maxsize=2)
def _surfaces(serialized: bytes) -> PieceSurfaces:
    """Decoding runs in workers of its own, without the encoder's tables."""
    return PieceSurfaces(serialized)


def _portions(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    start, chars = 0, 0
    for i, text in enumerate(texts):
        chars += len(text)
        if chars >= _BATCH_CHARS:
            yield start, texts[start : i + 1]
            start, chars = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """``documents`` (doc_id, text) as pieces of ``model``, a serialized BPE model.

    One row per input row: doc_id, ``n_tokens``, ``ids`` (little-endian unsigned
    32-bit piece ids, from the begin to the end id) and ``ends`` (for each id, in
    the same form, the byte of the UTF-8 text where its piece ends; it starts where
    the one before ends). Null and empty texts are the begin and end ids alone.
    Rows are independent, so repeats and null ids are kept. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a file of fixed size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(shared.value)
        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            for start, part in _portions(texts):
                ids, ends = [], []
                for own, reached in pieces.encode(part):
                    last = reached[-1:] if len(reached) else [0]
                    ids.append(np.concatenate(([pieces.begin], own, [pieces.end])).astype("<u4").tobytes())
                    ends.append(np.concatenate(([0], reached, last)).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(part)),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(ends, pa.binary()),
                    ],
                    names=["doc_id", "n_tokens", "ids", "ends"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with a column ``text`` decoded from ``ids``; null ids give null.

    ``encoded`` must have no other column named text. Ids outside the model are an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    place = encoded.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _surfaces(shared.value)
        for whole in batches:
            for start in range(0, len(whole), _DECODED_ROWS):
                batch = whole.slice(start, _DECODED_ROWS)
                texts = [
                    None if ids is None else pieces.decode(np.frombuffer(ids, "<u4").tolist())
                    for ids in batch.column(place).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"]
                )

    schema = T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())])
    return encoded.mapInArrow(decode, schema)
