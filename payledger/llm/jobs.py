"""The corpus operators applied to stored tables.

Each job takes a session and a folder of Parquet tables and returns one row per
document, with checksums in place of long texts and lists.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.decontaminate import find_contamination
from payledger.llm.language import fit_languages, identify_languages
from payledger.llm.mixing import mix_sources, words_taken
from payledger.llm.near_duplicates import near_duplicates
from payledger.llm.neighbours import fit_neighbours, score_quality
from payledger.llm.phrases import mine_phrases
from payledger.llm.pieces import decode_documents, encode_documents
from payledger.llm.privacy import PATTERNS, find_private_spans, listed
from payledger.llm.repeats import remove_repeated_passages
from payledger.llm.rules import BASE, accepted, rule_ledger
from payledger.llm.toxicity import fit_toxicity, score_toxicity
from payledger.llm.whitening import fit_whitening, whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark passages, of which items, over how many words."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of earlier documents."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates, by shingles of four words."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4, min_percent=80)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, the hard limits' verdict and the full policy's."""
    ledger = accepted(accepted(rule_ledger(_table(spark, folder, "documents")), BASE, "passes_base"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~F.col("passes_base")).alias("base_failed"), "kept", "failures",
    )


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the words that disclose it."""
    found = find_private_spans(_table(spark, folder, "documents"))
    counts = [
        F.expr(f"cast(size(filter(base, x -> x.kind = {i})) as long)").alias(f"n_{kind}")
        for i, kind in enumerate(PATTERNS)
    ]
    terms = F.transform("terms", lambda x: x.dropFields("only"))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", terms)).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document's pieces and the text they decode to, as checksums.

    ``model_file`` defaults to the 32,000-piece BPE model in ``TOKENIZER_DIR``.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = Path(path).read_bytes()
    encoded = encode_documents(_table(spark, folder, "documents"), model)
    # Spans are summed up first, so that decoding carries the ids alone.
    summed = encoded.select("doc_id", "n_tokens", "ids", F.sha2("ends", 256).alias("ends_sha256"))
    return decode_documents(summed, model).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "ends_sha256",
    )


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from three quarters of the labels."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(documents, fit_neighbours(documents, labels.where(~_held_out(4, 2))))
    return scored.select(
        "doc_id",
        _held_out(4, 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents."""
    documents = _table(spark, folder, "documents")
    found = identify_languages(documents, fit_languages(documents.where(~_held_out(3, 1))))
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(documents, fit_toxicity(documents, labels.where(~_held_out(5, 0))))
    return scored.select(
        "doc_id",
        _held_out(5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def recurring_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The most cohesive phrases of every language."""
    return mine_phrases(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four components of greatest variance, a row for each."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    model = fit_whitening(vectors, components=4)
    value = F.posexplode("whitened").alias("place", "whitened")
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whiten(vectors, model).select("vec_id", "deviation", value).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of weighted sources takes."""
    taken = words_taken(mix_sources(_table(spark, folder, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken")
