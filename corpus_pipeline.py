"""From raw documents to training tokens, in five stages.

Every stage takes what the one before kept, written as Parquet in between.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.decontaminate import remove_contamination
from payledger.llm.near_duplicates import drop_near_duplicates
from payledger.llm.pieces import encode_documents
from payledger.llm.privacy import sanitise
from payledger.llm.rules import keep_good_documents
from payledger.operators.keys import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return remove_contamination(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def anonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and words that disclose it, in the texts."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the BPE model in ``TOKENIZER_DIR``."""
    return encode_documents(docs, Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("personal data", anonymise),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of every document in ``sf_dir`` that passes all stages."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
