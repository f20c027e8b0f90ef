"""Quality rules as a ledger of bits.

Every text is measured once and every rule leaves one bit. Policies are then
bit masks over the stored ledger, so a new policy, or the effect of dropping one
rule, needs no text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.operators.keys import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]+"
# Enough for any place in an array.
_POSITION_BITS = 31

# Rules by bit: a text fails where the condition holds. Measurements are counts
# of one text. The first two are hard limits; the rest mark machine junk.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > word_chars",
    "table_cells": "5 * n_bars > n_words",
    "shouting": "2 * n_capitals > word_chars",
    "repeated_lines": "n_dup_lines > 3 and 10 * n_dup_lines > 3 * n_lines",
    "long_words": "word_chars > 15 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
DEFAULT = Policy("default", tuple(RULES))


def _joined_length(text: Column, pattern: str) -> Column:
    """Characters of ``text`` in runs that match ``pattern``."""
    return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), "")).cast("long")


def _repeated_words(words: str) -> tuple[str, str, str]:
    """SQL for sorted window codes, windows that may have a twin, and the number of words.

    A window's hash and place make one number; sorted, equal windows are
    neighbours. These hashes are cut short, so windows that look equal are sorted and
    compared again by their full ones.
    """
    place = f"cast({{}} & {(1 << _POSITION_BITS) - 1}L as int)"

    def beside(items: str, key: Callable[[str], str]) -> str:
        """The items whose neighbour on either side has the same key."""
        return (
            f"filter({items}, (x, i) -> {key('x')} = {key(f'get({items}, i - 1)')} "
            f"or {key('x')} = {key(f'get({items}, i + 1)')})"
        )

    coded = (
        f"transform(slice({words}, 1, greatest(size({words}) - 2, 0)), (w, i) -> "
        f"shiftleft(xxhash64(w, {words}[i + 1], {words}[i + 2]), {_POSITION_BITS}) | i)"
    )
    at = place.format("x")
    alike = (
        f"sort_array(transform({beside('codes', lambda code: f'shiftright({code}, {_POSITION_BITS})')}, "
        f"x -> struct(xxhash64({words}[{at}], {words}[{at} + 1], {words}[{at} + 2]) as hash, {at} as place)))"
    )
    covered = (
        f"aggregate(sort_array(transform({beside('alike', lambda item: f'{item}.hash')}, x -> x.place)), "
        "named_struct('n', 0, 'reach', 0), "
        "(s, p) -> named_struct('n', s.n + p + 3 - greatest(p, s.reach), 'reach', p + 3), s -> s.n)"
    )
    return f"sort_array({coded})", alike, covered


def rule_ledger(documents: DataFrame) -> DataFrame:
    """Measurements and failed rules of every row of ``documents`` (doc_id, text).

    Words are runs of anything but ASCII white space. Columns: doc_id, the
    measurements (n_words, word_chars, n_symbols, n_bars, n_capitals, n_lines with
    a word, n_dup_lines equal to an earlier one, n_repeat_words), and ``failures``
    with bit i set for the i-th of ``RULES``. Null and empty texts measure 0 and
    fail only ``few_words``. Rows are independent: repeats and null ids are kept.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    codes, alike, covered = _repeated_words("words")
    measured = (
        documents.select(F.col("doc_id").cast("long"), text.alias("text"))
        .withColumn("words", F.array_remove(F.split("text", SPACE), ""))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("codes", F.expr(codes))
        .withColumn("alike", F.expr(alike))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            _joined_length(F.col("text"), SYMBOLS).alias("n_symbols"),
            _joined_length(F.col("text"), r"\|+").alias("n_bars"),
            _joined_length(F.col("text"), "[A-Z]+").alias("n_capitals"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(covered).cast("long").alias("n_repeat_words"),
        )
    )
    failures = " | ".join(f"if({rule}, {1 << i}L, 0L)" for i, rule in enumerate(RULES.values()))
    return measured.withColumn("failures", F.expr(failures))


def accepted(ledger: DataFrame, policy: Policy = DEFAULT, name: str = "kept") -> DataFrame:
    """``ledger`` with a boolean column: no rule of ``policy`` failed."""
    return ledger.withColumn(name, F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0)


def ablation(ledger: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """What each rule of ``policy`` does: rule, n_failed, and n_alone, the rows
    that would pass without it. An empty ledger gives zeros."""
    bits = F.col("failures").bitwiseAND(F.lit(policy.mask))
    patterns = ledger.groupBy(bits.alias("bits")).agg(F.count("*").alias("rows"))
    rule = F.explode(F.map_from_arrays(
        F.array(*[F.lit(r) for r in policy.rules]),
        F.array(*[F.lit(1 << list(RULES).index(r)).cast("long") for r in policy.rules]),
    )).alias("rule", "bit")
    names = ledger.sparkSession.range(1).select(rule)
    counted = names.join(patterns, F.col("bits").bitwiseAND(F.col("bit")) != 0, "left")
    return counted.groupBy("rule").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("rows"))), F.lit(0)).alias("n_alone"),
    )


def keep_good_documents(documents: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """``documents`` without those that ``policy`` rejects; columns unchanged.

    Documents are told apart by doc_id, so of repeated ids all go or none, and
    rows without an id are judged together.
    """
    # Stored first: a filter on the ledger would otherwise measure texts again.
    ledger = materialize(rule_ledger(documents))
    rejected = accepted(ledger, policy).where("not kept").select(F.col("doc_id").alias("_rejected")).distinct()
    return documents.join(rejected, documents["doc_id"].cast("long").eqNullSafe(rejected["_rejected"]), "left_anti")
