"""Personal data, and the words that give it away.

Email and IP addresses, card and phone numbers are found by pattern. Around each
of them, words may still tell whose they are: a name that stands beside one
address all over the corpus discloses it as surely as the address itself. What a
word leaves open is counted in bits: how surprising the entity still is beside the
word, and the word beside the entity, from counts over all texts. These bits don't
depend on how many other texts there are. Words that leave few of them are
generalised, and removed when they never occur without the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.operators.keys import materialize

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# Kinds in the order of their spans. Quantifiers are possessive and matches start
# only where a run starts, so long runs without a match cost one look.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9](?:[\x20().-]*+[0-9]){8,14}+(?![\x20().-]*+[0-9])",
}
KINDS = (*PATTERNS, "term")
# Characters on either side of an entity in which words count as beside it.
CONTEXT_CHARS = 60
_TERM = r"\p{L}++"
# A word goes if it leaves no more than this many bits open.
MAX_OPEN_BITS = 2.0
# Standard deviations by which few passages lower a word's estimated disclosure.
CAUTION = 1.645


def _quoted(pattern: str) -> str:
    """A pattern as an SQL string."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _located(text: str, pattern: str) -> str:
    """SQL for the matches of the SQL expression ``pattern`` with their places in code points."""
    return f"""
        if(regexp_like({text}, {pattern}),
          aggregate(
            zip_with(split({text}, {pattern}), regexp_extract_all({text}, {pattern}, 0),
                     (p, f) -> named_struct('piece', p, 'found', f)),
            named_struct('at', 0, 'all', cast(array() as array<struct<start:int,end:int,found:string>>)),
            (s, x) -> named_struct(
              'at', s.at + length(x.piece) + coalesce(length(x.found), 0),
              'all', if(x.found is null, s.all, concat(s.all, array(named_struct(
                'start', s.at + length(x.piece),
                'end', s.at + length(x.piece) + length(x.found), 'found', x.found))))),
            s -> s.all),
          cast(array() as array<struct<start:int,end:int,found:string>>))
    """


# Whether the digits of a match have a Luhn check sum: from the right, every
# second digit counts double, with the digits of its double added up.
_LUHN = """
    aggregate(
      transform(split(reverse(regexp_replace(x.found, '[^0-9]', '')), ''),
                (d, i) -> if(i % 2 = 1, cast(d as int) * 2 - if(d > '4', 9, 0), cast(d as int))),
      0, (sum, d) -> sum + coalesce(d, 0)) % 10 = 0
"""
_PARTS_FIT = "forall(split(x.found, '[.]'), p -> p rlike '^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])$')"
_CHECKS = {"ip": _PARTS_FIT, "card": _LUHN}


def _entities(documents: DataFrame) -> DataFrame:
    """Rows with their pattern matches: row, doc_id, text_hash, found, around."""
    found = documents
    for kind, pattern in PATTERNS.items():
        matches = _located("text", _quoted(pattern))
        if kind in _CHECKS:
            matches = f"filter({matches}, x -> {_CHECKS[kind]})"
        found = found.withColumn(kind, F.expr(matches))
    spans = F.concat(*[
        F.expr(f"transform({kind}, x -> struct({i} as kind, x.start, x.end, x.found))")
        for i, kind in enumerate(PATTERNS)
    ])
    around = F.transform(
        "found",
        lambda x: F.struct(
            F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0)).alias("from"),
            F.substring("text", F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(x["start"], F.lit(CONTEXT_CHARS))).alias("before"),
            F.substring("text", x["end"] + 1, F.lit(CONTEXT_CHARS)).alias("after"),
        ),
    )
    return found.withColumn("found", spans).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "text_hash",
        "found",
        around.alias("around"),
    )


def _neighbours(found: DataFrame) -> DataFrame:
    """Words beside entities: row, entity, term, start, end, passage."""
    beside = found.where(F.size("found") > 0).select(
        "row", F.explode(F.arrays_zip("found", "around")).alias("m")
    ).select(
        "row",
        F.concat_ws(":", "m.found.kind", F.lower("m.found.found")).alias("entity"),
        F.xxhash64("m.around.before", "m.around.after").alias("passage"),
        F.explode(F.array(
            F.struct(F.col("m.around.from").alias("at"), F.col("m.around.before").alias("part")),
            F.struct(F.col("m.found.end").alias("at"), F.col("m.around.after").alias("part")),
        )).alias("side"),
    )
    return beside.withColumn("part", F.col("side.part")).select(
        "row", "entity", "passage", "side.at", F.explode(F.expr(_located("part", _quoted(_TERM)))).alias("word")
    ).select(
        "row", "entity", "passage",
        F.lower("word.found").alias("term"),
        (F.col("at") + F.col("word.start")).alias("start"),
        (F.col("at") + F.col("word.end")).alias("end"),
    )


def disclosing_terms(documents: DataFrame, found: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Words that tell an entity: entity, term, the bits they leave open, and whether
    the word never occurs without it (``only``)."""
    together = neighbours.groupBy("entity", "term", "passage").agg(F.max("row").alias("row"))
    together = together.groupBy("entity", "term").agg(F.count("*").alias("passages"))
    rows = neighbours.groupBy("entity", "term").agg(F.count_distinct("row").alias("n_both"))
    both = materialize(rows.join(together, ["entity", "term"]))
    n_term = documents.select(_different_words()).groupBy("term").agg(F.count("*").alias("n_term"))
    n_entity = found.select(
        "row", F.explode("found").alias("f")
    ).select("row", F.concat_ws(":", "f.kind", F.lower("f.found")).alias("entity")).groupBy("entity").agg(
        F.count_distinct("row").alias("n_entity")
    )
    # The lower end of Wilson's interval for the share of the word's texts that have
    # the entity, with copies of a passage counted once.
    p, m, z = "(n_both / n_term)", "(passages * n_term / n_both)", CAUTION
    least = f"(({p} + {z**2 / 2} / {m} - {z} * sqrt({p} * (1 - {p}) / {m} + {z**2 / 4} / ({m} * {m}))) / (1 + {z**2} / {m}))"
    return (
        both.join(n_term, "term")
        .join(n_entity, "entity")
        .select(
            "entity",
            "term",
            F.expr(f"-log2({least}) - log2(n_both / n_entity)").alias("open_bits"),
            (F.col("n_both") >= F.col("n_term")).alias("only"),
        )
        .where(F.col("open_bits") <= MAX_OPEN_BITS)
    )


def _different_words() -> Column:
    """Each different word of a text, in lower case."""
    return F.explode(F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))).alias("term")


def find_private_spans(documents: DataFrame) -> DataFrame:
    """Spans of ``documents`` (doc_id, text) that name or disclose a person.

    One row per input row: doc_id, ``text_hash``, ``base`` (email, ip, card and
    phone matches) and ``terms`` (disclosing words, wherever they occur), each an array of
    spans with ``kind`` (its place in ``KINDS``), ``start`` and ``end`` in code
    points, end exclusive, in that order; terms also have ``only``. Null and empty
    texts have no spans. Repeated rows count as texts of their own but their
    passages as one, so copies add no evidence that a word is disclosing. Other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = documents.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    found = materialize(_entities(docs))
    neighbours = materialize(_neighbours(found))
    # Written first, so that joins with these short lists are planned by their size.
    telling = materialize(
        disclosing_terms(docs, found, neighbours).groupBy("term").agg(F.max("only").alias("only"))
    )
    terms = _places(docs, telling).withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    # Words inside an entity go with it.
    outside = F.expr("filter(terms, x -> not exists(found, f -> f.start < x.end and x.start < f.end))")
    nothing = F.array().cast("array<struct<kind:int,start:int,end:int,only:boolean>>")
    return found.join(terms, same, "left").select(
        "doc_id",
        "text_hash",
        F.transform("found", lambda x: x.dropFields("found")).alias("base"),
        F.coalesce(outside, nothing).alias("terms"),
    )


def _places(docs: DataFrame, telling: DataFrame) -> DataFrame:
    """Where the ``telling`` words occur: a row of doc_id, text_hash and terms for each text."""
    told = materialize(
        docs.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), _different_words())
        .join(telling, "term")
        .groupBy("id", "hash")
        .agg(F.collect_set("term").alias("told"), F.collect_set(F.when(F.col("only"), F.col("term"))).alias("alone"))
    )
    either = r"concat('(?iu)(?<!\\p{L})(?:', array_join(told, '|'), ')(?!\\p{L})')"
    places = F.expr(f"""
        transform({_located("text", either)},
          x -> struct({KINDS.index("term")} as kind, x.start, x.end, array_contains(alone, lower(x.found)) as only))
    """)
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    return docs.join(told, same).select("doc_id", "text_hash", places.alias("terms")).dropDuplicates(["doc_id", "text_hash"])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def sanitise(documents: DataFrame) -> DataFrame:
    """``documents`` with private spans replaced in ``text``; other columns as they were.

    Entities become their kind in brackets, such as ``[email]``; disclosing words
    become ``[term]`` or, when they occur with the entity alone, nothing. Of
    spans that overlap, the part already replaced is not replaced again. Texts
    without such spans, null ones included, are unchanged.
    """
    spans = find_private_spans(documents).select(
        F.col("doc_id").alias("id"),
        F.col("text_hash").alias("hash"),
        F.expr("""array_sort(concat(
            transform(base, x -> struct(x.start, x.end, x.kind, false as only)),
            transform(terms, x -> struct(x.start, x.end, x.kind, x.only))))""").alias("spans"),
    ).where(F.size("spans") > 0).dropDuplicates(["id", "hash"])
    names = ", ".join(f"'[{k}]'" for k in KINDS)
    replaced = F.expr(f"""
        aggregate(spans, named_struct('at', 0, 'parts', cast(array() as array<string>)),
          (s, x) -> if(x.end <= s.at, s, named_struct('at', x.end, 'parts', concat(s.parts, array(
            substring(document.text, s.at + 1, greatest(x.start - s.at, 0)),
            if(x.only or x.start < s.at, '', array({names})[x.kind]))))),
          s -> concat(array_join(s.parts, ''), substring(document.text, s.at + 1)))
    """)
    same = F.col("document.doc_id").cast("long").eqNullSafe(F.col("id")) & (
        F.xxhash64(F.coalesce("document.text", F.lit(""))) == F.col("hash")
    )
    # Whole rows are one column here, whatever their own columns are called.
    joined = documents.select(F.struct("*").alias("document")).join(spans, same, "left")
    text = F.when(F.col("spans").isNull(), F.col("document.text")).otherwise(replaced)
    return joined.select(*[(text if c == "text" else F.col("document")[c]).alias(c) for c in documents.columns])
