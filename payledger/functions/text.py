"""Text cleaning expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from payledger import rules

# Java regex with Unicode classes, so tabs and no-break spaces count as space;
# Spark's trim() removes only the ASCII space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"

# Latin capitals with accents, and with strokes, which Unicode doesn't take apart.
_PLAIN_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x1F00))
    if letter.isupper() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
} | dict(zip("ØŁĐĦŦ", "OLDHT", strict=True))


def strip(col: Column | str) -> Column:
    """Remove surrounding Unicode white space, like Python's ``str.strip``."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "")


def fold_accents(col: Column | str) -> Column:
    """Replace lower-case accented vowels by plain ones."""
    return F.translate(_col(col), rules.ACCENTED_VOWELS, rules.PLAIN_VOWELS)


def clean_header(col: Column | str) -> Column:
    """Strip, lower-case, delete dots and fold accented vowels of a header."""
    return F.translate(
        F.lower(strip(col)), rules.ACCENTED_VOWELS + ".", rules.PLAIN_VOWELS
    )


def loose_name(col: Column | str) -> Column:
    """Upper-case name with single inner spaces and no accents, for matching
    spelling variants of one person."""
    collapsed = F.regexp_replace(strip(col), _INNER_SPACE, " ")
    plain = F.translate(F.upper(collapsed), "".join(_PLAIN_LETTERS), "".join(_PLAIN_LETTERS.values()))
    return F.regexp_replace(plain, r"\p{M}", "")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
