"""Gender coding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gender_code(genero: Column) -> Column:
    """'M' for texts starting MASC (any case), 'F' for FEM, the text itself
    when it is exactly 'M' or 'F', else 'N' (NULL included)."""
    upper = F.upper(genero)
    return (
        F.when(upper.startswith("MASC"), F.lit("M"))
        .when(upper.startswith("FEM"), F.lit("F"))
        .when(genero.isin("M", "F"), genero)
        .otherwise(F.lit("N"))
    )
