"""Person identity clusters: name pairs that probably denote one person.

Two pairs are linked when their loosely normalised full names are equal, or
when their normalised surnames, the first word of their normalised given
names and their earliest hire dates are all equal. Each rule is an equality
on a derived key, so linking every pair to the smallest one with its key holds
the same clusters together as linking them all. The clusters are the connected
components of these links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.functions import loose_name
from payledger.operators.components import connected_components
from payledger.operators.keys import materialize
from payledger.operators.people import PERSON


def identity_keys(staging: DataFrame) -> DataFrame:
    """(node, key) memberships of every distinct name pair."""
    pairs = staging.groupBy(*PERSON).agg(F.min("fecha_contratacion").alias("hire"))
    norm_n = loose_name(F.col("nombres"))
    norm_a = loose_name(F.col("apellidos"))
    first_word = F.split(norm_n, " ").getItem(0)
    node = F.struct(*[F.col(c) for c in PERSON]).alias("node")

    def key(rule: int, a: Column, b: Column, c: Column) -> Column:
        return F.struct(F.lit(rule).alias("rule"), a.alias("a"), b.alias("b"), c.alias("c"))

    by_name = key(1, F.concat(norm_n, F.lit(" "), norm_a), F.lit(None).cast("string"), F.lit(None).cast("date"))
    by_hire = F.when(F.col("hire").isNotNull(), key(2, norm_a, first_word, F.col("hire")))
    # Both keys come from one pass over staging.
    return pairs.select(node, F.explode(F.array(by_name, by_hire)).alias("key")).where(F.col("key").isNotNull())


def identity_links(memberships: DataFrame) -> DataFrame:
    """Every node linked to the smallest node that shares a key: a, b."""
    least = memberships.groupBy("key").agg(F.min("node").alias("b"))
    return memberships.join(least, "key").select(F.col("node").alias("a"), "b")


def person_identity_clusters(staging: DataFrame) -> DataFrame:
    """Each name pair with its cluster's smallest pair and cluster size."""
    memberships = materialize(identity_keys(staging))
    linked = connected_components(identity_links(memberships))
    # Pairs without links are clusters of their own.
    labels = materialize(
        memberships.select("node").distinct().join(linked, "node", "left")
        .select("node", F.coalesce("component", "node").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node.nombres").alias("nombres"),
        F.col("node.apellidos").alias("apellidos"),
        F.col("label.nombres").alias("cluster_nombres"),
        F.col("label.apellidos").alias("cluster_apellidos"),
        F.col("size").cast("bigint").alias("size"),
    )
