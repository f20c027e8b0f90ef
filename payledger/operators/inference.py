"""Gender inference from given names: a naive Bayes model trained in Spark.

Features of a given name are its loosely normalised words (case and accents
removed) and the last one, two and three letters of its first word. Training
is one aggregation of feature presence per class. Both steps work on distinct
given names, of which there are far fewer than persons: training weighs each name
by its persons, and scoring sums the log-likelihood ratios of its features once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.functions import loose_name
from payledger.operators.people import PERSON, last_known_gender


def name_features(nombres: Column) -> Column:
    """Distinct feature strings of a given-name text."""
    words = F.filter(F.split(loose_name(nombres), " "), lambda w: w != "")
    first = F.coalesce(words.getItem(0), F.lit(""))
    suffixes = [F.concat(F.lit(f"s{k}:"), F.substring(first, -k, k)) for k in (1, 2, 3)]
    tagged = F.transform(words, lambda w: F.concat(F.lit("w:"), w))
    return F.array_distinct(F.concat(tagged, F.array(*suffixes)))


def train_gender_model(labelled: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Per-feature log-likelihood ratio of M over F.

    ``labelled`` has nombres and code ('M' or 'F'). The prior ratio is the
    row with feature NULL.
    """
    names = labelled.groupBy("nombres").agg(
        F.count(F.when(F.col("code") == "M", 1)).alias("m"),
        F.count(F.when(F.col("code") == "F", 1)).alias("f"),
    )
    rows = names.select(F.explode(name_features(F.col("nombres"))).alias("feature"), "m", "f")
    counts = rows.groupBy("feature").agg(F.sum("m").alias("m"), F.sum("f").alias("f"))
    totals = labelled.select(
        F.count(F.when(F.col("code") == "M", 1)).alias("nm"),
        F.count(F.when(F.col("code") == "F", 1)).alias("nf"),
    )
    nm = totals.select("nm").scalar()
    nf = totals.select("nf").scalar()
    a = F.lit(smoothing)
    weights = counts.select(
        "feature",
        (F.log((F.col("m") + a) / (nm + 2 * a)) - F.log((F.col("f") + a) / (nf + 2 * a)))
        .alias("weight"),
    )
    prior = totals.select(
        F.lit(None).cast("string").alias("feature"),
        (F.log(F.col("nm") + a) - F.log(F.col("nf") + a)).alias("weight"),
    )
    return weights.unionByName(prior)


def predict_gender(model: DataFrame, persons: DataFrame) -> DataFrame:
    """Predicted code and confidence for each (nombres, apellidos)."""
    names = persons.select("nombres").distinct()
    feats = names.select("nombres", F.explode(name_features(F.col("nombres"))).alias("feature"))
    weights = model.where(F.col("feature").isNotNull())
    prior = model.where(F.col("feature").isNull()).select("weight").scalar()
    scored = (
        feats.join(weights, "feature", "left")
        .groupBy("nombres")
        .agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("_s"))
        .withColumn("_s", F.col("_s") + prior)
    )
    p_male = 1 / (1 + F.exp(-F.col("_s")))
    return persons.select(*PERSON).join(scored, "nombres", "left").select(
        *PERSON,
        F.when(F.coalesce(p_male, F.lit(0.5)) >= 0.5, "M").otherwise("F").alias("predicted"),
        F.greatest(F.coalesce(p_male, F.lit(0.5)), 1 - F.coalesce(p_male, F.lit(0.5))).alias("confidence"),
    )


def gender_inference(staging: DataFrame) -> DataFrame:
    """Predict M or F for persons coded N, learning from persons coded M or F."""
    coded = last_known_gender(staging)
    labelled = coded.where(F.col("code").isin("M", "F"))
    unknown = coded.where(F.col("code") == "N")
    return predict_gender(train_gender_model(labelled), unknown)
