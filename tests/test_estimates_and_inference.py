"""Queries without an exact SQL statement: approximate counts and
quantiles against exact values, identity clusters against a brute-force
union-find, and gender inference by held-out accuracy."""

import datetime as dt
import math
import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from payledger.operators import identity, inference, people
from payledger.plans import jobs
from payledger.sources.tables import STAGING_SCHEMA
from tests.conftest import duck, table_dir


def test_approx_quantiles_within_one_percent_of_rank(spark):
    folder = table_dir("sf0.01")
    con = duck(folder)
    salaries = defaultdict(list)
    for pos, sal in con.execute(
        "SELECT posicion, sueldo_nominal FROM staging_payroll WHERE posicion IS NOT NULL AND sueldo_nominal <> 0"
    ).fetchall():
        salaries[pos].append(sal)
    result = {r.posicion: r for r in jobs.approx_salary_quantiles(spark, folder).collect()}
    assert set(result) == set(salaries)
    for pos, values in salaries.items():
        values.sort()
        n = len(values)
        r = result[pos]
        assert r.rows == n
        tol = math.ceil(0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol, (pos, q)


def _norm(text):
    collapsed = " ".join(text.split())
    decomposed = unicodedata.normalize("NFD", collapsed.upper())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def _brute_force_clusters(pairs):
    parent = {p: p for p in pairs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = defaultdict(list)
    for (n, a), hire in pairs.items():
        keys[("name", _norm(n) + " " + _norm(a))].append((n, a))
        if hire is not None:
            first = _norm(n).split(" ")[0] if _norm(n) else ""
            keys[("hire", _norm(a), first, hire)].append((n, a))
    for members in keys.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[ra] = rb
    groups = defaultdict(list)
    for p in pairs:
        groups[find(p)].append(p)
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            out[m] = (label, len(members))
    return out


def test_identity_clusters_match_brute_force(spark):
    folder = table_dir("sf0.01")
    con = duck(folder)
    pairs = {
        (n, a): h
        for n, a, h in con.execute(
            "SELECT nombres, apellidos, min(fecha_contratacion) FROM staging_payroll GROUP BY 1, 2"
        ).fetchall()
    }
    expected = _brute_force_clusters(pairs)
    got = {
        (r.nombres, r.apellidos): ((r.cluster_nombres, r.cluster_apellidos), r.size)
        for r in jobs.person_identity_clusters(spark, folder).collect()
    }
    assert got == expected


def test_identity_follows_long_chains(spark):
    # Made-up names: each pair links to the next by one rule or the other.
    hire = dt.date(2020, 1, 1)
    rows = []
    for i in range(12):
        if i % 2 == 0:
            rows.append((f"ANA{i} X", f"CHAIN{i}", hire))
            rows.append((f" ana{i}  x", f"chain{i}", None))
        else:
            rows.append((f"ana{i - 1}  x", f"CHAIN{i - 1} ", None))
    data = [
        (1, "1", "D", "P", n, a, "T", None, "FIJO", None, dt.date(2025, 1, 31), h, "f.xlsx", i)
        for i, (n, a, h) in enumerate(rows)
    ]
    staging = spark.createDataFrame(data, STAGING_SCHEMA)
    out = identity.person_identity_clusters(staging).collect()
    assert len(out) == len({(n, a) for n, a, _ in rows})
    pairs = {(n, a): h for n, a, h in rows}
    expected = _brute_force_clusters(pairs)
    assert {(r.nombres, r.apellidos): ((r.cluster_nombres, r.cluster_apellidos), r.size) for r in out} == expected


def test_gender_inference_holdout_accuracy(spark):
    staging = spark.read.parquet(f"{table_dir('sf0.01')}/staging_payroll.parquet")
    coded = people.last_known_gender(staging).where(F.col("code").isin("M", "F"))
    train, test = coded.randomSplit([0.8, 0.2], seed=11)
    model = inference.train_gender_model(train)
    pred = inference.predict_gender(model, test.select("nombres", "apellidos")).join(
        test, ["nombres", "apellidos"]
    )
    accuracy = pred.select(F.avg((F.col("predicted") == F.col("code")).cast("double"))).first()[0]
    assert accuracy >= 0.9


def test_gender_inference_ignores_case_and_accents(spark):
    staging = spark.read.parquet(f"{table_dir('sf0.01')}/staging_payroll.parquet")
    coded = people.last_known_gender(staging).where(F.col("code").isin("M", "F"))
    model = inference.train_gender_model(coded)
    # Made-up variants of one given name.
    persons = spark.createDataFrame(
        [("MARÍA JOSÉ", "X"), ("maria jose", "Y"), ("  María   José ", "Z"), ("MARI\u0301A JOS\u0112", "W")], "nombres string, apellidos string"
    )
    out = inference.predict_gender(model, persons).collect()
    assert len({(r.predicted, round(r.confidence, 9)) for r in out}) == 1
    assert all(0.5 <= r.confidence <= 1 for r in out)


def test_gender_inference_covers_unknown_codes(spark):
    folder = table_dir("sf0.01")
    out = jobs.gender_inference(spark, folder)
    unknown = people.last_known_gender(spark.read.parquet(f"{folder}/staging_payroll.parquet")).where(
        F.col("code") == "N"
    )
    assert out.count() == unknown.count()
    assert out.where(~F.col("predicted").isin("M", "F")).count() == 0
