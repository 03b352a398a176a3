"""Similar names against a comparison of all pairs, on names made up for the tests."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from balancete.plans import names
from balancete.plans.names import match_registrations, name_form, similar_forms, similar_operator_names


def groups(form: str) -> set[str]:
    padded = f" {form} "
    return {padded[k : k + 3] for k in range(len(padded) - 2)}


def test_forms(spark):
    wanted = {"  Saúde  e Vida S/A": "SAUDE E VIDA", "SAÚDE-E-VIDA ltda.": "SAUDEEVIDA", "S.A.": "", "-": "", "Ação Médica LTDA ME": "ACAO MEDICA", "SAMEDICA": "SAMEDICA", None: None}
    rows = spark.createDataFrame([(k,) for k in wanted], "n string").select("n", name_form("n").alias("form")).collect()
    assert {r.n: r.form for r in rows} == wanted


def test_no_pair_is_lost(spark):
    random.seed(11)
    words = ["SAUDE", "VIDA", "CLINICA", "NORTE", "SUL", "MED", "DENTAL", "BEM"]
    forms = {" ".join(random.choices(words, k=random.randint(1, 4))) for _ in range(90)}
    for f in [*forms]:  # misspelt ones
        k = random.randrange(len(f))
        forms.add((f[:k] + random.choice("XYZ") + f[k + 1 :]).strip())
    forms = sorted(f for f in forms if "  " not in f)
    operators = [(str(k), f) for k, f in enumerate(forms)] + [("x", forms[0].lower()), ("y", None), ("z", "-")]
    df = spark.createDataFrame(operators, "cnpj string, razao_social string")
    for threshold in (0.8, 0.5):
        wanted = {(forms[0], forms[0]): Decimal(1)}
        for k, a in enumerate(forms):
            for b in forms[k + 1 :]:
                s = Fraction(2 * len(groups(a) & groups(b)), len(groups(a)) + len(groups(b)))
                if s >= Fraction(str(threshold)):
                    wanted[a, b] = (Decimal(s.numerator) / s.denominator).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        rows = similar_operator_names(df, threshold).collect()
        assert len(rows) == len(wanted) and {(r.name_a, r.name_b): r.similarity for r in rows} == wanted
        assert next(r.cnpjs_a for r in rows if r.name_a == r.name_b) == ["0", "x"]


def test_pairs_meet_once_however_many_cells(spark, monkeypatch):
    monkeypatch.setattr(names, "CELL_FORMS", 20)
    forms = [f"SAUDE {a}{b}" for a in "ABCDEFGH" for b in "ABCDEFGH"]
    df = spark.createDataFrame([(f,) for f in forms], "form string")
    alike = lambda a, b: 2 * len(groups(a) & groups(b)) / (len(groups(a)) + len(groups(b)))
    rows = similar_forms(df, None, 0.7).collect()
    wanted = {(a, b): alike(a, b) for a in forms for b in forms if a < b and alike(a, b) >= 0.7}
    assert len(rows) == len(wanted) and {(r.name_a, r.name_b): r.similarity for r in rows} == wanted
    others = spark.createDataFrame([("SAUDE AX",), ("SAUDE",), ("VIDA",)], "form string")
    best = {}
    for r in similar_forms(others, df, 0.5, closest=True).collect():
        best.setdefault(r.name_a, []).append(r.similarity)
    assert {a: max(found) for a, found in best.items()} == {a: max(alike(a, b) for b in forms) for a in ("SAUDE AX", "SAUDE")}


def test_registrations_find_their_operator(spark):
    unmatched = spark.createDataFrame([("7", 2, 20), ("8", 1, 5)], "registro_ans string, periods long, total int").withColumn("total", F.col("total").cast("decimal(32,2)"))
    covers = spark.createDataFrame([(" 007", "VIDA NORTE CLINCA LTDA"), ("7", None), ("8", "SA"), ("9", "OUTRA")], "reg_ans string, nome string")
    operators = spark.createDataFrame([("1", "Vida Norte Clínica S.A."), ("2", "VIDA NORTE CLINICA"), ("3", "OUTRA")], "cnpj string, razao_social string")
    facts = spark.createDataFrame([("1", 2025, 1, 100), ("2", 2025, 1, 11)], "cnpj string, ano int, trimestre int, vl_saldo_final int")
    found = match_registrations(unmatched, covers, operators, facts, 0.6).collect()
    assert [(r.registro_ans, r.cnpj, r.amount_ratio) for r in found] == [("7", "2", 0.9091)]
