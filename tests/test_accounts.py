"""Account hierarchies and reporting gaps on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from balancete.plans.accounts import account_hierarchy_audit, net_expenses, reporting_gaps
from ledger_rows import SCHEMA, line


def ledger(spark, rows):
    """Lines (registration, account, description, amount) of one quarter, dealt to two member files."""
    lines = [line("a.zip", f"{k % 2}/1T2025.csv", k, reg, text, amount) for k, (reg, _, text, amount) in enumerate(rows)]
    return spark.createDataFrame([(*x[:6], account, *x[7:]) for x, (_, account, _, _) in zip(lines, rows)], SCHEMA)


def test_only_direct_children_count(spark):
    rows = [("1", "4", "x", "10"), ("1", " 41 ", "x", "6"), ("1", "411", "x", "6"), ("1", "42", "x", "5"), ("1", "5", "x", "1"), ("2", "411", "x", "3"), ("2", "4", "x", "3"), ("2", "4" * 5000, "x", "9"), ("1", None, "x", "7")]
    found = {(r.registro_ans, r.conta): (r.saldo, r.filhas, r.soma_filhas, r.diferenca) for r in account_hierarchy_audit(ledger(spark, rows)).collect()}
    assert found == {("1", "4"): (10, 2, 11, -1), ("2", "4"): (3, 2, 12, -9)}


def test_net_expenses_by_brute_force(spark):
    random.seed(12)
    codes = ["", None, "4", "41", "411", "4112", "42", "5", "51", "6"]
    rows = [(random.choice("123"), random.choice(codes), random.choice(["EVENTOS", "RECEITA"]), random.choice(["1,005", "2,50", "-3", "", "7"])) for _ in range(120)]
    df = ledger(spark, rows)
    own = defaultdict(list)
    for reg, account, text, amount in rows:
        if text == "EVENTOS":
            own[reg].append((account or "", Decimal(amount.replace(",", ".") or 0)))
    cents = lambda x: (abs(x) + Decimal("0.005")).quantize(Decimal("0.01"), "ROUND_DOWN").copy_sign(x)
    wanted = {}
    for reg, lines in own.items():
        summary = {a for a, _ in lines if a and any(b != a and b.startswith(a) for b, _ in lines)}
        wanted[reg] = (cents(sum(x for _, x in lines)), cents(sum(x for a, x in lines if a not in summary)))
    assert {r.registro_ans: (r.despesas_brutas, r.despesas_liquidas) for r in net_expenses(df).collect()} == wanted


def test_gaps_run_across_years(spark):
    rows = [("1", 2023, 3), ("1", 2024, 2), ("1", 2024, 2), ("1", 2023, 5), ("2", 2024, 1), ("3", 2024, 3)]
    df = spark.createDataFrame(rows, "registro_ans string, ano smallint, trimestre smallint")
    found = {tuple(r) for r in reporting_gaps(df).collect()}
    assert found == {("1", 2023, 4, 2024, 1, 2, False), ("1", 2024, 3, 2024, 3, 1, True), ("2", 2024, 2, 2024, 3, 2, True)}
    assert reporting_gaps(df.limit(0)).count() == 0
