"""Plan checks: headline jobs stay JVM-side and prune the ledger scan."""

from __future__ import annotations

import pytest

from balancete.plans import jobs
from balancete.plans.warehouse import ExpenseModel

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["period_mean", "top_growth", "state_distribution", "answer_list_requests"])
def test_no_python_in_plan(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(n in text for n in PYTHON_NODES), name


def test_ledger_scan_is_pruned(spark, sf001):
    text = plan_text(ExpenseModel.from_dir(spark, sf001).totals)
    assert not any(n in text for n in PYTHON_NODES)
    scans = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "ledger_lines" in ln]
    assert scans
    for ln in scans:
        assert "cd_conta_contabil" not in ln and "vl_saldo_inicial" not in ln and "landed_at" not in ln
