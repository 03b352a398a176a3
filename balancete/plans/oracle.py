"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state exactly.

Each job's SQL is its own file in `sql/`, named after the job. Shared
stages (the annotated ledger, the parsed registry, the fact table and the
dimension) are CTE files prepended as the job needs them, so every query
reads the raw tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources

from balancete.functions.text import WHITESPACE

# DuckDB expression for the white-space set that trimming removes
_WS_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

# job -> the shared stages its SQL builds on, in dependency order
_STAGES = {
    "ledger": [],
    "registry": [],
    "warehouse": ["ledger", "registry"],
}


def _read(name: str) -> str:
    return resources.files("balancete.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _header(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        return [s.strip() for s in first[len("-- uses:"):].split(",") if s.strip()]
    return []


def query_sql(name: str) -> str:
    """Full DuckDB SQL of one job: its shared stages as CTEs, then its own select."""
    body = _read(name)
    stages: list[str] = []
    for s in _header(body):
        for dep in _STAGES.get(s, []) + [s]:
            if dep not in stages:
                stages.append(dep)
    ctes = ",\n".join(_read(f"_{s}").strip().rstrip(",") for s in stages)
    lines = [ln for ln in body.splitlines() if not ln.startswith("-- uses:")]
    own = "\n".join(lines).strip()
    if not ctes:
        sql = own
    elif own.upper().startswith("WITH "):
        sql = "WITH " + ctes + ",\n" + own[5:]
    else:
        sql = "WITH " + ctes + "\n" + own
    return sql.replace("$WS$", f"({_WS_SQL})")


def oracle_queries() -> dict[str, str]:
    """Every job that has reference SQL, mapped to its full SQL text."""
    files = resources.files("balancete.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in files.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
    return {n: query_sql(n) for n in names}
