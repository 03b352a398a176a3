"""Each job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from balancete.plans import jobs
from balancete.plans.oracle import oracle_queries
from compare import same_rows

TABLES = ["ledger_lines", "registry_lines", "operator_snapshot", "lookup_requests", "ledger_archives",
          "listing_pages", "fetch_log"]
# results whose row order is part of the answer
ORDERED = {"most_requested_operators", "approx_top_search_terms", "top_states", "state_distribution"}
# decimal places the comparison rounds to (the SQL returns some means as doubles)
PLACES = {"state_distribution": 2, "period_mean": 6, "global_stats": 6, "quarter_over_quarter_change": 2}


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


# sf0.01, and the small copy with nulls, repeated rows and repeated keys
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    expected = duck(path).execute(oracle_queries()[name]).fetchall()
    got = getattr(jobs, name)(spark, path).collect()
    ok, msg = same_rows(got, expected, ordered=name in ORDERED, places=PLACES.get(name))
    assert ok, f"{name}: {msg}"
