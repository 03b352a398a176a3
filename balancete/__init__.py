"""Spark jobs for a quarterly health-plan expense warehouse.

The package turns raw accounting ledgers and operator registries into an
operator dimension, an expense fact table and a per-company summary, and
answers rankings, distributions, searches and paged lookups over them.
Every step is a function from DataFrames to a DataFrame, so Catalyst plans
each job as one query.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
