"""End-to-end jobs: ingestion, consolidation, the warehouse tables, reports, lookups and checks."""
