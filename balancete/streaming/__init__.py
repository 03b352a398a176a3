"""Structured Streaming jobs: ledger totals, registry upserts, request rates and incremental archive ingest."""
