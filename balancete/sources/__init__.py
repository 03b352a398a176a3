"""Readers of raw inputs (ledger lines, registry lines, ZIP archives, listing pages) and CSV sinks."""
