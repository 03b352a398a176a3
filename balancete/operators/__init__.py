"""Reusable relational operators: first-row-per-key deduplication, top-k, search and paging."""
