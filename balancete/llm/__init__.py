"""Operators for preparing text corpora: extraction, language, quality, duplicates, tokens, packing, search, licences, URLs."""
