"""Corpus preparation for LLM training: extraction, filtering, deduplication and packing.

Operators take a DataFrame with a ``text`` column (``html`` or ``url`` for web pages). Row-level
annotators return every input row with result columns added, overwriting any input column of the
same name. Filters return the retained rows unchanged.
"""
