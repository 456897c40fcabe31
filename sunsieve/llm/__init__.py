"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and reads only the columns it needs, so extra columns have no effect,
regardless of their names. Empty input produces empty output. ``doc_id`` and ``vec_id`` are the keys
for texts and vectors, and rows with a null key are dropped. When comparing documents, rows with the
same id are deduplicated by taking the maximum ``text`` (see ``identity``). Texts are never
truncated, so a task needs enough memory for a few dozen copies of the longest one.
"""
