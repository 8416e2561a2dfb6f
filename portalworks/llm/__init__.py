"""Operators that turn a table of documents into training data for a language model.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- ``doc_id`` is the unique key. Rows with a null id are dropped, and rows with the same id are
  deduplicated, keeping the maximum text.
- Other columns are ignored, regardless of their names; filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Intermediate results are materialised under ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
