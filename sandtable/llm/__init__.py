"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. All operators
follow these conventions, and each operator's docstring describes how they apply to it:

- Null text is treated as an empty string, and text is never truncated.
- An ID identifies one document. Rows with the same ID are duplicates of that document; if their
  texts differ, a result computed for one row applies to all of them.
- Rows with a null ID cannot be referenced, so they are not compared with other rows.
- Added columns overwrite input columns with the same name. All other columns are preserved.
- Empty input produces an empty result with the usual schema.

Some operators scan their input several times, so pass a materialized table rather than a DataFrame
with a long lineage. Intermediate results are written to the ``spark.checkpoint.dir`` directory.
"""
