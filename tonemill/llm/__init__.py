"""Prepare a text corpus for language-model training: filter, deduplicate, mix, encode and pack.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all follow these rules:

- Null text is treated as empty. Texts are processed whole, so each must fit in a task's memory.
- Rows with a null ``doc_id`` are processed normally, and null ids sort last.
- Every input row gets a result, including duplicate rows and duplicate ids.
- Empty input produces empty output with the usual schema.
- Extra columns may have any name. Reports drop them, and filters pass them through unchanged.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns tasks
from the current step. Nothing else in the library depends on this package.
"""
