"""Text corpus preprocessing for LLM training: extraction, filtering, deduplication and packing.

Each operator documents its required input columns, usually ``doc_id`` and ``text``. Row-wise
operators preserve all input columns, and an output column overwrites an input column of the same
name. See ``README.md`` in this folder for a description of each operator.
"""
