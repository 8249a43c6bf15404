"""Operators that turn a DataFrame of raw documents into training data for language models.

Every operator takes a DataFrame with an integer id and a text column, and follows the same rules:

- Null text is treated as empty, and an empty input yields an empty result with the usual schema.
- Documents are processed whole. The longest one must fit in a task's memory.
- Documents are ordered by id with nulls last. A hash of the text breaks ties.
- Rows with the same id and text have the same rank in that order.
- Extra columns pass through, unless an output column of the same name overwrites them.

This subpackage also requires `regex`, `tiktoken`, `xxhash` and `zstandard` on every executor.
"""
