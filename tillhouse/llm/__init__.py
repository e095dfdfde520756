"""Prepare text for language model training: filter, deduplicate, decontaminate, shard, pack and store it.

A corpus is a DataFrame with a bigint ``doc_id`` and a string ``text``. All operators handle edge cases the same way:

- Null text is treated as an empty string, and empty input produces an empty result with the usual schema.
- A null ``doc_id`` is a valid ID and sorts last.
- Rows with the same ID but different text are distinct documents, ordered by a hash of their text.
- When a result preserves the input columns, a new column replaces any input column with the same name.

Nothing outside this package imports it.
"""
