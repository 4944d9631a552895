"""Text corpus preprocessing for language model training: filtering, deduplication, redaction and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, they all handle edge cases as follows:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- ``doc_id`` is the document key. Rows with a null key cannot be referenced and are dropped. Rows with the same
  key are deduplicated, keeping the row with the lexicographically greatest text.
- Other columns are never read, so their names and nulls do not matter. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Nothing else in lanewise depends on this package.
"""
