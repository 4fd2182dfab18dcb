"""Prepare a text corpus for language model training: filter, deduplicate, tokenize and pack.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string. Long texts are never truncated.
- Every row is a separate document, even if its `doc_id` or the entire row is duplicated.
- A null `doc_id` is preserved and sorts after all other IDs.
- Other columns are never read. When passed through, they are overwritten by any output column of
  the same name.
- Empty input produces an empty result with the usual schema.

Words are delimited by spaces and the ASCII control characters from tab to carriage return.
"""
