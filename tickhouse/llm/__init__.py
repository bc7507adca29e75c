"""Text corpus preprocessing for language model training.

Operators take DataFrames with ``doc_id`` and ``text`` columns and document any other requirements.
They all handle the following edge cases the same way; other cases are documented per operator:

- Every row is a document, including duplicate rows and rows with a null ``doc_id``.
- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Text is never truncated, regardless of length.
- Extra columns are never read, regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
