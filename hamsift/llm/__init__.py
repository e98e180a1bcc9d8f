"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. They select
the required columns first, so extra columns are ignored regardless of name. Each ID must identify a
single text: rows that share an ID must be exact duplicates, because operators that compare
documents apply their results by ID. Each operator's docstring describes how it handles duplicates
and nulls. Empty input produces empty output, and texts are never truncated.

``queries`` runs each operator on a directory of tables. No other part of the library imports this
package.
"""
