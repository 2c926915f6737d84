"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Words are delimited by ASCII
whitespace, and null text is treated as empty. Row-wise operators return every row and overwrite input
columns that have the same names as their output columns. Cross-document operators first deduplicate
the input with ``documents.deduplicate_by_id`` and ignore columns they do not need.
Empty input produces an empty result.

Nothing else in the library imports this package.
"""
