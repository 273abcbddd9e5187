"""Operators that prepare a text corpus for training language models.

A document table has an integer `doc_id`, a `text` and, for some operators, a `source` column.
Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- a *word* is a sequence of characters other than ASCII whitespace;
- documents are ordered by `doc_id`, nulls last. Rows with the same id but different text are
  distinct documents, in an arbitrary but deterministic order;
- an output column overwrites an input column of the same name; other input columns are preserved;
- empty input produces an empty result with the usual schema.
"""
