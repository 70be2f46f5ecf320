"""Operators that prepare a text corpus for training language models.

The input is a *documents* DataFrame: any DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, all operators handle edge cases the same way.

- Null text is treated as an empty string, and text is never truncated.
- A null ``doc_id`` is a valid id and sorts last.
- Rows with the same ``doc_id`` and ``text`` are treated as one document, and each row receives that document's
  result. Rows with the same id but different text are distinct documents.
- Other columns are never read. If an operator passes them through, output columns overwrite those of the same name.
- Empty input produces an empty result with the usual schema.
"""
