"""Text corpus preprocessing for language model training.

Documents have a bigint ``doc_id`` and a ``text``; web pages have ``page_id``, ``url`` and ``html``.
All operators follow these conventions, and each documents any further edge cases:

- Null text is treated as empty, and texts are never truncated.
- Ids may be null or duplicated. Reports return one row per input row.
- Empty input produces an empty result with the usual schema.
- Reports return only their documented columns, and filters return the input columns unchanged,
  so extra input columns never collide with an operator's own, regardless of their names.
"""
