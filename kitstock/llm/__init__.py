"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

* Rows with the same ``doc_id`` are treated as duplicates of one document, and each gets that document's result.
* A row with a null ``doc_id`` is never compared with other rows, so it neither loses content nor causes removals.
* Other columns may have any name. A passthrough column is overwritten by a result column of the same name.
"""
