"""Text corpus preparation for language model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column; some operators also read ``source`` or ``lang``.
Operators that report on documents return the id and their own output columns. Operators that filter or reorder
documents pass all input columns through unchanged, regardless of their names.
"""
