"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
read only the columns they need, so extra columns never cause name collisions. Null text is treated
as empty, texts are never truncated, and empty input produces empty output.
"""
