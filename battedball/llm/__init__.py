"""Operators that turn a table of documents into training data for language models.

Documents have an integer ``doc_id`` column and a ``text`` column. Operators read only the columns
they need, so extra columns have no effect. Row-wise operators take ``keep``, the columns to pass
through to the output.
"""
