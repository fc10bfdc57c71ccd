"""Operators that turn web pages and documents into training data for language models.

Unless documented otherwise, operators read the ``doc_id`` (integer) and ``text`` columns. Null text
is treated as empty, and text is never truncated. An operator that adds columns overwrites existing
columns with the same name and passes all others through.
"""

from hearthmap.session import register_pickle_by_value

register_pickle_by_value(__name__)
