"""Operators that prepare text and embeddings for language model training. See this package's README.md for an overview.

Documents have an integer ``doc_id`` and a ``text`` column; embeddings have ``vec_id`` and
``embedding`` columns. Nothing else in the library depends on this package.
"""

from ledgerwind.session import register_pickle_by_value

register_pickle_by_value(__name__)
