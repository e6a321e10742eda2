"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator processes the full text
and treats null as an empty string. Extra columns are safe regardless of their names: operators that
add columns overwrite any with the same name, and the rest read only the columns they need.

Nothing else in the library depends on this package.
"""
