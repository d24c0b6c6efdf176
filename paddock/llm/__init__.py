"""Operators for preparing language-model training data from document tables.

Every operator takes a DataFrame of documents (``doc_id``, ``text``, ...) and
returns a DataFrame; each module also holds the job that applies it to the
``documents`` (or ``embeddings``) table of a folder.
"""
