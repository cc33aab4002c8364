"""Preparing text corpora for language-model training.

Each module holds one operator as plain ``DataFrame -> DataFrame``
functions; ``jobs`` applies them to the landed tables ``documents``,
``embeddings``, ``pages``, ``benchmark``, ``labels`` and ``conversations``.
"""
