"""Operators that prepare text for training language models.

Each module holds one operator with its own interface over any DataFrame of texts, and the
job ``job(spark, data_dir)`` that applies it to the stored tables ``documents``, ``pages``,
``labels`` and ``benchmark``.  Nothing else in the library imports this package.
"""
