"""Preparation of text corpora for language-model training.

Every module holds one operation on a ``documents`` table (``doc_id``,
``text``, ``lang``, ``source``, ...) or a related table, and a job of
``(spark, base)`` that applies it to the whole table below ``base``.
"""
