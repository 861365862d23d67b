"""Preparation of text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text`` and any further columns) and a job ``(spark, data_dir)`` that applies
it to the stored table. Nothing outside this package imports it.
"""
