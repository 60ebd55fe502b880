"""Preparing text corpora for language-model training.

Each module holds one operation on a ``documents`` table (``doc_id``,
``text`` and any other columns) and the job that applies it to a folder of
tables. Only this package's own modules and the corpus pipeline use it.
"""
