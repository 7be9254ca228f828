"""Operators that prepare a large text corpus for language-model training.

Each module holds one operator with a general interface, and a job function of
``(spark, data_dir)`` that applies it to the ``documents`` table of a folder and
returns one row per document.  Nothing outside this package imports it.
"""
