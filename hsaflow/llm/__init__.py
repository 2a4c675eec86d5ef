"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a documents table (``doc_id``, ``text`` and
any further columns). They are ordinary Spark jobs: Spark partitions, joins and
shuffles the rows, and functions passed to ``mapInArrow`` work on one batch of
texts at a time with numpy. Nothing outside this package imports it.
"""
