"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface.
:mod:`datecull.llm.corpus_jobs` applies them to a folder of corpus tables.
"""
