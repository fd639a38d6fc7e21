"""Operators that prepare text corpora for training language models.

Each module holds one operator; :mod:`quayside.llm.jobs` applies them to the stored tables.
"""
