"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over any DataFrame of
texts; ``queries`` applies them to the tables of a corpus folder.
"""
