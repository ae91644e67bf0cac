"""Operators that prepare text corpora for training language models.

Each module holds one operator as plain DataFrame functions; ``queries`` runs
them over the tables of a corpus folder.
"""
