"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames; ``queries`` applies
them to a folder of tables, and ``corpus_pipeline`` at the repository top
chains several of them.
"""
