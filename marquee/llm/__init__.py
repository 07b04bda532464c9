"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and column names and returns DataFrames; Spark partitions and
shuffles the rows, and numpy works inside the tasks on one batch of texts at a time.
"""
