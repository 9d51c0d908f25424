"""Operators that prepare text, vectors and conversations as training data.

Each module holds one operator with its own interface (a DataFrame in, a
DataFrame out) and one job that applies it to a whole table of a data folder.
Python code runs inside tasks on Arrow batches, so the package must be
importable on the executors.  Intermediate tables are written below
``spark.checkpoint.dir``, which all executors share.
"""
