"""Operators for preparing language-model training text with Spark.

Each module holds one operator and the job that applies it to a data folder.
Functions that run inside tasks are shipped by value, so the executors need
numpy, pyarrow and the tokenizer libraries but not this package.
"""
