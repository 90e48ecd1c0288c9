"""Preparing text corpora for language-model training with Spark.

Each module holds one operator and the job that applies it to the ``documents``
or ``pages`` table of a data folder.
"""
