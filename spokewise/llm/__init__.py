"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface on DataFrames;
``queries`` applies them to a folder of staged tables.
"""
