"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents. The functions take
DataFrames and column names, keep every row, and write intermediate tables
only below ``spark.checkpoint.dir``. ``queries`` applies them to the
``documents`` table of a folder.
"""
