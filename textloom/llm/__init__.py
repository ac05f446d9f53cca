"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface, and one
thin query ``name(spark, data_dir)`` that applies it to a whole stored table.
"""
