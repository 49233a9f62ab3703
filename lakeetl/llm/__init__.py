"""Preparation of text and vector collections for training language models.

Each module holds one operator on DataFrames and a job of
``(spark, tables_root)`` that applies it to the stored tables.
"""
