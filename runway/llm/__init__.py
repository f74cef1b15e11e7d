"""Operators that prepare text corpora for training language models.

Each module holds one operator as plain functions on DataFrames; ``jobs`` holds
the functions ``(spark, data_dir)`` that run them over whole tables.
"""
