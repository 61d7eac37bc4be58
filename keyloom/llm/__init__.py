"""Operators for preparing text, page and vector collections for model training.

Each module holds one operator on DataFrames and a ready-made job
``job(spark, source_dir)`` that applies it to a whole table.
"""
