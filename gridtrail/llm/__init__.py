"""Text-corpus operators: tokenising, packing, filtering, deduplication and search.

Each module holds one operator as functions on DataFrames, and a job of
``(spark, tables_dir)`` that applies it to a whole table.
"""
