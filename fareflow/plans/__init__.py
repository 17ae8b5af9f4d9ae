"""Tap transformations, written as functions that take DataFrames and return a DataFrame.

Each has a companion query function that takes ``(spark, data_dir)`` and applies it to a directory
of tables. Queries that can be expressed in SQL have an equivalent in ``sql/<query>.sql``.
"""
