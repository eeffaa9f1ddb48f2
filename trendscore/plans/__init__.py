"""Batch jobs over the warehouse tables.

A job is a function that takes ``(spark, location)`` and returns a DataFrame; other options are keyword
arguments. Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding job module.
"""
