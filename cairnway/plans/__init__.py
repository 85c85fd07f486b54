"""Analyses of the dispatch tables, each a function of ``(spark, data_dir)``.

Each module has a companion ``*_sql`` module with equivalent brute-force DuckDB queries, which the
tests use as reference implementations.
"""
