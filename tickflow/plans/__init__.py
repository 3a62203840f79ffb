"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Each ``x_sql`` module is an independent DuckDB SQL reference implementation of module ``x``, used by the tests.
"""
