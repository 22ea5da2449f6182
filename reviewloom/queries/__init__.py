"""Predefined reports over a directory of Parquet tables; each takes ``(spark, data_dir)``.

Each module has a companion ``*_sql`` module with equivalent DuckDB queries. The tests compare their results.
"""
