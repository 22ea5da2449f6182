"""Readers and writers for dump files, Parquet tables, the model store and the serving area."""
