"""Built-in queries over a directory of Parquet tables; each takes ``(spark, data_dir)``.

A query module's companion ``*_sql`` module provides equivalent DuckDB SQL, used as a reference in tests.
"""
